SELECT coalesce(left(fecha_pedido, 7), 'none') AS mes,
       count(*) FILTER (status = 'accepted') AS n_stored,
       count(DISTINCT id_pedido) FILTER (status = 'accepted') AS n_ids,
       count(*) FILTER (status = 'invalid') AS n_rejected,
       coalesce(sum(total_general) FILTER (status = 'accepted'), 0)::DECIMAL(28, 2) AS net_total
FROM {{migrate_orders}}
GROUP BY mes
