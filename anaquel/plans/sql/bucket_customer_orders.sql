WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY id_cliente ORDER BY fecha_pedido NULLS LAST, id_pedido) - 1 AS place
    FROM pedidos
    WHERE id_cliente IS NOT NULL
)
SELECT id_cliente, place // 200 AS bucket_no, count(*)::INT AS n_orders,
       arg_min(id_pedido, place) AS first_order_id, arg_max(id_pedido, place) AS last_order_id,
       min(fecha_pedido) AS first_date, max(fecha_pedido) AS last_date,
       coalesce(sum(total_general), 0)::DECIMAL(28, 2) AS net_total
FROM ranked
GROUP BY id_cliente, bucket_no
