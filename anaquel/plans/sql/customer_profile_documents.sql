SELECT id_cliente,
       (SELECT count(*) FROM direcciones WHERE id_cliente = clientes.id_cliente) AS n_addresses,
       (SELECT count(*) FROM pedidos WHERE id_cliente = clientes.id_cliente) AS n_orders,
       (SELECT coalesce(sum(total_general), 0)::DECIMAL(28, 2) FROM pedidos
        WHERE id_cliente = clientes.id_cliente) AS net_total,
       (SELECT id_pedido FROM pedidos WHERE id_cliente = clientes.id_cliente AND fecha_pedido IS NOT NULL
        ORDER BY fecha_pedido DESC, id_pedido DESC LIMIT 1) AS last_order_id,
       (SELECT count(*) FROM devoluciones JOIN pedidos USING (id_pedido)
        WHERE id_cliente = clientes.id_cliente) AS n_returns,
       (SELECT count(DISTINCT id_resena) FROM resenas WHERE id_cliente = clientes.id_cliente) AS n_reviews
FROM clientes
