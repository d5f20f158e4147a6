SELECT id_pedido,
       CASE WHEN total_pedido IS NULL OR descuento_total IS NULL OR total_general IS NULL THEN 'incomplete'
            WHEN total_general <> total_pedido::DECIMAL(28, 2) - descuento_total THEN 'mismatch' END AS finding,
       (total_pedido::DECIMAL(28, 2) - descuento_total)::DECIMAL(28, 2) AS expected_total,
       (total_general - expected_total)::DECIMAL(28, 2) AS difference
FROM pedidos
WHERE finding IS NOT NULL
