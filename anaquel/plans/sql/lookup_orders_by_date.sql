SELECT id_pedido, fecha_pedido, total_general, id_estado_pedido, id_tiempo_llegada AS id_tiempos_entrega, id_cliente
FROM pedidos
WHERE fecha_pedido >= DATE '2024-11-15' AND fecha_pedido < DATE '2024-12-15'
