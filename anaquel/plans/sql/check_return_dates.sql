SELECT id_devolucion, id_pedido, id_cliente, fecha_devolucion, fecha_pedido,
       (fecha_pedido - fecha_devolucion)::INT AS days_early
FROM devoluciones JOIN pedidos USING (id_pedido)
WHERE fecha_devolucion < fecha_pedido
