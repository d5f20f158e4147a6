SELECT id_devolucion, descripcion AS tipo, devoluciones.id_pedido, fecha_pedido, total_general, pedidos.id_cliente,
       nombre, correo, id_entrada IS NOT NULL AS type_found, pedidos.id_pedido IS NOT NULL AS order_found,
       clientes.id_cliente IS NOT NULL AS customer_found
FROM devoluciones
LEFT JOIN catalogos ON lista = 'tipos_devolucion' AND id_entrada = id_tipo_devolucion
LEFT JOIN pedidos ON pedidos.id_pedido = devoluciones.id_pedido
LEFT JOIN clientes ON clientes.id_cliente = pedidos.id_cliente
