SELECT id_pedido, id_entrada AS id_descuento, fecha_pedido, porcentaje AS porcentaje_descuento,
       (fecha_fin - fecha_pedido)::INT AS days_left
FROM pedidos JOIN catalogos ON lista = 'descuentos' AND fecha_pedido BETWEEN fecha_inicio AND fecha_fin
