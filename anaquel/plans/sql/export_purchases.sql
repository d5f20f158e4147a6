SELECT id_compra, fecha_compra::VARCHAR AS fecha_compra, precio_compra, id_proveedor
FROM compras
