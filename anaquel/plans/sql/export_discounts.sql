SELECT id_entrada AS id_descuento, descripcion, porcentaje AS porcentaje_descuento,
       fecha_inicio::VARCHAR AS fecha_inicio, fecha_fin::VARCHAR AS fecha_fin
FROM catalogos
WHERE lista = 'descuentos'
