SELECT id_compra, (count(id_entrada) OVER (PARTITION BY id_compra ORDER BY id_entrada) - 1)::INT AS pos,
       id_entrada AS id_descuento, descripcion, porcentaje AS porcentaje_descuento, fecha_inicio, fecha_fin,
       (count(id_entrada) OVER (PARTITION BY id_compra))::INT AS n_discounts
FROM compras
LEFT JOIN (FROM catalogos WHERE lista = 'descuentos') ON fecha_compra BETWEEN fecha_inicio AND fecha_fin
