SELECT id_entrada AS id_margen, porcentaje
FROM catalogos
WHERE lista = 'margenes_ganancia'
