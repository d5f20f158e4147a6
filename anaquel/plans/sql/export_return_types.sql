SELECT id_entrada AS id_tipo_devolucion, descripcion
FROM catalogos
WHERE lista = 'tipos_devolucion'
