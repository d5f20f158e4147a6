SELECT id_entrada AS id_categoria, descripcion AS nombre_categoria
FROM catalogos
WHERE lista = 'categorias'
