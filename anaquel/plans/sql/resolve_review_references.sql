SELECT DISTINCT id_resena, resenas.id_cliente, nombre, apellido_paterno, resenas.id_producto, nombre_producto,
       id_categoria, catalogos.descripcion AS nombre_categoria, clientes.id_cliente IS NOT NULL AS customer_found,
       productos.id_producto IS NOT NULL AS product_found, id_entrada IS NOT NULL AS category_found
FROM resenas
LEFT JOIN clientes ON clientes.id_cliente = resenas.id_cliente
LEFT JOIN productos ON productos.id_producto = resenas.id_producto
LEFT JOIN catalogos ON lista = 'categorias' AND id_entrada = id_categoria
