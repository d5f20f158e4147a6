WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY id_producto ORDER BY fecha_resena DESC, id_resena DESC) - 1 AS place,
           count(*) OVER (PARTITION BY id_producto) AS n
    FROM (SELECT DISTINCT * FROM resenas)
    WHERE fecha_resena IS NOT NULL AND comentario IS NOT NULL AND id_cliente IS NOT NULL
)
SELECT productos.id_producto, coalesce(place, -1)::INT AS pos, catalogos.descripcion AS nombre_categoria,
       coalesce(n, 0) AS n_reviews, id_resena, fecha_resena, comentario
FROM productos
LEFT JOIN catalogos ON lista = 'categorias' AND id_entrada = id_categoria
LEFT JOIN ranked ON ranked.id_producto = productos.id_producto AND place < 3
