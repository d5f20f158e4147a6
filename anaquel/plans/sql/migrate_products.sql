WITH checked AS (
    SELECT *, concat_ws(',',
        CASE WHEN estado_producto NOT IN ('vendido', 'devuelto', 'defectuoso', 'disponible')
             THEN 'estado_producto:enum' END,
        CASE WHEN id_categoria IS NULL THEN 'id_categoria:required' END,
        CASE WHEN modelo IS NULL THEN 'modelo:required' END,
        CASE WHEN nombre_producto IS NULL THEN 'nombre_producto:required' END,
        CASE WHEN precio IS NULL THEN 'precio:required' END,
        CASE WHEN precio % 1 <> 0 OR precio NOT BETWEEN -2147483648 AND 2147483647 THEN 'precio:type' END,
        CASE WHEN stock IS NULL THEN 'stock:required' END
    ) AS violations
    FROM {{export_products}}
)
SELECT * EXCLUDE (violations),
       if(violations = '', 'accepted', 'invalid') AS status,
       violations
FROM checked
