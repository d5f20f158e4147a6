WITH checked AS (
    SELECT *, concat_ws(',',
        CASE WHEN fecha_compra IS NULL THEN 'fecha_compra:required' END,
        CASE WHEN id_proveedor IS NULL THEN 'id_proveedor:required' END,
        CASE WHEN precio_compra IS NULL THEN 'precio_compra:required' END,
        CASE WHEN precio_compra % 1 <> 0 OR precio_compra NOT BETWEEN -2147483648 AND 2147483647
             THEN 'precio_compra:type' END
    ) AS violations
    FROM {{export_purchases}}
)
SELECT * EXCLUDE (violations),
       if(violations = '', 'accepted', 'invalid') AS status,
       violations
FROM checked
