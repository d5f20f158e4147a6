WITH checked AS (
    SELECT *, concat_ws(',',
        CASE WHEN comentario IS NULL THEN 'comentario:required' END,
        CASE WHEN fecha_resena IS NULL THEN 'fecha_resena:required' END,
        CASE WHEN id_cliente IS NULL THEN 'id_cliente:required' END,
        CASE WHEN id_producto IS NULL THEN 'id_producto:required' END
    ) AS violations
    FROM {{export_reviews}}
)
SELECT * EXCLUDE (violations),
       if(violations = '', 'accepted', 'invalid') AS status,
       violations
FROM checked
