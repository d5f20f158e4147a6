WITH checked AS (
    SELECT *, concat_ws(',',
        CASE WHEN nombre_categoria IS NULL THEN 'nombre_categoria:required' END
    ) AS violations
    FROM {{export_categories}}
)
SELECT * EXCLUDE (violations),
       CASE WHEN violations <> '' THEN 'invalid'
            WHEN row_number() OVER (PARTITION BY violations, nombre_categoria ORDER BY id_categoria) > 1
            THEN 'duplicate'
            ELSE 'accepted' END AS status,
       violations
FROM checked
