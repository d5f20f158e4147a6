WITH checked AS (
    SELECT *, concat_ws(',',
        CASE WHEN descripcion IS NULL THEN 'descripcion:required' END
    ) AS violations
    FROM {{export_return_types}}
)
SELECT * EXCLUDE (violations),
       CASE WHEN violations <> '' THEN 'invalid'
            WHEN row_number() OVER (PARTITION BY violations, descripcion ORDER BY id_tipo_devolucion) > 1
            THEN 'duplicate'
            ELSE 'accepted' END AS status,
       violations
FROM checked
