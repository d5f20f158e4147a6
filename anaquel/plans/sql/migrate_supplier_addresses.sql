WITH checked AS (
    SELECT *, concat_ws(',',
        CASE WHEN calle IS NULL THEN 'calle:required' END,
        CASE WHEN codigo_postal IS NULL THEN 'codigo_postal:required' END,
        CASE WHEN estado IS NULL THEN 'estado:required' END,
        CASE WHEN localidad IS NULL THEN 'localidad:required' END,
        CASE WHEN municipio IS NULL THEN 'municipio:required' END
    ) AS violations
    FROM {{export_supplier_addresses}}
)
SELECT * EXCLUDE (violations),
       CASE WHEN violations <> '' THEN 'invalid'
            WHEN row_number() OVER (PARTITION BY violations, id_direccion) > 1 THEN 'duplicate'
            ELSE 'accepted' END AS status,
       violations
FROM checked
