WITH checked AS (
    SELECT *, concat_ws(',',
        CASE WHEN calle IS NULL THEN 'calle:required' END,
        CASE WHEN estado IS NULL THEN 'estado:required' END,
        CASE WHEN municipio IS NULL THEN 'municipio:required' END
    ) AS violations
    FROM {{export_customer_addresses}}
)
SELECT * EXCLUDE (violations),
       if(violations = '', 'accepted', 'invalid') AS status,
       violations
FROM checked
