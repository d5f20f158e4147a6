WITH checked AS (
    SELECT *, concat_ws(',',
        CASE WHEN porcentaje NOT BETWEEN 0 AND 100 THEN 'porcentaje:range' END,
        CASE WHEN porcentaje IS NULL THEN 'porcentaje:required' END,
        CASE WHEN porcentaje % 1 <> 0 THEN 'porcentaje:type' END
    ) AS violations
    FROM {{export_margins}}
)
SELECT * EXCLUDE (violations),
       if(violations = '', 'accepted', 'invalid') AS status,
       violations
FROM checked
