WITH checked AS (
    SELECT *, concat_ws(',',
        CASE WHEN descripcion IS NULL THEN 'descripcion:required' END,
        CASE WHEN fecha_fin IS NULL THEN 'fecha_fin:required' END,
        CASE WHEN fecha_inicio IS NULL THEN 'fecha_inicio:required' END,
        CASE WHEN porcentaje_descuento NOT BETWEEN 0 AND 100 THEN 'porcentaje_descuento:range' END,
        CASE WHEN porcentaje_descuento IS NULL THEN 'porcentaje_descuento:required' END,
        CASE WHEN porcentaje_descuento % 1 <> 0 THEN 'porcentaje_descuento:type' END
    ) AS violations
    FROM {{export_discounts}}
)
SELECT * EXCLUDE (violations),
       if(violations = '', 'accepted', 'invalid') AS status,
       violations
FROM checked
