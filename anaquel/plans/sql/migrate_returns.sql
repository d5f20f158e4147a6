WITH checked AS (
    SELECT *, concat_ws(',',
        CASE WHEN fecha_devolucion IS NULL THEN 'fecha_devolucion:required' END,
        CASE WHEN id_pedido IS NULL THEN 'id_pedido:required' END,
        CASE WHEN id_tipo_devolucion IS NULL THEN 'id_tipo_devolucion:required' END
    ) AS violations
    FROM {{export_returns}}
)
SELECT * EXCLUDE (violations),
       if(violations = '', 'accepted', 'invalid') AS status,
       violations
FROM checked
