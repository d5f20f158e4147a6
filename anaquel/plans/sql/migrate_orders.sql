WITH checked AS (
    SELECT *, concat_ws(',',
        CASE WHEN descuento_total IS NULL THEN 'descuento_total:required' END,
        CASE WHEN descuento_total % 1 <> 0 OR descuento_total NOT BETWEEN -2147483648 AND 2147483647
             THEN 'descuento_total:type' END,
        CASE WHEN fecha_pedido IS NULL THEN 'fecha_pedido:required' END,
        CASE WHEN id_estado_pedido IS NULL THEN 'id_estado_pedido:required' END,
        CASE WHEN id_tiempos_entrega IS NULL THEN 'id_tiempos_entrega:required' END,
        CASE WHEN total_general % 1 <> 0 OR total_general NOT BETWEEN -2147483648 AND 2147483647
             THEN 'total_general:type' END,
        CASE WHEN total_pedido % 1 <> 0 OR total_pedido NOT BETWEEN -2147483648 AND 2147483647
             THEN 'total_pedido:type' END
    ) AS violations
    FROM {{export_orders}}
)
SELECT * EXCLUDE (violations),
       if(violations = '', 'accepted', 'invalid') AS status,
       violations
FROM checked
