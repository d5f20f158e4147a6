WITH customers AS (SELECT id_cliente FROM {{migrate_customers}} WHERE status = 'accepted'),
categories AS (SELECT id_categoria FROM {{migrate_categories}} WHERE status = 'accepted'),
return_types AS (SELECT id_tipo_devolucion FROM {{migrate_return_types}} WHERE status = 'accepted'),
checked_products AS (
    SELECT id_producto AS id, if(id_categoria IN (FROM categories), '', 'id_categoria') AS broken
    FROM {{migrate_products}} WHERE status = 'accepted'
), checked_orders AS (
    SELECT id_pedido AS id, if(id_cliente IS NULL OR id_cliente IN (FROM customers), '', 'id_cliente') AS broken
    FROM {{migrate_orders}} WHERE status = 'accepted'
), checked_returns AS (
    SELECT id_devolucion AS id, concat_ws(',',
        if(id_pedido IN (SELECT id FROM checked_orders WHERE broken = ''), NULL, 'id_pedido'),
        if(id_tipo_devolucion IN (FROM return_types), NULL, 'id_tipo_devolucion')
    ) AS broken
    FROM {{migrate_returns}} WHERE status = 'accepted'
), checked_reviews AS (
    SELECT DISTINCT id_resena AS id, concat_ws(',',
        if(id_cliente IN (FROM customers), NULL, 'id_cliente'),
        if(id_producto IN (SELECT id FROM checked_products WHERE broken = ''), NULL, 'id_producto')
    ) AS broken
    FROM {{migrate_reviews}} WHERE status = 'accepted'
)
SELECT coleccion, id AS document_id, broken
FROM (
    SELECT 'productos' AS coleccion, * FROM checked_products
    UNION ALL SELECT 'pedidos', * FROM checked_orders
    UNION ALL SELECT 'devoluciones', * FROM checked_returns
    UNION ALL SELECT 'resenas', * FROM checked_reviews
)
WHERE broken <> ''
