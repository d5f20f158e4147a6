WITH counted (coleccion, n_documents, by_status) AS (
    SELECT 'clientes', count(*), histogram(status) FROM {{migrate_customers}}
    UNION ALL SELECT 'proveedores', count(*), histogram(status) FROM {{migrate_suppliers}}
    UNION ALL SELECT 'pedidos', count(*), histogram(status) FROM {{migrate_orders}}
    UNION ALL SELECT 'productos', count(*), histogram(status) FROM {{migrate_products}}
    UNION ALL SELECT 'resenas', count(*), histogram(status) FROM {{migrate_reviews}}
    UNION ALL SELECT 'devoluciones', count(*), histogram(status) FROM {{migrate_returns}}
    UNION ALL SELECT 'compras', count(*), histogram(status) FROM {{migrate_purchases}}
    UNION ALL SELECT 'direcciones_cliente', count(*), histogram(status) FROM {{migrate_customer_addresses}}
    UNION ALL SELECT 'direcciones_proveedores', count(*), histogram(status) FROM {{migrate_supplier_addresses}}
    UNION ALL SELECT 'descuentos', count(*), histogram(status) FROM {{migrate_discounts}}
    UNION ALL SELECT 'categorias', count(*), histogram(status) FROM {{migrate_categories}}
    UNION ALL SELECT 'tipos_devolucion', count(*), histogram(status) FROM {{migrate_return_types}}
    UNION ALL SELECT 'margen_ganancia', count(*), histogram(status) FROM {{migrate_margins}}
)
SELECT coleccion, n_documents,
       coalesce(by_status['accepted'], 0)::BIGINT AS n_accepted,
       coalesce(by_status['invalid'], 0)::BIGINT AS n_invalid,
       coalesce(by_status['duplicate'], 0)::BIGINT AS n_duplicate
FROM counted
