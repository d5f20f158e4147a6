WITH counted (table_name, n_rows, n_with_id, n_ids, n_different) AS (
    SELECT 'autenticaciones', count(*), count(id_autenticacion), count(DISTINCT id_autenticacion),
           count(DISTINCT whole) FILTER (id_autenticacion IS NOT NULL) FROM autenticaciones AS whole
    UNION ALL
    SELECT 'catalogos', count(*), count(id_entrada), count(DISTINCT id_entrada),
           count(DISTINCT whole) FILTER (id_entrada IS NOT NULL) FROM catalogos AS whole
    UNION ALL
    SELECT 'clientes', count(*), count(id_cliente), count(DISTINCT id_cliente),
           count(DISTINCT whole) FILTER (id_cliente IS NOT NULL) FROM clientes AS whole
    UNION ALL
    SELECT 'compras', count(*), count(id_compra), count(DISTINCT id_compra),
           count(DISTINCT whole) FILTER (id_compra IS NOT NULL) FROM compras AS whole
    UNION ALL
    SELECT 'devoluciones', count(*), count(id_devolucion), count(DISTINCT id_devolucion),
           count(DISTINCT whole) FILTER (id_devolucion IS NOT NULL) FROM devoluciones AS whole
    UNION ALL
    SELECT 'direcciones', count(*), count(id_direccion), count(DISTINCT id_direccion),
           count(DISTINCT whole) FILTER (id_direccion IS NOT NULL) FROM direcciones AS whole
    UNION ALL
    SELECT 'direcciones_proveedores', count(*), count(id_direccion_proveedor), count(DISTINCT id_direccion_proveedor),
           count(DISTINCT whole) FILTER (id_direccion_proveedor IS NOT NULL) FROM direcciones_proveedores AS whole
    UNION ALL
    SELECT 'llegadas', count(*), count(id_llegada), count(DISTINCT id_llegada),
           count(DISTINCT whole) FILTER (id_llegada IS NOT NULL) FROM llegadas AS whole
    UNION ALL
    SELECT 'pedidos', count(*), count(id_pedido), count(DISTINCT id_pedido),
           count(DISTINCT whole) FILTER (id_pedido IS NOT NULL) FROM pedidos AS whole
    UNION ALL
    SELECT 'productos', count(*), count(id_producto), count(DISTINCT id_producto),
           count(DISTINCT whole) FILTER (id_producto IS NOT NULL) FROM productos AS whole
    UNION ALL
    SELECT 'proveedores', count(*), count(id_proveedor), count(DISTINCT id_proveedor),
           count(DISTINCT whole) FILTER (id_proveedor IS NOT NULL) FROM proveedores AS whole
    UNION ALL
    SELECT 'resenas', count(*), count(id_resena), count(DISTINCT id_resena),
           count(DISTINCT whole) FILTER (id_resena IS NOT NULL) FROM resenas AS whole
)
SELECT table_name, n_rows, n_rows - n_with_id AS n_without_id, n_with_id - n_different AS n_copies,
       n_different - n_ids AS n_conflicts,
       n_without_id = 0 AND n_conflicts = 0
           AND (n_copies = 0 OR table_name IN ('direcciones_proveedores', 'llegadas', 'resenas')) AS sound
FROM counted
