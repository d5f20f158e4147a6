WITH families (reference_name, parent_id, n) AS (
    SELECT 'direcciones.id_cliente', parent.id_cliente, count(DISTINCT id_direccion)
    FROM clientes AS parent FULL JOIN direcciones AS child ON child.id_cliente = parent.id_cliente
    GROUP BY ALL
    UNION ALL
    SELECT 'autenticaciones.id_cliente', parent.id_cliente, count(DISTINCT id_autenticacion)
    FROM clientes AS parent FULL JOIN autenticaciones AS child ON child.id_cliente = parent.id_cliente
    GROUP BY ALL
    UNION ALL
    SELECT 'pedidos.id_cliente', parent.id_cliente, count(DISTINCT id_pedido)
    FROM clientes AS parent FULL JOIN pedidos AS child ON child.id_cliente = parent.id_cliente
    GROUP BY ALL
    UNION ALL
    SELECT 'resenas.id_cliente', parent.id_cliente, count(DISTINCT id_resena)
    FROM clientes AS parent FULL JOIN resenas AS child ON child.id_cliente = parent.id_cliente
    GROUP BY ALL
    UNION ALL
    SELECT 'direcciones_proveedores.id_proveedor', parent.id_proveedor, count(DISTINCT id_direccion_proveedor)
    FROM proveedores AS parent FULL JOIN direcciones_proveedores AS child ON child.id_proveedor = parent.id_proveedor
    GROUP BY ALL
    UNION ALL
    SELECT 'compras.id_proveedor', parent.id_proveedor, count(DISTINCT id_compra)
    FROM proveedores AS parent FULL JOIN compras AS child ON child.id_proveedor = parent.id_proveedor
    GROUP BY ALL
    UNION ALL
    SELECT 'resenas.id_producto', parent.id_producto, count(DISTINCT id_resena)
    FROM productos AS parent FULL JOIN resenas AS child ON child.id_producto = parent.id_producto
    GROUP BY ALL
    UNION ALL
    SELECT 'devoluciones.id_pedido', parent.id_pedido, count(DISTINCT id_devolucion)
    FROM pedidos AS parent FULL JOIN devoluciones AS child ON child.id_pedido = parent.id_pedido
    GROUP BY ALL
    UNION ALL
    SELECT unnest([
        'direcciones.id_cliente', 'autenticaciones.id_cliente', 'pedidos.id_cliente', 'resenas.id_cliente',
        'direcciones_proveedores.id_proveedor', 'compras.id_proveedor', 'resenas.id_producto',
        'devoluciones.id_pedido'
    ]), NULL, 0
)
SELECT reference_name,
       count(parent_id) FILTER (n = 0) AS n_none,
       count(parent_id) FILTER (n = 1) AS n_one,
       count(parent_id) FILTER (n > 1) AS n_many,
       coalesce(max(n) FILTER (parent_id IS NOT NULL), 0) AS max_children,
       (sum(n) FILTER (parent_id IS NULL))::BIGINT AS n_unattached,
       if(max_children > 1, '1:N', '1:1') AS kind
FROM families
GROUP BY reference_name
