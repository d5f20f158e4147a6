WITH unmatched (reference_name, child_id, missing_id) AS (
    SELECT 'direcciones.id_cliente', id_direccion, id_cliente FROM direcciones
    WHERE id_cliente NOT IN (SELECT id_cliente FROM clientes)
    UNION SELECT 'autenticaciones.id_cliente', id_autenticacion, id_cliente FROM autenticaciones
    WHERE id_cliente NOT IN (SELECT id_cliente FROM clientes)
    UNION SELECT 'pedidos.id_cliente', id_pedido, id_cliente FROM pedidos
    WHERE id_cliente NOT IN (SELECT id_cliente FROM clientes)
    UNION SELECT 'resenas.id_cliente', id_resena, id_cliente FROM resenas
    WHERE id_cliente NOT IN (SELECT id_cliente FROM clientes)
    UNION SELECT 'direcciones_proveedores.id_proveedor', id_direccion_proveedor, id_proveedor
    FROM direcciones_proveedores
    WHERE id_proveedor NOT IN (SELECT id_proveedor FROM proveedores)
    UNION SELECT 'compras.id_proveedor', id_compra, id_proveedor FROM compras
    WHERE id_proveedor NOT IN (SELECT id_proveedor FROM proveedores)
    UNION SELECT 'resenas.id_producto', id_resena, id_producto FROM resenas
    WHERE id_producto NOT IN (SELECT id_producto FROM productos)
    UNION SELECT 'devoluciones.id_pedido', id_devolucion, id_pedido FROM devoluciones
    WHERE id_pedido NOT IN (SELECT id_pedido FROM pedidos)
    UNION SELECT 'productos.id_categoria', id_producto, id_categoria FROM productos
    WHERE id_categoria NOT IN (SELECT id_entrada FROM catalogos WHERE lista = 'categorias')
    UNION SELECT 'devoluciones.id_tipo_devolucion', id_devolucion, id_tipo_devolucion FROM devoluciones
    WHERE id_tipo_devolucion NOT IN (SELECT id_entrada FROM catalogos WHERE lista = 'tipos_devolucion')
    UNION SELECT 'pedidos.id_tiempo_llegada', id_pedido, id_tiempo_llegada FROM pedidos
    WHERE id_tiempo_llegada NOT IN (SELECT id_entrada FROM catalogos WHERE lista = 'tiempos_entrega')
)
SELECT * FROM unmatched WHERE missing_id IS NOT NULL
