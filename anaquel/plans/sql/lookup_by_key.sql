WITH found (lookup_name, document_id, key_value) AS (
    SELECT 'resenas.id_producto', id_resena, id_producto FROM resenas
    WHERE id_producto IN (
        SELECT id_producto FROM productos WHERE estado_producto = 'defectuoso')
    UNION SELECT 'resenas.id_cliente', id_resena, id_cliente FROM resenas
    WHERE id_cliente IN (
        SELECT id_cliente FROM clientes WHERE nombre_empresa IS NOT NULL)
    UNION SELECT 'compras.id_proveedor', id_compra, id_proveedor FROM compras
    WHERE id_proveedor IN (
        SELECT id_proveedor FROM direcciones_proveedores WHERE estado = 'Río Zafiro')
    UNION SELECT 'devoluciones.id_pedido', id_devolucion, id_pedido FROM devoluciones
    WHERE id_pedido IN (
        SELECT id_pedido FROM pedidos WHERE id_estado_pedido = 5)
    UNION SELECT 'devoluciones.id_tipo_devolucion', id_devolucion, id_tipo_devolucion FROM devoluciones
    WHERE id_tipo_devolucion IN (
        SELECT id_entrada FROM catalogos WHERE lista = 'tipos_devolucion' AND descripcion = 'Caja golpeada')
    UNION SELECT 'productos.id_categoria', id_producto, id_categoria FROM productos
    WHERE id_categoria IN (
        SELECT id_entrada FROM catalogos WHERE lista = 'categorias' AND descripcion = 'Sonido personal')
    UNION SELECT 'pedidos.id_tiempo_llegada', id_pedido, id_tiempo_llegada FROM pedidos
    WHERE id_tiempo_llegada IN (
        SELECT id_entrada FROM catalogos WHERE lista = 'tiempos_entrega' AND descripcion = 'urgente')
    UNION SELECT 'catalogos.id_entrada', id_entrada, id_entrada FROM catalogos
    WHERE id_entrada IN (
        SELECT id_entrada FROM catalogos WHERE lista = 'margenes_ganancia' AND porcentaje > 50)
)
SELECT * FROM found
