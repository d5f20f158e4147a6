WITH held (coleccion, key_value, id) AS (
    SELECT 'clientes', correo, id_cliente FROM clientes
    UNION ALL SELECT 'proveedores', correo_proveedor, id_proveedor FROM proveedores
    UNION ALL SELECT 'direcciones_proveedores', id_direccion_proveedor::VARCHAR, id_direccion_proveedor
              FROM direcciones_proveedores
    UNION ALL SELECT lista, descripcion, id_entrada FROM catalogos WHERE lista IN ('categorias', 'tipos_devolucion')
)
SELECT coleccion, key_value, count(*) AS n_rows, min(id) AS first_id, max(id) AS last_id
FROM held
GROUP BY coleccion, key_value
HAVING count(*) > 1
