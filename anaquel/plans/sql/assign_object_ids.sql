SELECT 'proveedores' AS entity, id_proveedor AS source_id, left(md5('proveedores:' || id_proveedor), 24) AS object_id,
       NULL::VARCHAR AS parent_object_id
FROM proveedores
UNION
SELECT 'direcciones_proveedores', id_direccion_proveedor,
       left(md5('direcciones_proveedores:' || id_direccion_proveedor), 24),
       left(md5('proveedores:' || owner.id_proveedor), 24)
FROM direcciones_proveedores AS address LEFT JOIN proveedores AS owner ON owner.id_proveedor = address.id_proveedor
