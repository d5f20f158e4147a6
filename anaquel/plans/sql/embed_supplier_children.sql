WITH children (id_proveedor, list_name, child_id, calle, precio_compra) AS (
    SELECT id_proveedor, 'direcciones', id_direccion_proveedor, calle, NULL
    FROM proveedores LEFT JOIN direcciones_proveedores USING (id_proveedor)
    UNION
    SELECT id_proveedor, 'compras', id_compra, NULL, precio_compra
    FROM proveedores LEFT JOIN compras USING (id_proveedor)
)
SELECT id_proveedor, list_name,
       (count(child_id) OVER (PARTITION BY id_proveedor, list_name ORDER BY child_id) - 1)::INT AS pos,
       child_id, calle, precio_compra,
       (count(child_id) OVER (PARTITION BY id_proveedor, list_name))::INT AS list_length,
       list_length > 1000 AS oversized
FROM children
