WITH counted (entity, source_id, n_addresses, n_logins) AS (
    SELECT 'clientes', id_cliente,
           (SELECT count(*) FROM direcciones WHERE id_cliente = clientes.id_cliente),
           (SELECT count(*) FROM autenticaciones WHERE id_cliente = clientes.id_cliente)
    FROM clientes
    UNION ALL
    SELECT 'proveedores', id_proveedor,
           (SELECT count(*) FROM direcciones_proveedores WHERE id_proveedor = proveedores.id_proveedor), NULL
    FROM proveedores
)
SELECT *, n_addresses * coalesce(n_logins, 1) AS n_documents, if(n_documents = 0, 'dropped', 'multiplied') AS effect
FROM counted
WHERE n_documents <> 1
