WITH found AS (
    SELECT unnest(string_split(violations, ',') || ['id_proveedor:type', 'direcciones:required']) AS violation
    FROM {{migrate_suppliers}} JOIN direcciones_proveedores USING (id_proveedor)
)
SELECT violation, count(*) AS n_documents
FROM found
WHERE violation <> '' AND violation NOT LIKE 'direcciones.%'
GROUP BY violation
