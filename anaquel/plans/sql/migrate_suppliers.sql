WITH addresses AS (
    SELECT id_proveedor, count(*) AS n, count(estado) AS n_estado, count(municipio) AS n_municipio,
           count(localidad) AS n_localidad, count(calle) AS n_calle, count(codigo_postal) AS n_codigo_postal
    FROM (SELECT DISTINCT * FROM direcciones_proveedores)
    GROUP BY id_proveedor
), joined AS (
    SELECT *, coalesce(nombre_proveedor, apellido_paterno, apellido_materno) IS NOT NULL AS has_name
    FROM proveedores LEFT JOIN addresses USING (id_proveedor)
), checked AS (
    SELECT *, concat_ws(',',
        CASE WHEN NOT regexp_matches(correo_proveedor, '^[A-Za-z\d.-]+@[A-Za-z\d.-]+\.[A-Za-z]{2,}\n?$')
             THEN 'contacto.correo:pattern' END,
        CASE WHEN correo_proveedor IS NULL THEN 'contacto.correo:required' END,
        CASE WHEN NOT regexp_matches(telefono_proveedor, '^(\+\d{1,3}[- ]?)?\d{10}\n?$')
             THEN 'contacto.telefono:pattern' END,
        CASE WHEN telefono_proveedor IS NULL THEN 'contacto.telefono:size' END,
        CASE WHEN n_calle < n THEN 'direcciones.calle:required' END,
        CASE WHEN n_codigo_postal < n THEN 'direcciones.codigo_postal:required' END,
        CASE WHEN n_estado < n THEN 'direcciones.estado:required' END,
        CASE WHEN n_localidad < n THEN 'direcciones.localidad:required' END,
        CASE WHEN n_municipio < n THEN 'direcciones.municipio:required' END,
        CASE WHEN has_name AND apellido_materno IS NULL THEN 'nombre_proveedor.apellido_materno:required' END,
        CASE WHEN has_name AND apellido_paterno IS NULL THEN 'nombre_proveedor.apellido_paterno:required' END,
        CASE WHEN has_name AND nombre_proveedor IS NULL THEN 'nombre_proveedor.primer_nombre:required' END,
        CASE WHEN NOT has_name THEN 'nombre_proveedor:required' END
    ) AS violations
    FROM joined
)
SELECT id_proveedor, left(md5('proveedores:' || id_proveedor), 24) AS object_id, coalesce(n, 0)::INT AS n_addresses,
       if(violations = '', 'accepted', 'invalid') AS status, violations
FROM checked
