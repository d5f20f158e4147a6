WITH joined AS (
    SELECT *,
           coalesce(nombre, apellido_paterno, apellido_materno) IS NOT NULL AS has_name,
           coalesce(usuario, contrasena) IS NOT NULL AS has_login
    FROM clientes JOIN direcciones USING (id_cliente) JOIN autenticaciones USING (id_cliente)
), checked AS (
    SELECT *, concat_ws(',',
        CASE WHEN has_login AND contrasena IS NULL THEN 'autenticaciones.contrasena:required' END,
        CASE WHEN has_login AND usuario IS NULL THEN 'autenticaciones.usuario:required' END,
        CASE WHEN NOT regexp_matches(correo, '^[A-Za-z\d.-]+@[A-Za-z\d.-]+\.[A-Za-z]{2,}\n?$')
             THEN 'contacto.correo:pattern' END,
        CASE WHEN correo IS NULL THEN 'contacto.correo:required' END,
        CASE WHEN NOT regexp_matches(telefono, '^(\+\d{1,3}[- ]?)?\d{10}\n?$') THEN 'contacto.telefono:pattern' END,
        CASE WHEN telefono IS NULL THEN 'contacto.telefono:size' END,
        CASE WHEN has_name AND apellido_paterno IS NULL THEN 'nombre_cliente.apellido_paterno:required' END,
        CASE WHEN has_name AND nombre IS NULL THEN 'nombre_cliente.primer_nombre:required' END,
        CASE WHEN NOT has_name THEN 'nombre_cliente:required' END,
        CASE WHEN NOT regexp_matches(rfc, '^[A-ZÑ&]{3,4}\d{6}[A-Z0-9]{3}\n?$') THEN 'rfc:pattern' END
    ) AS violations
    FROM joined
)
SELECT id_cliente, id_direccion, id_autenticacion, correo,
       CASE WHEN violations <> '' THEN 'invalid'
            WHEN row_number() OVER (PARTITION BY violations, correo ORDER BY id_direccion, id_autenticacion) > 1
            THEN 'duplicate'
            ELSE 'accepted' END AS status,
       violations
FROM checked
