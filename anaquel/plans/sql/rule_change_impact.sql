WITH judged (id_cliente, field, field_value, passed, passes) AS (
    SELECT id_cliente, 'apellido_materno', apellido_materno, apellido_materno IS NOT NULL, true FROM clientes
    UNION ALL
    SELECT id_cliente, 'telefono', telefono, true, telefono IS NOT NULL FROM clientes
    UNION ALL
    SELECT id_cliente, 'correo', correo,
           coalesce(regexp_matches(correo, '^[A-Za-z\d.-]+@[A-Za-z\d.-]+[.][A-Za-z\d.-]+\n?$'), true),
           coalesce(regexp_matches(correo, '^[A-Za-z\d.-]+@[A-Za-z\d.-]+\.[A-Za-z]{2,}\n?$'), false)
    FROM clientes
    UNION ALL
    SELECT id_cliente, 'nombre_empresa', nombre_empresa,
           coalesce(regexp_matches(nombre_empresa, '^[a-zA-Z0-9\s\v]+$'), true), true
    FROM clientes
)
SELECT id_cliente, field, if(passes, 'newly_accepted', 'newly_rejected') AS effect, field_value
FROM judged
WHERE passed <> passes
