SELECT id_cliente, correo, id_autenticacion, usuario, contrasena,
       count(id_autenticacion) OVER (PARTITION BY id_cliente) AS n_logins, n_logins > 1 AS ambiguous
FROM clientes LEFT JOIN autenticaciones USING (id_cliente)
QUALIFY row_number() OVER (PARTITION BY id_cliente ORDER BY id_autenticacion) = 1
