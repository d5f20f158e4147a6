SELECT id_cliente, id_direccion,
       concat_ws(',', 'id_cliente',
                 if(coalesce(nombre, apellido_paterno, apellido_materno) IS NULL, NULL, 'nombre_cliente'),
                 'contacto', if(rfc IS NULL, NULL, 'rfc'), if(nombre_empresa IS NULL, NULL, 'nombre_empresa'),
                 'direcciones', if(coalesce(usuario, contrasena) IS NULL, NULL, 'autenticaciones')) AS top_keys,
       nombre AS primer_nombre, apellido_paterno, apellido_materno,
       (telefono IS NOT NULL)::INT AS n_phones, telefono, correo, rfc, nombre_empresa, usuario, contrasena
FROM clientes JOIN direcciones USING (id_cliente) JOIN autenticaciones USING (id_cliente)
