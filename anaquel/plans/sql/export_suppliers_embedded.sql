SELECT id_proveedor, id_direccion_proveedor AS id_direccion,
       concat_ws(',', 'id_proveedor',
                 if(coalesce(nombre_proveedor, apellido_paterno, apellido_materno) IS NULL, NULL, 'nombre_proveedor'),
                 'contacto', 'direcciones_proveedores') AS top_keys,
       nombre_proveedor AS primer_nombre, apellido_paterno, apellido_materno,
       (telefono_proveedor IS NOT NULL)::INT AS n_phones, telefono_proveedor AS telefono, correo_proveedor AS correo,
       estado, municipio, localidad, calle, codigo_postal, descripcion_adicional
FROM proveedores JOIN direcciones_proveedores USING (id_proveedor)
