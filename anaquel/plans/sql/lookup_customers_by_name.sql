SELECT request_no, id_cliente, nombre AS primer_nombre, apellido_paterno, apellido_materno, correo
FROM (VALUES (1, 'Inés', 'Tarvélez'), (2, 'Tomás', 'Olmiño'), (3, 'Úrsula', NULL))
    AS requests (request_no, first_name, surname)
JOIN clientes ON nombre = first_name AND (surname IS NULL OR apellido_paterno = surname)
