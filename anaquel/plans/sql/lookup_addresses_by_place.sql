SELECT DISTINCT request_no, id_direccion_proveedor AS id_direccion, estado, municipio, localidad, calle, codigo_postal
FROM (VALUES (1, 'Valdemira', 'Villa Lumbre'), (2, 'Río Zafiro', NULL)) AS requests (request_no, state, municipality)
JOIN direcciones_proveedores ON estado = state AND (municipality IS NULL OR municipio = municipality)
