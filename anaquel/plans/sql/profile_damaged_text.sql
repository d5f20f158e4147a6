-- Each table gets one uncounted row of nulls, so that the columns of an empty table are listed too.
WITH cells AS (
    SELECT 'clientes' AS table_name, *
    FROM (SELECT true AS counts, * EXCLUDE (id_cliente) FROM clientes
          UNION ALL BY NAME SELECT false AS counts)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (counts))))
    UNION ALL
    SELECT 'proveedores' AS table_name, *
    FROM (SELECT true AS counts, * EXCLUDE (id_proveedor) FROM proveedores
          UNION ALL BY NAME SELECT false AS counts)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (counts))))
    UNION ALL
    SELECT 'direcciones' AS table_name, *
    FROM (SELECT true AS counts, * EXCLUDE (id_direccion, id_cliente) FROM direcciones
          UNION ALL BY NAME SELECT false AS counts)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (counts))))
    UNION ALL
    SELECT 'direcciones_proveedores' AS table_name, *
    FROM (SELECT true AS counts, * EXCLUDE (id_direccion_proveedor, id_proveedor) FROM direcciones_proveedores
          UNION ALL BY NAME SELECT false AS counts)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (counts))))
    UNION ALL
    SELECT 'productos' AS table_name, *
    FROM (SELECT true AS counts, * EXCLUDE (id_producto, precio, stock, id_categoria) FROM productos
          UNION ALL BY NAME SELECT false AS counts)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (counts))))
)
SELECT table_name, column_name,
       count(*) FILTER (counts AND cell IS NULL) AS n_null,
       count(*) FILTER (cell = '') AS n_empty,
       count(*) FILTER (regexp_matches(cell, '^[ \t\r\n]|[ \t\r\n]$')) AS n_padded,
       count(*) FILTER (regexp_matches(cell, '[A-Za-z]\?|\?[A-Za-z]')) AS n_lost_accent,
       count(*) FILTER (column_name = 'codigo_postal' AND regexp_full_match(cell, '[0-9]{4}')) AS n_short_code
FROM cells
GROUP BY table_name, column_name
