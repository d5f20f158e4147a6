WITH cells AS (
    SELECT 'clientes' AS table_name, id_cliente AS source_id, column_name, cell
    FROM clientes UNPIVOT (cell FOR column_name IN (nombre, apellido_paterno, apellido_materno))
    UNION
    SELECT 'proveedores', id_proveedor, column_name, cell
    FROM proveedores UNPIVOT (cell FOR column_name IN (nombre_proveedor, apellido_paterno, apellido_materno))
    UNION
    SELECT 'direcciones', id_direccion, column_name, cell
    FROM direcciones UNPIVOT (cell FOR column_name IN (estado, municipio, localidad))
    UNION
    SELECT 'direcciones_proveedores', id_direccion_proveedor, column_name, cell
    FROM direcciones_proveedores UNPIVOT (cell FOR column_name IN (estado, municipio, localidad))
), trimmed AS (
    SELECT *, regexp_replace(cell, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS word FROM cells
), spellings AS (
    SELECT word AS suggestion, regexp_replace(word, '[^[:ascii:]]', '?', 'g') AS damaged, count(*) AS n
    FROM trimmed
    WHERE NOT contains(word, '?') AND regexp_matches(word, '[^[:ascii:]]')
    GROUP BY ALL
), best AS (
    SELECT *, n / sum(n) OVER (PARTITION BY damaged) AS confidence
    FROM spellings
    QUALIFY row_number() OVER (PARTITION BY damaged ORDER BY n DESC, suggestion DESC) = 1
)
SELECT table_name, source_id, column_name, cell AS damaged_value, suggestion, confidence
FROM trimmed LEFT JOIN best ON damaged = word
WHERE regexp_matches(cell, '[A-Za-z]\?|\?[A-Za-z]')
