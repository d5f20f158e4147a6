WITH patterned AS (
    SELECT *, '^(\+\d{1,3}[- ]?)?\d{10}\n?$' AS phone, '^[A-Za-z\d.-]+@[A-Za-z\d.-]+\.[A-Za-z]{2,}\n?$' AS email,
           '^[A-ZÑ&]{3,4}\d{6}[A-Z0-9]{3}\n?$' AS tax_id
    FROM clientes
), tidied AS (
    SELECT * REPLACE (
        if(regexp_matches(telefono, phone), telefono, regexp_replace(telefono, '[ \t\r\n()-]', '', 'g')) AS telefono,
        if(regexp_matches(correo, email), correo, regexp_replace(correo, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')) AS correo,
        if(regexp_matches(rfc, tax_id), rfc,
           translate(regexp_replace(rfc, '[ \t\r\n-]', '', 'g'),
                     'abcdefghijklmnñopqrstuvwxyz', 'ABCDEFGHIJKLMNÑOPQRSTUVWXYZ')) AS rfc
    )
    FROM patterned
    WHERE NOT regexp_matches(telefono, phone) OR NOT regexp_matches(correo, email) OR NOT regexp_matches(rfc, tax_id)
)
SELECT id_cliente, telefono, correo, rfc,
       concat_ws(',', if(NOT regexp_matches(correo, email), 'correo', NULL),
                 if(NOT regexp_matches(rfc, tax_id), 'rfc', NULL),
                 if(NOT regexp_matches(telefono, phone), 'telefono', NULL)) AS still_failing,
       still_failing = '' AND telefono IS NOT NULL AND correo IS NOT NULL AS released
FROM tidied
