-- JSON keys per source and how their values are written.
WITH m AS (
    SELECT decode(value) AS j FROM message_log
    WHERE value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
), kv AS (
    SELECT CASE WHEN json_type(j, '$.data_source') = 'VARCHAR'
                THEN json_extract_string(j, '$.data_source') END AS data_source,
           unnest(json_keys(j)) AS field, j
    FROM m
), t AS (
    SELECT data_source, field, json_type(j, '$."' || field || '"') AS kind FROM kv
)
SELECT data_source, field, count(*) AS messages,
       count(*) FILTER (WHERE kind IN ('UBIGINT', 'BIGINT', 'HUGEINT')) AS as_integer,
       count(*) FILTER (WHERE kind = 'DOUBLE') AS as_decimal,
       count(*) FILTER (WHERE kind = 'VARCHAR') AS as_text,
       count(*) FILTER (WHERE kind IN ('NULL', 'BOOLEAN', 'OBJECT', 'ARRAY')) AS as_other
FROM t
GROUP BY data_source, field
