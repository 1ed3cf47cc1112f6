-- uses: checked_files
SELECT
    field.key AS field,
    CASE
        WHEN field.type = 'VARCHAR' THEN 'string'
        WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(field.type)
    END AS json_type,
    count(*) AS files,
    count(*) / (SELECT count(body) FROM checked_files) AS share,
    min(received_at) AS first_received,
    max(received_at) AS last_received
FROM checked_files, json_each(body) AS field
GROUP BY 1, 2
