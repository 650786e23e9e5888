WITH named AS (
    SELECT file_id, generate_subscripts(header, 1) AS place, unnest(header) AS column_name
    FROM ${roster_headers}
), fields AS (
    SELECT file_id, generate_subscripts(fields, 1) AS place, unnest(fields) AS field
    FROM ${roster_records}
    WHERE NOT is_header AND len(fields) <= len(header)
)
SELECT file_id, CAST(place AS INTEGER) AS column_no, column_name,
    CASE
        WHEN count(field) = 0 THEN 'empty'
        WHEN bool_and(regexp_full_match(field, '-?\d+') AND TRY_CAST(field AS BIGINT) IS NOT NULL)
            THEN 'bigint'
        WHEN bool_and(regexp_full_match(field, '-?\d+(\.\d+)?')) THEN 'double'
        WHEN bool_and(lower(field) IN ('true', 'false')) THEN 'boolean'
        ELSE 'string'
    END AS inferred_type,
    count(field) AS filled_values
FROM named LEFT JOIN (SELECT * FROM fields WHERE field <> '') USING (file_id, place)
GROUP BY file_id, place, column_name
