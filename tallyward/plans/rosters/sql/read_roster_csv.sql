WITH texts AS (
    SELECT file_id, line_no,
        fields[list_position(header, 'id')] AS id,
        fields[list_position(header, 'name')] AS name,
        fields[list_position(header, 'age')] AS age,
        fields[list_position(header, 'email')] AS email,
        fields[list_position(header, 'is_active')] AS is_active
    FROM ${roster_records}
    WHERE NOT is_header AND len(fields) <= len(header)
)
SELECT file_id, line_no,
    CASE WHEN regexp_full_match(id, '-?\d+') THEN TRY_CAST(id AS BIGINT) END AS id,
    nullif(name, '') AS name,
    CASE WHEN regexp_full_match(age, '-?\d+') THEN TRY_CAST(age AS INTEGER) END AS age,
    nullif(email, '') AS email,
    CASE lower(is_active) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_active
FROM texts
