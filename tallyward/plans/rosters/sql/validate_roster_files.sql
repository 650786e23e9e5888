WITH people AS MATERIALIZED ${read_roster_csv},
firsts AS (
    SELECT * FROM people QUALIFY line_no = min(line_no) OVER (PARTITION BY file_id, id)
), counts AS (
    SELECT file_id,
        CAST(file_id NOT IN (SELECT file_id FROM people) AS BIGINT) AS not_empty,
        (SELECT count(*) - count(DISTINCT (id, name, age, email, is_active))
            FROM people p WHERE p.file_id = h.file_id) AS duplicates,
        CAST(header <> ['id', 'name', 'age', 'email'] AS BIGINT) AS "columns",
        (SELECT count(*) FROM ${check_email_pattern} e WHERE e.file_id = h.file_id) AS email,
        CAST(file_id NOT IN (SELECT file_id FROM firsts WHERE id = 1 AND NOT is_active) AS BIGINT)
            AS id_1_inactive,
        CAST(file_id NOT IN (SELECT file_id FROM firsts WHERE id = 2 AND is_active) AS BIGINT)
            AS id_2_active,
        CAST(NULL AS BIGINT) AS age_range
    FROM ${roster_headers} h
)
SELECT file_id, check_name,
    CASE WHEN violations IS NULL THEN 'skipped'
        ELSE if(check_name = 'duplicates', 'x', '') || if(violations = 0, 'passed', 'failed') END AS status,
    violations
FROM counts UNPIVOT INCLUDE NULLS (violations FOR check_name IN (COLUMNS(* EXCLUDE (file_id))))
