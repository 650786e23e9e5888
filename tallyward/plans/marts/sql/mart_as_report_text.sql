-- DuckDB prints the shortest digits itself; only its exponent and its ".0" have to go.
WITH printed AS (
    SELECT *, CAST(avg_time_spent AS VARCHAR) AS plain,
        regexp_replace(split_part(plain, 'e', 1), '\D', '', 'g') AS digits,
        TRY_CAST(split_part(plain, 'e', 2) AS INTEGER) AS exponent,
        if(avg_time_spent < 0, '-', '') AS minus
    FROM mart_snapshots
    WHERE CAST(visit_date AS DATE) = DATE '2025-11-20'
)
SELECT snapshot_id,
    coalesce(regexp_replace(facility_type, ${edge_white_space}, '', 'g'), '') AS facility_type,
    strftime(visit_date, '%Y-%m-%d') AS visit_date,
    CASE
        WHEN avg_time_spent IS NULL OR NOT isfinite(avg_time_spent) THEN ''
        WHEN exponent < 0 THEN minus || '0.' || repeat('0', -exponent - 1) || digits
        WHEN exponent > 0 THEN minus || rpad(digits, exponent + 1, '0')
        ELSE regexp_replace(plain, '\.0$', '')
    END AS avg_time_spent
FROM printed
