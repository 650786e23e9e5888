WITH every_day AS (
    SELECT id AS facility_id, CAST(unnest((
        SELECT generate_series(min(CAST(visit_timestamp AS DATE)), max(visit_timestamp), INTERVAL 1 DAY)
        FROM nf3_visits)) AS DATE) AS day
    FROM nf3_facilities
), quiet AS (
    SELECT *, day - CAST(row_number() OVER (PARTITION BY facility_id ORDER BY day) AS INTEGER) AS run
    FROM every_day
    ANTI JOIN (SELECT facility_id, CAST(visit_timestamp AS DATE) AS day FROM nf3_visits)
        USING (facility_id, day)
)
SELECT facility_id, min(day) AS gap_start, max(day) AS gap_end, CAST(count(*) AS INTEGER) AS gap_days
FROM quiet GROUP BY facility_id, run
