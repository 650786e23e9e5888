-- A key is inserted by the first run that can load any of its rows, with all rows that run sees.
WITH runs (run_no, day) AS (VALUES
    (1, DATE '2000-06-30'), (2, DATE '2001-03-31'), (3, DATE '2001-09-30'), (4, DATE '2001-09-30')
), facilities AS (
    SELECT facility_id, run_no FROM ${valid_facilities} JOIN runs ON landed_on <= day
    QUALIFY run_no = min(run_no) OVER (PARTITION BY facility_id)
), patients AS (
    SELECT patient_id, run_no FROM ${valid_patients} JOIN runs ON landed_on <= day
    QUALIFY run_no = min(run_no) OVER (PARTITION BY patient_id)
), visits AS (
    SELECT r.run_no
    FROM ${valid_visits} v
    JOIN runs r ON landed_on <= day AND CAST(visit_timestamp AS DATE) <= day
    JOIN facilities f ON f.facility_id = v.facility_id AND f.run_no <= r.run_no
    JOIN patients p ON p.patient_id = v.patient_id AND p.run_no <= r.run_no
    QUALIFY r.run_no = min(r.run_no) OVER (PARTITION BY v.facility_id, v.patient_id, visit_timestamp)
), inserted (table_name, run_no) AS (
    SELECT 'facilities', run_no FROM facilities
    UNION ALL SELECT 'patients', run_no FROM patients
    UNION ALL SELECT 'visits', run_no FROM visits
), grid AS (
    SELECT run_no, unnest(['facilities', 'patients', 'visits']) AS table_name FROM runs
)
SELECT g.run_no, g.table_name,
    count(*) FILTER (i.run_no = g.run_no) AS inserted_rows,
    count(*) FILTER (i.run_no <= g.run_no) AS total_rows
FROM grid g LEFT JOIN inserted i USING (table_name)
GROUP BY ALL
