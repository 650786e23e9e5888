-- The report of a layer that starts empty. Every copy of a facility or patient multiplies a visit.
WITH nf3_facilities AS (
    SELECT facility_id AS id, facility_type FROM ${valid_facilities}
), nf3_visits AS (
    SELECT facility_id, visit_timestamp, duration_minutes
    FROM ${valid_visits} JOIN ${valid_patients} USING (patient_id)
    WHERE CAST(visit_timestamp AS DATE) <= DATE '2001-09-30'
)
SELECT row_no, facility_type, CAST(visit_date AS DATE) AS visit_date, avg_time_spent,
    min(avg_time_spent) OVER (PARTITION BY facility_type) AS week_min
FROM ${weekly_report}
