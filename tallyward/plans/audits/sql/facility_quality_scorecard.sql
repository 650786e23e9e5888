WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY patient_id, facility_id, visit_timestamp ORDER BY landed_on)
            AS copy_no,
        EXISTS (SELECT 1 FROM src_patients p WHERE p.patient_id = v.patient_id) AS is_known
    FROM src_visits v
)
SELECT facility_id, strftime(landed_on, '%Y-%m') AS landed_month, count(*) AS total_rows,
    count(*) FILTER (patient_id IS NULL OR facility_id IS NULL OR visit_timestamp IS NULL
        OR treatment_cost IS NULL OR duration_minutes IS NULL) AS incomplete_rows,
    count(*) FILTER (treatment_cost NOT BETWEEN 50 AND 5000 OR duration_minutes NOT BETWEEN 15 AND 60)
        AS out_of_range_rows,
    count(*) FILTER (patient_id IS NOT NULL AND NOT is_known) AS orphan_rows,
    count(*) FILTER (landed_on - CAST(visit_timestamp AS DATE) > 7) AS late_rows,
    count(*) FILTER (copy_no > 1) AS repeated_rows
FROM numbered GROUP BY ALL
