WITH held AS (SELECT DISTINCT patient_id, facility_id, visit_timestamp, true AS is_held FROM ${held_visits})
SELECT strftime(visit_timestamp, '%Y-%m') AS visit_month,
    CASE
        WHEN patient_id IS NULL OR facility_id IS NULL OR visit_timestamp IS NULL
            OR treatment_cost IS NULL OR duration_minutes IS NULL THEN 'incomplete'
        WHEN CAST(visit_timestamp AS DATE) > DATE '2001-06-30' THEN 'after_cutoff'
        WHEN facility_id NOT IN (SELECT external_id FROM nf3_facilities) THEN 'unknown_facility'
        WHEN patient_id NOT IN (SELECT external_id FROM nf3_patients) THEN 'unknown_patient'
        WHEN is_held THEN 'loaded'
        ELSE 'pending'
    END AS fate,
    count(*) AS row_count,
    CAST(coalesce(sum(treatment_cost), 0) AS DECIMAL(20, 2)) AS total_cost
FROM src_visits LEFT JOIN held USING (patient_id, facility_id, visit_timestamp)
GROUP BY 1, 2
