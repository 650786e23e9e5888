-- The source visits that meet the constraints.
SELECT * FROM src_visits
WHERE patient_id IS NOT NULL AND facility_id IS NOT NULL AND visit_timestamp IS NOT NULL
    AND treatment_cost IS NOT NULL AND duration_minutes IS NOT NULL
