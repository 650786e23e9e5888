-- The source patients that meet the constraints.
SELECT * FROM src_patients
WHERE patient_id IS NOT NULL AND date_of_birth IS NOT NULL AND address IS NOT NULL
    AND length(first_name) <= 50 AND length(last_name) <= 50
