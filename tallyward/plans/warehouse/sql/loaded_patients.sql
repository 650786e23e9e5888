-- The patients after a load.
SELECT id, external_id, first_name, last_name FROM main.nf3_patients
UNION ALL
SELECT greatest(0, (SELECT max(id) FROM main.nf3_patients), (SELECT max(patient_id) FROM main.nf3_visits))
        + row_number() OVER (ORDER BY patient_id, first_name, last_name),
    patient_id, first_name, last_name
FROM ${valid_patients}
WHERE patient_id NOT IN (SELECT external_id FROM main.nf3_patients)
