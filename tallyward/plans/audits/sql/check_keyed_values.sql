WITH firsts AS (
    SELECT patient_id, address FROM src_patients
    QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY landed_on, address NULLS LAST) = 1
)
SELECT id, external_id, p.address AS expected_address, f.address AS actual_address,
    CASE WHEN patient_id IS NULL THEN 'no_row'
        WHEN p.address = f.address THEN 'passed' ELSE 'mismatch' END AS status
FROM nf3_patients p LEFT JOIN firsts f ON patient_id = external_id
