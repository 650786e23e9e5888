SELECT patient_id, nullif(first_name, '') AS first_name, nullif(last_name, '') AS last_name,
    date_of_birth, nullif(address, '') AS address, landed_on
FROM src_patients
