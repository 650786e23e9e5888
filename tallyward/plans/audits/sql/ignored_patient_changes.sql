WITH latest AS (
    SELECT * FROM ${valid_patients}
    QUALIFY row_number() OVER (PARTITION BY patient_id
        ORDER BY landed_on DESC, first_name DESC, last_name DESC, date_of_birth DESC, address DESC) = 1
), cells AS (
    SELECT id, external_id,
        unnest(['first_name', 'last_name', 'date_of_birth', 'address']) AS column_name,
        unnest([p.first_name, p.last_name, CAST(p.date_of_birth AS VARCHAR), p.address]) AS stored_value,
        unnest([s.first_name, s.last_name, CAST(s.date_of_birth AS VARCHAR), s.address]) AS source_value,
        landed_on
    FROM nf3_patients p JOIN latest s ON patient_id = external_id
)
SELECT * FROM cells WHERE stored_value <> source_value
