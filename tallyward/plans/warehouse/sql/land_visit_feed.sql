WITH typed AS (
    SELECT DISTINCT record_id, patient_id, facility_id, moment AS visit_timestamp,
        TRY_CAST(round(TRY_CAST(regexp_extract(cost, '^[^.]*(\.\d{1,3})?') AS DECIMAL(38, 3)), 2)
            AS DECIMAL(10, 2)) AS treatment_cost,
        TRY_CAST(whole_minutes AS INTEGER) AS duration_minutes
    FROM ${parsed_feed}
)
SELECT *, CASE
        WHEN patient_id IS NULL OR facility_id IS NULL THEN 'missing_id'
        WHEN visit_timestamp IS NULL THEN 'bad_timestamp'
        WHEN treatment_cost IS NULL THEN 'bad_cost'
        WHEN duration_minutes IS NULL THEN 'bad_duration'
    END AS reject_reason
FROM typed
