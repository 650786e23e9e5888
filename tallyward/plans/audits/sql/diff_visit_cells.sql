WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY side, patient_id, facility_id, visit_timestamp
        ORDER BY treatment_cost NULLS LAST, duration_minutes NULLS LAST) AS occurrence
    FROM ${both_sides}
), cells AS (
    SELECT *, unnest(['treatment_cost', 'duration_minutes']) AS column_name,
        unnest(CAST([treatment_cost, duration_minutes] AS DECIMAL(12, 2)[])) AS amount
    FROM numbered
)
SELECT patient_id, facility_id, visit_timestamp, occurrence, column_name,
    s.amount AS source_value, t.amount AS target_value
FROM cells s JOIN cells t USING (patient_id, facility_id, visit_timestamp, occurrence, column_name)
WHERE s.side = 'source' AND t.side = 'target' AND s.amount IS DISTINCT FROM t.amount
