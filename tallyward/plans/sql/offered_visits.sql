-- The source visits that the stored layer should hold.
SELECT patient_id, facility_id, visit_timestamp, treatment_cost, duration_minutes
FROM src_visits
WHERE CAST(visit_timestamp AS DATE) <= DATE '2001-06-30'
