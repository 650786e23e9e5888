SELECT patient_id, facility_id, visit_timestamp, count(*) AS copies,
    min(landed_on) AS first_landed_on, max(landed_on) AS last_landed_on,
    count(DISTINCT {'cost': treatment_cost, 'minutes': duration_minutes}) > 1 AS is_conflict
FROM src_visits
GROUP BY ALL HAVING copies > 1
