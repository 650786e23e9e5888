WITH held AS (SELECT DISTINCT patient_id, facility_id, visit_timestamp, true AS is_held FROM ${held_visits})
SELECT strftime(visit_timestamp, '%Y-%m') AS visit_month, count(*) AS source_rows,
    count(*) - count(is_held) AS missing_rows
FROM ${offered_visits} LEFT JOIN held USING (patient_id, facility_id, visit_timestamp)
WHERE patient_id IS NOT NULL AND facility_id IS NOT NULL
GROUP BY 1
