WITH candidates AS (
    SELECT p.id AS patient_id, f.id AS facility_id, s.* EXCLUDE (patient_id, facility_id)
    FROM ${valid_visits} s
    JOIN (SELECT external_id, min(id) AS id FROM nf3_facilities GROUP BY 1) f ON f.external_id = s.facility_id
    JOIN (SELECT external_id, min(id) AS id FROM nf3_patients GROUP BY 1) p ON p.external_id = s.patient_id
    WHERE CAST(visit_timestamp AS DATE) <= DATE '2001-09-30'
)
SELECT * EXCLUDE (landed_on), count(*) OVER visit AS copies
FROM candidates ANTI JOIN nf3_visits USING (patient_id, facility_id, visit_timestamp)
WINDOW visit AS (PARTITION BY patient_id, facility_id, visit_timestamp)
QUALIFY row_number() OVER (visit ORDER BY landed_on, treatment_cost, duration_minutes) = 1
