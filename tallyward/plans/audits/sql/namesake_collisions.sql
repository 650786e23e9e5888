WITH people AS (
    SELECT facility_type,
        regexp_replace(first_name || ' ' || last_name, ${edge_white_space}, '', 'g') AS full_name,
        p.external_id, sum(treatment_cost) AS cost
    FROM nf3_visits v
    JOIN nf3_facilities f ON f.id = v.facility_id
    JOIN nf3_patients p ON p.id = v.patient_id
    GROUP BY ALL
)
SELECT facility_type, full_name, count(*) AS patient_count,
    CAST(sum(cost) AS DECIMAL(20, 2)) AS sum_treatment_cost,
    CAST(max(cost) AS DECIMAL(20, 2)) AS largest_patient_cost
FROM people GROUP BY ALL HAVING count(*) > 1
