SELECT coalesce(e.facility_type, p.facility_type) AS facility_type,
    coalesce(e.full_name, p.full_name) AS full_name,
    CASE WHEN p.facility_type IS NULL THEN 'missing'
        WHEN e.facility_type IS NULL THEN 'unexpected' ELSE 'different' END AS finding,
    e.sum_treatment_cost AS expected_total, p.sum_treatment_cost AS published_total
FROM ${cost_by_type_patient} e
FULL JOIN ${cost_as_shipped} p
    ON e.facility_type = p.facility_type AND e.full_name IS NOT DISTINCT FROM p.full_name
WHERE e.sum_treatment_cost IS DISTINCT FROM p.sum_treatment_cost
