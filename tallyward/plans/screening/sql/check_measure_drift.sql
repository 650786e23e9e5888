WITH visits AS (
    SELECT false AS is_new, f.external_id AS facility_id, treatment_cost, duration_minutes
    FROM nf3_visits v JOIN nf3_facilities f ON f.id = v.facility_id
    UNION ALL
    SELECT true, facility_id, treatment_cost, duration_minutes FROM src_visits
    WHERE facility_id IS NOT NULL AND CAST(visit_timestamp AS DATE) > DATE '2001-06-30'
), measured (is_new, facility_id, measure_name, value) AS (
    SELECT is_new, facility_id, 'treatment_cost', CAST(treatment_cost AS DECIMAL(12, 2)) FROM visits
    UNION ALL SELECT is_new, facility_id, 'duration_minutes', duration_minutes FROM visits
), running AS (
    SELECT facility_id, measure_name,
        count(*) FILTER (NOT is_new) OVER whole AS n, count(*) FILTER (is_new) OVER whole AS m,
        count(*) FILTER (NOT is_new) OVER up_to AS n_up_to, count(*) FILTER (is_new) OVER up_to AS m_up_to
    FROM measured WHERE value IS NOT NULL
    WINDOW whole AS (PARTITION BY facility_id, measure_name),
        up_to AS (PARTITION BY facility_id, measure_name ORDER BY value)
)
SELECT facility_id, measure_name, n AS history_values, m AS new_values,
    max(abs(n_up_to / nullif(n, 0) - m_up_to / nullif(m, 0))) AS distance,
    CASE WHEN distance IS NULL THEN 'skipped' WHEN distance > 1.95 * sqrt(1 / n + 1 / m) THEN 'failed'
        ELSE 'passed' END AS status
FROM running GROUP BY facility_id, measure_name, n, m
