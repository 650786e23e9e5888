-- The layer audit; the statement that includes it defines counted_visits.
WITH pairs (entity, offered, held, missing) AS (VALUES
    ('facilities', (SELECT count(*) FROM src_facilities), (SELECT count(*) FROM nf3_facilities),
        (SELECT count(*) FROM (
            SELECT facility_id FROM src_facilities EXCEPT SELECT external_id FROM nf3_facilities))),
    ('patients', (SELECT count(*) FROM src_patients), (SELECT count(*) FROM nf3_patients),
        (SELECT count(*) FROM (
            SELECT patient_id FROM src_patients EXCEPT SELECT external_id FROM nf3_patients))),
    ('visits', (SELECT count(*) FROM counted_visits), (SELECT count(*) FROM nf3_visits),
        (SELECT count(*)
        FROM (SELECT DISTINCT patient_id, facility_id, visit_timestamp FROM counted_visits)
        ANTI JOIN ${held_visits} USING (patient_id, facility_id, visit_timestamp)))
), checks (dataset, check_name, violations, total_rows) AS (
    SELECT 'src_' || entity, 'not_empty', CAST(offered = 0 AS BIGINT), offered FROM pairs
    UNION ALL SELECT 'nf3_' || entity, 'not_empty', CAST(held = 0 AS BIGINT), held FROM pairs
    UNION ALL SELECT 'nf3_' || entity, 'row_count', abs(offered - held), held FROM pairs
    UNION ALL SELECT 'nf3_' || entity, 'missing_keys', missing, held FROM pairs
    UNION ALL
    SELECT 'nf3_visits', 'unique',
        count(*) - count(DISTINCT (patient_id, facility_id, visit_timestamp)), count(*)
    FROM nf3_visits
)
SELECT dataset, check_name, if(violations = 0, 'passed', 'failed') AS status, violations, total_rows
FROM checks
