WITH orphans (dataset, column_name, orphan_id) AS (
    SELECT 'src_visits', 'patient_id', patient_id
    FROM src_visits ANTI JOIN src_patients USING (patient_id)
    UNION ALL
    SELECT 'src_visits', 'facility_id', facility_id
    FROM src_visits ANTI JOIN src_facilities USING (facility_id)
    UNION ALL
    SELECT 'nf3_visits', 'patient_id', patient_id
    FROM nf3_visits ANTI JOIN nf3_patients p ON p.id = patient_id
    UNION ALL
    SELECT 'nf3_visits', 'facility_id', facility_id
    FROM nf3_visits ANTI JOIN nf3_facilities f ON f.id = facility_id
)
SELECT *, count(*) AS row_count FROM orphans WHERE orphan_id IS NOT NULL GROUP BY ALL
