SELECT 'facilities' AS dimension, facility_id AS natural_id, count(*) AS source_rows
FROM src_facilities ANTI JOIN nf3_facilities ON external_id = facility_id
WHERE facility_id IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'patients', patient_id, count(*)
FROM src_patients ANTI JOIN nf3_patients ON external_id = patient_id
WHERE patient_id IS NOT NULL GROUP BY ALL
