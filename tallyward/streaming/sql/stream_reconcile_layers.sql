WITH keys AS (
    SELECT visit_timestamp, bool_or(side = 'source') AS offered, bool_or(side = 'target') AS held
    FROM ${both_sides}
    WHERE patient_id IS NOT NULL AND facility_id IS NOT NULL
    GROUP BY patient_id, facility_id, visit_timestamp
)
SELECT CAST(visit_timestamp AS DATE) AS visit_date, count(*) FILTER (offered AND held) AS matched_keys,
    count(*) FILTER (NOT held) AS source_only_keys, count(*) FILTER (NOT offered) AS target_only_keys
FROM keys GROUP BY 1
