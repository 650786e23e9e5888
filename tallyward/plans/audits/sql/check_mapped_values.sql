WITH known AS ${audited_columns},
rules AS (
    SELECT mapping_id, source_column, target_column, CASE
            WHEN transformation <> 'none' THEN 'ignored'
            WHEN (s.column_type = t.column_type) IS NOT TRUE THEN 'error'
        END AS not_run
    FROM column_mappings
    LEFT JOIN known s ON s.dataset = source_table AND s.column_name = source_column
    LEFT JOIN known t ON t.dataset = target_table AND t.column_name = target_column
    WHERE source_table = 'src_patients' AND target_table = 'nf3_patients'
), offered AS (
    FROM (SELECT patient_id AS pair_key, CAST(COLUMNS(*) AS VARCHAR) FROM src_patients)
    UNPIVOT INCLUDE NULLS (cell FOR source_column IN (COLUMNS(* EXCLUDE (pair_key))))
), held AS (
    FROM (SELECT external_id AS pair_key, CAST(COLUMNS(*) AS VARCHAR) FROM nf3_patients)
    UNPIVOT INCLUDE NULLS (cell FOR target_column IN (COLUMNS(* EXCLUDE (pair_key))))
), counts AS (
    SELECT mapping_id, count(*) FILTER (s.cell IS DISTINCT FROM t.cell) AS wrong, count(*) AS pairs
    FROM rules JOIN offered s USING (source_column) JOIN held t USING (target_column, pair_key)
    GROUP BY 1
)
SELECT mapping_id, coalesce(not_run, if(wrong > 0, 'failed', 'passed')) AS status,
    if(not_run IS NULL, coalesce(wrong, 0), NULL) AS mismatches,
    if(not_run IS NULL, coalesce(pairs, 0), NULL) AS compared_pairs
FROM rules LEFT JOIN counts USING (mapping_id)
