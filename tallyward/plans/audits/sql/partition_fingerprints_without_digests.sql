WITH copies AS (
    SELECT * EXCLUDE (side), count(*) FILTER (side = 'source') AS offered,
        count(*) FILTER (side = 'target') AS held
    FROM ${both_sides} GROUP BY ALL
)
SELECT facility_id, CAST(visit_timestamp AS DATE) AS visit_date,
    CAST(sum(offered) AS BIGINT) AS source_rows, CAST(sum(held) AS BIGINT) AS target_rows,
    bool_and(offered = held) AS is_equal
FROM copies GROUP BY ALL
