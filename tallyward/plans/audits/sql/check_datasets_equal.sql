SELECT * EXCLUDE (side), count(*) FILTER (side = 'source') AS source_rows,
    count(*) FILTER (side = 'target') AS target_rows
FROM ${both_sides}
GROUP BY ALL HAVING source_rows <> target_rows
