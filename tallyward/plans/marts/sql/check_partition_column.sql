SELECT snapshot_id, partition_date, strftime(visit_date, '%Y-%m') AS expected_partition,
    count(*) AS row_count
FROM mart_snapshots
WHERE partition_date IS DISTINCT FROM expected_partition
GROUP BY ALL
