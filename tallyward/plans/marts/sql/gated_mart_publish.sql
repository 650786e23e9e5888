SELECT * FROM mart_snapshots
WHERE snapshot_id NOT IN (SELECT snapshot_id FROM ${audit_mart_snapshots} WHERE status = 'failed')
