SELECT hour_start, count(*) AS records,
    count(*) FILTER (reject_reason IS NULL) AS accepted,
    count(*) FILTER (reject_reason = 'missing_id') AS missing_id,
    count(*) FILTER (reject_reason = 'bad_timestamp') AS bad_timestamp,
    count(*) FILTER (reject_reason = 'bad_cost') AS bad_cost,
    count(*) FILTER (reject_reason = 'bad_duration') AS bad_duration
FROM ${land_visit_feed}
JOIN (
    SELECT DISTINCT record_id, date_trunc('hour', received_at) AS hour_start FROM ${normalize_for_compare}
) USING (record_id)
GROUP BY 1
