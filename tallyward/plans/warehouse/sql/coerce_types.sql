SELECT record_id, moment AS visit_timestamp, CAST(cost AS DOUBLE) AS treatment_cost,
    TRY_CAST(whole_minutes AS BIGINT) AS duration_minutes,
    coalesce(
        (f.visit_timestamp <> '' AND moment IS NULL)
        OR (regexp_full_match(f.duration_minutes, '[+-]?\d+(\.\d+)?')
            AND TRY_CAST(whole_minutes AS BIGINT) IS NULL),
        false
    ) AS strict_error
FROM ${parsed_feed} f
