-- The stripped feed, with each text that is of the right form picked out.
SELECT *,
    CASE WHEN regexp_full_match(visit_timestamp, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
        AND visit_timestamp >= '0001' THEN TRY_CAST(visit_timestamp AS TIMESTAMP) END AS moment,
    CASE WHEN regexp_full_match(treatment_cost, '[+-]?\d+(\.\d+)?') THEN treatment_cost END AS cost,
    CASE WHEN regexp_full_match(duration_minutes, '[+-]?\d+(\.0+)?')
        THEN split_part(duration_minutes, '.', 1) END AS whole_minutes
FROM ${normalize_for_compare}
