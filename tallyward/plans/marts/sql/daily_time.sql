-- Visits and their mean length per facility type and day, computed in whole numbers.
SELECT facility_type, CAST(visit_timestamp AS DATE) AS visit_date, count(*) AS visit_count,
    CAST(sign(sum(duration_minutes))
        * ((200 * abs(sum(duration_minutes)) + count(*)) // (2 * count(*))) AS BIGINT) / 100
        AS avg_time_spent,
    strftime(CAST(visit_timestamp AS DATE), '%Y-%m') AS partition_date
FROM nf3_visits v JOIN nf3_facilities f ON f.id = v.facility_id
GROUP BY 1, 2
