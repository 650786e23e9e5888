WITH types AS (
    SELECT external_id AS facility_id, facility_type FROM nf3_facilities
    QUALIFY id = min(id) OVER (PARTITION BY external_id)
), days AS (
    SELECT facility_type, CAST(visit_timestamp AS DATE) AS visit_date,
        count(*) AS n, sum(duration_minutes) AS total,
        count(*) FILTER (landed_on <= DATE '2001-06-30') AS early_n,
        sum(duration_minutes) FILTER (landed_on <= DATE '2001-06-30') AS early_total
    FROM ${valid_visits} JOIN types USING (facility_id)
    WHERE visit_date <= DATE '2001-06-30'
    GROUP BY ALL
)
SELECT facility_type, visit_date, n - early_n AS late_visits,
    CAST(sign(early_total) * ((200 * abs(early_total) + early_n) // nullif(2 * early_n, 0)) AS BIGINT) / 100
        AS avg_before,
    CAST(sign(total) * ((200 * abs(total) + n) // (2 * n)) AS BIGINT) / 100 AS avg_after
FROM days WHERE n > early_n
