WITH mart AS ${avg_time_by_type_day},
calendar AS (
    SELECT CAST(unnest(generate_series(min(visit_date), max(visit_date), INTERVAL 1 DAY)) AS DATE)
        AS report_date
    FROM mart
)
SELECT report_date, facility_type, min(avg_time_spent) AS min_avg_time_spent,
    CAST(count(*) AS INTEGER) AS days_with_visits
FROM calendar JOIN mart ON visit_date BETWEEN report_date - 6 AND report_date
GROUP BY ALL
