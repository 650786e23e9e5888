WITH mart AS ${avg_time_by_type_day}
SELECT CAST(row_number() OVER (ORDER BY mart.visit_date DESC, facility_type DESC) AS INTEGER) AS row_no,
    facility_type, strftime(mart.visit_date, '%Y-%m-%d') AS visit_date, avg_time_spent
FROM mart
WHERE mart.visit_date > (SELECT max(visit_date) - 7 FROM mart)
