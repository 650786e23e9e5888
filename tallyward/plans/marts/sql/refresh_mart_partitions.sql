WITH refreshed AS (
    WITH nf3_facilities AS ${loaded_facilities}, nf3_visits AS ${loaded_visits}
    SELECT * FROM ${min_time_by_facility_day} WHERE partition_date BETWEEN '2001-06' AND '2001-09'
)
SELECT * FROM refreshed
UNION ALL
SELECT * FROM ${min_time_by_facility_day}
WHERE partition_date NOT IN (SELECT partition_date FROM refreshed)
