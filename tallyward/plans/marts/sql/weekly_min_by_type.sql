SELECT facility_type, min(avg_time_spent) AS min_avg_time_spent FROM ${weekly_report} GROUP BY 1
