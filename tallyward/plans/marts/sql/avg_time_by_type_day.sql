SELECT * EXCLUDE (visit_count) FROM ${daily_time}
