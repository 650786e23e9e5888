SELECT * FROM ${daily_time}
