SELECT * FROM {daily_metrics} ORDER BY metric_date DESC LIMIT 7
