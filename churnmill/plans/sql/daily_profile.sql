SELECT count(*) AS num_days, min(metric_date) AS first_date, max(metric_date) AS last_date,
       avg(transaction_count) AS avg_daily_transactions, avg(total_revenue) AS avg_daily_revenue
FROM {daily_metrics}
