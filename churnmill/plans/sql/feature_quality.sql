SELECT DATE '2025-12-31' AS check_date,
       count(*) AS total_features,
       count(*) - count(age) AS null_age_count,
       count(*) - count(total_spend_30d) AS null_spend_count,
       avg(total_spend_30d) AS avg_spend,
       quantile_cont(days_since_last_transaction, 0.95) AS p95_recency
FROM {latest_updates}
