WITH features AS (
    SELECT age, total_spend_30d AS spend, days_since_last_transaction AS recency FROM {latest_updates}
)
SELECT count(*) AS total_rows,
       count(*) - count(age) AS null_age,
       count(*) - count(spend) AS null_spend,
       count(*) - count(recency) AS null_recency,
       (count(age) + count(spend) + count(recency)) / nullif(3 * count(*), 0) AS completeness_rate,
       min(age) AS min_age, max(age) AS max_age,
       min(spend) AS min_spend, max(spend) AS max_spend,
       min(recency) AS min_recency, max(recency) AS max_recency,
       count(*) FILTER (age < 18 OR age > 100) AS invalid_age_count,
       count(*) FILTER (spend < 0) AS negative_spend_count,
       avg(recency) AS avg_recency,
       quantile_cont(recency, 0.95) AS p95_recency,
       count(*) FILTER (recency > 60) AS stale_count,
       stale_count / nullif(count(*), 0) AS stale_fraction
FROM features
