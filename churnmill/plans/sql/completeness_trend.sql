SELECT timezone('UTC', feature_timestamp)::DATE AS feature_date,
       count(*) AS total_features,
       avg((age IS NULL)::INT) AS null_age_rate,
       avg((total_spend_30d IS NULL)::INT) AS null_spend_rate,
       avg(list_count([age, total_spend_30d, days_since_last_transaction]) / 3) AS avg_completeness
FROM feature_updates
WHERE feature_timestamp >= TIMESTAMPTZ '2025-12-01 00:00:00+00'
GROUP BY ALL
ORDER BY feature_date DESC
