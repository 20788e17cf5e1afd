WITH stored(table_name, id, day) AS (
    SELECT 'raw_customers', customer_id::TEXT, customer_since_date FROM raw_customers
    UNION ALL SELECT 'raw_transactions', transaction_id::TEXT, transaction_date FROM raw_transactions
    UNION ALL SELECT 'customer_labels', customer_id::TEXT, timezone('UTC', label_timestamp)::DATE FROM customer_labels
    UNION ALL SELECT 'daily_metrics', metric_date::TEXT, metric_date FROM {daily_metrics}
)
SELECT table_name, count(id) AS row_count, count(DISTINCT id) AS distinct_keys,
       min(day) AS first_date, max(day) AS last_date, (max(day) - min(day))::INT AS span_days
FROM unnest(['raw_customers', 'raw_transactions', 'customer_labels', 'daily_metrics']) names(table_name)
LEFT JOIN stored USING (table_name)
GROUP BY table_name
