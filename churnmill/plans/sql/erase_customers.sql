WITH owners AS (
    SELECT 'raw_transactions' AS table_name, customer_id FROM raw_transactions
    UNION ALL SELECT 'basket_lines', customer_id
    FROM basket_lines LEFT JOIN (SELECT DISTINCT transaction_id, customer_id FROM raw_transactions) USING (transaction_id)
    UNION ALL SELECT 'customer_labels', customer_id FROM customer_labels
    UNION ALL SELECT 'feature_updates', customer_id FROM feature_updates
    UNION ALL SELECT 'stream_events', customer_id FROM stream_events
    UNION ALL SELECT 'inference_log', customer_id FROM inference_log
    UNION ALL SELECT 'ab_assignments', customer_id FROM ab_assignments
    UNION ALL SELECT 'ab_outcomes', customer_id FROM ab_outcomes
    UNION ALL SELECT DISTINCT 'customer_features', customer_id FROM feature_updates
    UNION ALL SELECT DISTINCT 'serving_features', customer_id FROM feature_updates
), judged AS (
    SELECT *, customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM raw_customers) AS goes FROM owners
), names AS (
    SELECT unnest([
        'raw_transactions', 'basket_lines', 'customer_labels', 'feature_updates', 'stream_events', 'inference_log',
        'ab_assignments', 'ab_outcomes', 'customer_features', 'serving_features'
    ]) AS table_name
)
SELECT table_name,
       count(goes) AS rows_before,
       count(*) FILTER (NOT goes) AS rows_after,
       count(DISTINCT customer_id) FILTER (goes) AS customers_erased,
       count(DISTINCT customer_id) FILTER (NOT goes) AS customers_left
FROM names LEFT JOIN judged USING (table_name)
GROUP BY table_name
