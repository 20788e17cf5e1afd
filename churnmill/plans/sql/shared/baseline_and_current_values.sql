-- The non-null feature values of each customer's latest row before November, and of their latest of all.
WITH chosen AS (
    SELECT 'baseline' AS side, customer_id, max(feature_timestamp) AS feature_timestamp
    FROM feature_updates
    WHERE feature_timestamp < TIMESTAMPTZ '2025-11-01 00:00:00+00'
    GROUP BY customer_id
    UNION ALL
    SELECT 'current', customer_id, max(feature_timestamp) FROM feature_updates GROUP BY customer_id
)
SELECT DISTINCT side, customer_id, feature_name, value
FROM chosen JOIN {feed_values} USING (customer_id, feature_timestamp)
