WITH per_key(table_name, n) AS (
    SELECT 'raw_customers', count(*) FROM raw_customers GROUP BY customer_id
    UNION ALL SELECT 'customer_labels', count(*) FROM customer_labels GROUP BY customer_id
    UNION ALL SELECT 'ab_assignments', count(*) FROM ab_assignments GROUP BY customer_id
    UNION ALL SELECT 'raw_transactions', count(*) FROM raw_transactions GROUP BY transaction_id
    UNION ALL SELECT 'basket_lines', count(*) FROM basket_lines GROUP BY transaction_id, line_number
    UNION ALL SELECT 'feature_updates', count(*) FROM feature_updates GROUP BY customer_id, feature_timestamp
)
SELECT table_name, coalesce(sum(n), 0)::BIGINT AS row_count, count(n) AS distinct_keys,
       count(*) FILTER (n > 1) AS repeated_keys, row_count = distinct_keys AS is_unique
FROM unnest([
    'raw_customers', 'customer_labels', 'ab_assignments', 'raw_transactions', 'basket_lines', 'feature_updates'
]) names(table_name)
LEFT JOIN per_key USING (table_name)
GROUP BY table_name
