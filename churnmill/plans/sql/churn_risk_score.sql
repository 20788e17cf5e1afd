WITH activity AS (
    SELECT customer_id, segment, customer_since_date,
           coalesce(r.recent_txn_count, 0) AS recent_txn_count, coalesce(r.recent_spend, 0) AS recent_spend
    FROM raw_customers LEFT JOIN {recent_activity} r USING (customer_id)
)
SELECT customer_id, recent_txn_count, recent_spend,
       least(0.95, greatest(0, 0.1
           + CASE recent_txn_count WHEN 0 THEN 0.6 WHEN 1 THEN 0.3 ELSE 0 END
           + CASE WHEN recent_spend < 100 THEN 0.2 ELSE 0 END
           + CASE segment WHEN 'senior_declining' THEN 0.15 WHEN 'new_customer' THEN 0.10
                          WHEN 'young_active' THEN -0.15 ELSE 0 END
           + CASE WHEN customer_since_date > DATE '2025-12-01' THEN 0.2 ELSE 0 END
       ))::DOUBLE AS churn_probability
FROM activity
