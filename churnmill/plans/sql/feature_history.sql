WITH members AS (
    SELECT customer_id, age, customer_since_date, feature_date
    FROM raw_customers
    JOIN (SELECT last_day(make_date(2025, month, 1)) AS feature_date FROM range(1, 13) months(month))
        ON customer_since_date IS NULL OR customer_since_date <= feature_date
)
SELECT m.customer_id,
       feature_date,
       age,
       (feature_date - customer_since_date)::INT AS customer_tenure_days,
       count(transaction_id) AS total_transactions_30d,
       coalesce(sum(amount::DECIMAL(18, 2)), 0)::DOUBLE AS total_spend_30d,
       coalesce(avg(amount::DECIMAL(18, 2)), 0) AS avg_transaction_value_30d,
       coalesce(feature_date - max(transaction_date), 999)::INT AS days_since_last_transaction,
       (total_spend_30d > 1000)::INT AS is_high_value,
       (total_transactions_30d >= 5)::INT AS is_frequent_buyer
FROM members m
LEFT JOIN raw_transactions t ON t.customer_id = m.customer_id AND transaction_date <= feature_date
GROUP BY m.customer_id, feature_date, age, customer_since_date
