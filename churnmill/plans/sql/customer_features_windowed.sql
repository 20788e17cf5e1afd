WITH activity AS (
    SELECT customer_id,
           count(*) FILTER (transaction_date >= DATE '2025-12-02') AS purchases,
           sum(amount::DECIMAL(18, 2)) FILTER (transaction_date >= DATE '2025-12-02') AS spend,
           avg(amount::DECIMAL(18, 2)) FILTER (transaction_date >= DATE '2025-12-02') AS mean_amount,
           max(transaction_date) AS last_date
    FROM raw_transactions
    WHERE transaction_date <= DATE '2025-12-31'
    GROUP BY customer_id
)
SELECT customer_id,
       age,
       (DATE '2025-12-31' - customer_since_date)::INT AS customer_tenure_days,
       coalesce(purchases, 0) AS total_transactions_30d,
       coalesce(spend, 0)::DOUBLE AS total_spend_30d,
       coalesce(mean_amount, 0) AS avg_transaction_value_30d,
       coalesce(DATE '2025-12-31' - last_date, 999)::INT AS days_since_last_transaction,
       (total_spend_30d > 1000)::INT AS is_high_value,
       (total_transactions_30d >= 5)::INT AS is_frequent_buyer
FROM raw_customers LEFT JOIN activity USING (customer_id)
