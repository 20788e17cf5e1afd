WITH labels AS (
    SELECT *, timezone('UTC', label_timestamp)::DATE AS label_date
    FROM customer_labels
    WHERE label_timestamp IS NOT NULL
), known AS (
    SELECT l.customer_id, churn_label, label_date, transaction_date, amount::DECIMAL(18, 2) AS amount,
           transaction_date >= label_date - 29 AS in_window
    FROM labels l
    LEFT JOIN raw_transactions t
        ON t.customer_id = l.customer_id AND change_timestamp <= label_timestamp AND transaction_date <= label_date
)
SELECT customer_id,
       churn_label,
       label_date,
       count(*) FILTER (in_window) AS total_transactions_30d,
       coalesce(sum(amount) FILTER (in_window), 0)::DOUBLE AS total_spend_30d,
       coalesce(avg(amount) FILTER (in_window), 0) AS avg_transaction_value_30d,
       coalesce(label_date - max(transaction_date), 999)::INT AS days_since_last_transaction,
       (total_spend_30d > 1000)::INT AS is_high_value,
       (total_transactions_30d >= 5)::INT AS is_frequent_buyer
FROM known
GROUP BY customer_id, churn_label, label_date
