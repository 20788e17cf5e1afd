SELECT transaction_id, t.customer_id, amount, transaction_date, count(*) AS deliveries,
       CASE WHEN c.customer_id IS NULL THEN 'unknown_customer'
            WHEN amount IS NULL OR amount < 0 OR amount > 5000 THEN 'bad_amount'
            WHEN transaction_date IS NULL OR transaction_date > DATE '2025-12-31'
                OR transaction_date < customer_since_date THEN 'bad_date'
            ELSE 'accepted' END AS verdict
FROM raw_transactions t LEFT JOIN raw_customers c ON c.customer_id = t.customer_id
GROUP BY ALL
