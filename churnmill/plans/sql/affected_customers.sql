SELECT *
FROM raw_customers
WHERE customer_id IN (
    SELECT customer_id FROM raw_transactions WHERE change_timestamp > TIMESTAMPTZ '2025-12-31 00:00:00+00'
)
