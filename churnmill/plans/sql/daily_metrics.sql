SELECT metric_date,
       count(transaction_id) AS transaction_count,
       coalesce(sum(amount::DECIMAL(18, 2)), 0)::DOUBLE AS total_revenue,
       total_revenue / greatest(transaction_count, 1) AS avg_transaction_value
FROM (SELECT DATE '2025-01-01' + day::INT AS metric_date FROM range(365) days(day))
LEFT JOIN raw_transactions ON transaction_date = metric_date
GROUP BY metric_date
