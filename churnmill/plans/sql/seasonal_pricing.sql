SELECT transaction_id,
       count(*) AS num_items,
       sum(base_price::DECIMAL(24, 2) * quantity)::DOUBLE AS list_amount,
       [0.8, 0.85, 0.95, 1.0, 1.0, 0.95, 1.05, 1.0, 0.95, 1.1, 1.3, 1.4][month(transaction_date)]::DOUBLE
           AS seasonal_factor,
       list_amount * seasonal_factor * (1 - coalesce(discount_applied, 0)) AS basket_amount
FROM (SELECT DISTINCT * FROM raw_transactions)
JOIN (SELECT DISTINCT * FROM basket_lines) USING (transaction_id)
JOIN products USING (product_id)
WHERE transaction_date IS NOT NULL AND quantity IS NOT NULL AND base_price IS NOT NULL
GROUP BY transaction_id, transaction_date, discount_applied
