WITH cells(column_name, column_value) AS (
    SELECT 'segment', segment FROM raw_customers
    UNION ALL SELECT 'shopper_segment', shopper_segment FROM raw_customers
    UNION ALL SELECT 'category', category FROM products
    UNION ALL SELECT 'channel', channel FROM raw_transactions
    UNION ALL SELECT 'is_promotion', is_promotion::TEXT FROM raw_transactions
)
SELECT column_name, column_value, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS row_share
FROM cells
GROUP BY column_name, column_value
