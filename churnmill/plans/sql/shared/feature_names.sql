-- The names of the eight features.
SELECT unnest([
    'age', 'customer_tenure_days', 'total_transactions_30d', 'total_spend_30d',
    'avg_transaction_value_30d', 'days_since_last_transaction', 'is_high_value', 'is_frequent_buyer'
]) AS feature_name
