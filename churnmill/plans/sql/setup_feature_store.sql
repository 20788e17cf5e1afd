WITH counts AS (
    SELECT count(*) AS row_count, count(COLUMNS(* EXCLUDE (feature_timestamp))) FROM {latest_updates}
), declared(column_name, column_position, data_type) AS (
    VALUES ('customer_id', 1, 'bigint'), ('age', 2, 'int'), ('customer_tenure_days', 3, 'int'),
           ('total_transactions_30d', 4, 'bigint'), ('total_spend_30d', 5, 'double'),
           ('avg_transaction_value_30d', 6, 'double'), ('days_since_last_transaction', 7, 'int'),
           ('is_high_value', 8, 'int'), ('is_frequent_buyer', 9, 'int')
)
SELECT column_name, column_position, data_type, column_position = 1 AS is_primary_key, row_count, filled_count
FROM declared
JOIN (UNPIVOT counts ON COLUMNS(* EXCLUDE (row_count)) INTO NAME column_name VALUE filled_count) USING (column_name)
