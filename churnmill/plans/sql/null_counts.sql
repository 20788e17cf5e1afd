WITH filled AS (
    SELECT 'feature_updates' AS table_name, count(*) AS row_count, count(COLUMNS(* EXCLUDE (customer_id)))
    FROM feature_updates
    UNION ALL BY NAME
    SELECT 'raw_customers' AS table_name, count(*) AS row_count, count(COLUMNS(* EXCLUDE (customer_id)))
    FROM raw_customers
    UNION ALL BY NAME
    SELECT 'raw_transactions' AS table_name, count(*) AS row_count, count(COLUMNS(* EXCLUDE (transaction_id)))
    FROM raw_transactions
)
SELECT table_name, column_name, row_count, row_count - filled_count AS null_count
FROM (UNPIVOT filled ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE filled_count)
