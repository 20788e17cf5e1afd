WITH last_runs AS (
    SELECT customer_id,
           CASE WHEN max(change_timestamp) <= TIMESTAMPTZ '2025-12-01 00:00:00+00' THEN 1
                WHEN max(change_timestamp) <= TIMESTAMPTZ '2025-12-31 00:00:00+00' THEN 2
                ELSE 3 END AS last_run
    FROM raw_transactions
    GROUP BY customer_id
)
SELECT * FROM {customer_features} JOIN last_runs USING (customer_id)
