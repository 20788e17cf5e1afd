WITH sides AS (
    SELECT * EXCLUDE (update_timestamp), update_timestamp >= TIMESTAMPTZ '2025-12-01 00:00:00+00' AS in_batch
    FROM feature_updates
)
SELECT * EXCLUDE (in_batch),
       CASE WHEN NOT in_batch THEN 'kept'
            WHEN bool_and(in_batch) OVER (PARTITION BY customer_id) THEN 'inserted'
            ELSE 'updated' END AS merge_action
FROM sides
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY in_batch DESC, feature_timestamp DESC) = 1
