WITH runs(run_time, day, seen_through) AS (
    VALUES (TIMESTAMPTZ '2025-12-31 02:00:00+00', DATE '2025-12-31', TIMESTAMPTZ '2025-12-31 02:00:00+00'),
           (TIMESTAMPTZ '2025-12-31 14:00:00+00', DATE '2025-12-31', TIMESTAMPTZ '2025-12-31 14:00:00+00'),
           (TIMESTAMPTZ '2026-01-01 00:00:00+00', DATE '2025-12-31', NULL)
)
SELECT customer_id, run_time AS feature_timestamp, * EXCLUDE (customer_id, run_time, day, seen_through, is_valid)
FROM {features_by_run}
WHERE is_valid
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY total_transactions_30d DESC, run_time) = 1
