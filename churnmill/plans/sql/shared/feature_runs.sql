-- The feature computation runs with their throughput, copies included.
SELECT run_id, run_timestamp, num_customers_processed, num_features_computed, duration_seconds,
       CASE WHEN duration_seconds > 0 THEN num_customers_processed / duration_seconds
            WHEN duration_seconds <= 0 THEN 0 END AS rows_per_second,
       status, error_message
FROM job_runs
WHERE job_name = 'feature_computation'
