WITH readings(read_date, stored_before) AS (
    VALUES (DATE '2025-12-15', TIMESTAMPTZ '2025-12-16 00:00:00+00'), (DATE '2025-12-31', NULL)
), performance AS (
    SELECT read_date, 'feature_computation_performance' AS view_name,
           (run_timestamp AT TIME ZONE 'UTC')::DATE AS row_date,
           count(*)::DOUBLE AS num_runs,
           (count(*) FILTER (lower(status) = 'failed'))::DOUBLE AS failed_runs,
           avg(duration_seconds) AS avg_duration_sec,
           avg(rows_per_second) AS avg_throughput
    FROM readings JOIN {feature_runs} ON (run_timestamp >= stored_before) IS NOT TRUE
    WHERE row_date >= read_date - 7
    GROUP BY read_date, row_date
), recencies AS (
    SELECT read_date, customer_id, days_since_last_transaction AS recency
    FROM readings JOIN feature_updates ON (update_timestamp >= stored_before) IS NOT TRUE
    QUALIFY row_number() OVER (PARTITION BY read_date, customer_id ORDER BY feature_timestamp DESC) = 1
), freshness AS (
    SELECT read_date, 'feature_freshness' AS view_name, read_date AS row_date,
           count(customer_id)::DOUBLE AS total_customers,
           max(recency)::DOUBLE AS oldest_activity_days,
           (count(*) FILTER (recency > 60))::DOUBLE AS stale_features,
           stale_features / nullif(total_customers, 0) AS stale_pct
    FROM readings LEFT JOIN recencies USING (read_date)
    GROUP BY read_date
)
FROM performance UNPIVOT INCLUDE NULLS (metric_value FOR metric IN (COLUMNS(* EXCLUDE (read_date, view_name, row_date))))
UNION ALL
FROM freshness UNPIVOT INCLUDE NULLS (metric_value FOR metric IN (COLUMNS(* EXCLUDE (read_date, view_name, row_date))))
