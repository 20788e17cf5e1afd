SELECT timezone('UTC', run_timestamp)::DATE AS run_date, count(*) AS num_runs,
       avg(duration_seconds) AS avg_duration_sec, count(*) FILTER (lower(status) = 'failed') AS failed_runs,
       max(rows_per_second) AS max_throughput
FROM {feature_runs}
WHERE run_timestamp >= TIMESTAMPTZ '2025-12-01 00:00:00+00'
GROUP BY ALL
ORDER BY run_date DESC
