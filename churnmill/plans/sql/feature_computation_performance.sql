SELECT timezone('UTC', run_timestamp)::DATE AS run_date, count(*) AS num_runs,
       avg(duration_seconds) AS avg_duration_sec, avg(rows_per_second) AS avg_throughput,
       count(*) FILTER (lower(status) = 'failed') AS failed_runs
FROM {feature_runs}
WHERE run_timestamp >= TIMESTAMPTZ '2025-12-24 00:00:00+00'
GROUP BY ALL
ORDER BY run_date DESC
