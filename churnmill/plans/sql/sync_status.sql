SELECT published_table,
       last(status ORDER BY run_timestamp, run_id) AS sync_status,
       max(run_timestamp) FILTER (lower(status) = 'success') AS last_sync_time,
       date_sub('minute', last_sync_time, TIMESTAMPTZ '2026-01-01 00:00:00+00') AS minutes_since_sync
FROM job_runs
WHERE job_name = 'publish_online' AND published_table IS NOT NULL AND run_timestamp IS NOT NULL
GROUP BY published_table
