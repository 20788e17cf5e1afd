SELECT job_name, timezone('UTC', run_timestamp)::DATE AS run_date, count(*) AS total_runs,
       count(*) FILTER (lower(status) = 'success') AS successful_runs,
       successful_runs / total_runs AS success_rate,
       avg(duration_seconds / 60) AS avg_duration_minutes
FROM job_runs
WHERE run_timestamp >= TIMESTAMPTZ '2025-12-24 00:00:00+00'
GROUP BY job_name, run_date
ORDER BY run_date DESC, job_name
