SELECT endpoint_name, prediction_date,
       count(*) AS requests,
       count(*) / 1440 AS requests_per_minute,
       count(*) FILTER (status_code >= 400) / count(*) AS error_rate,
       avg(inference_time_ms) AS avg_latency_ms,
       quantile_cont(inference_time_ms, 0.5) AS p50_latency_ms,
       quantile_cont(inference_time_ms, 0.95) AS p95_latency_ms,
       quantile_cont(inference_time_ms, 0.99) AS p99_latency_ms,
       last(endpoint_state IS NOT DISTINCT FROM 'READY' ORDER BY prediction_timestamp NULLS FIRST, request_id)
           AS is_ready,
       (is_ready AND error_rate < 0.05 AND p95_latency_ms < 500) IS TRUE AS is_healthy
FROM inference_log
WHERE endpoint_name IS NOT NULL
GROUP BY endpoint_name, prediction_date
