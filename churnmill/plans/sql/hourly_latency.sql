SELECT hour(timezone('UTC', prediction_timestamp))::INT AS hour_of_day,
       avg(inference_time_ms) AS avg_latency_ms,
       quantile_cont(inference_time_ms, 0.95) AS p95_latency_ms,
       quantile_cont(inference_time_ms, 0.99) AS p99_latency_ms,
       max(inference_time_ms) AS max_latency_ms
FROM inference_log
WHERE prediction_date = DATE '2025-12-31'
GROUP BY ALL
ORDER BY hour_of_day
