SELECT endpoint_name,
       to_timestamp(floor(epoch_us(prediction_timestamp) / 900e6) * 900) AS window_start,
       count(*) AS requests,
       count(*) FILTER (status_code >= 400) / count(*) AS error_rate,
       count(*) FILTER (prediction = 1) / count(*) AS positive_rate,
       quantile_cont(inference_time_ms, 0.95) AS p95_latency_ms,
       last(endpoint_state IS NOT DISTINCT FROM 'READY' ORDER BY prediction_timestamp, request_id) AS is_ready,
       (is_ready AND error_rate < 0.05 AND p95_latency_ms < 500) IS TRUE AS is_healthy
FROM inference_log
WHERE endpoint_name IS NOT NULL AND prediction_timestamp IS NOT NULL
GROUP BY endpoint_name, window_start
