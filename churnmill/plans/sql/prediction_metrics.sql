SELECT model_name, model_version,
       count(*) AS total_predictions,
       avg(prediction_confidence) AS avg_confidence,
       count(*) FILTER (prediction = 1) / count(*) AS positive_rate,
       avg(inference_time_ms) AS avg_latency_ms,
       quantile_cont(inference_time_ms, 0.95) AS p95_latency_ms,
       quantile_cont(inference_time_ms, 0.99) AS p99_latency_ms
FROM inference_log
WHERE prediction_date BETWEEN DATE '2025-12-24' AND DATE '2025-12-31'
  AND model_name IS NOT NULL AND model_version IS NOT NULL
GROUP BY ALL
