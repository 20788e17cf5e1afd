SELECT timezone('UTC', prediction_timestamp)::DATE AS prediction_date,
       count(*) AS num_predictions,
       avg(prediction_confidence) AS avg_confidence,
       count(*) FILTER (prediction = 1) / count(*) AS positive_rate,
       avg(inference_time_ms) AS avg_latency_ms
FROM inference_log
WHERE prediction_timestamp >= TIMESTAMPTZ '2025-12-24 00:00:00+00'
GROUP BY 1
ORDER BY 1 DESC
