SELECT prediction_date,
       count(*) AS total_predictions,
       count(*) FILTER (prediction = actual_label) / count(*) AS accuracy,
       avg(prediction_confidence) AS avg_confidence,
       count(*) FILTER (prediction = 1) / count(*) AS positive_rate
FROM inference_log
WHERE prediction_date >= DATE '2025-12-01'
GROUP BY ALL
ORDER BY prediction_date DESC
