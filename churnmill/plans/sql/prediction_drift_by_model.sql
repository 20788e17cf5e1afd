WITH days AS (
    SELECT model_name, model_version, prediction_date, count(*) AS n, count(*) FILTER (prediction = 1) AS positives
    FROM inference_log
    WHERE model_name IS NOT NULL AND model_version IS NOT NULL
    GROUP BY ALL
)
SELECT d.model_name, d.model_version, d.prediction_date,
       sum(b.positives) / sum(b.n) AS baseline_positive_rate,
       d.positives / d.n AS current_positive_rate,
       CASE WHEN baseline_positive_rate = 0 THEN 0
            ELSE abs(current_positive_rate / baseline_positive_rate - 1) END AS drift_percentage,
       (round(drift_percentage, 12) > 0.15) IS TRUE AS drift_detected
FROM days d
LEFT JOIN days b
    ON b.model_name = d.model_name AND b.model_version = d.model_version
    AND b.prediction_date BETWEEN d.prediction_date - 7 AND d.prediction_date - 1
GROUP BY d.model_name, d.model_version, d.prediction_date, d.positives, d.n
