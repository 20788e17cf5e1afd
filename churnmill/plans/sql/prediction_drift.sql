WITH rates AS (
    SELECT avg(positive) FILTER (prediction_date BETWEEN '2025-12-23' AND '2025-12-30') AS baseline_positive_rate,
           avg(positive) FILTER (prediction_date BETWEEN '2025-12-30' AND '2025-12-31') AS current_positive_rate
    FROM (SELECT prediction_date, (prediction IS NOT DISTINCT FROM 1)::INT AS positive FROM inference_log)
)
SELECT *,
       CASE WHEN baseline_positive_rate = 0 THEN 0 * current_positive_rate
            ELSE abs(current_positive_rate / baseline_positive_rate - 1) END AS drift_percentage,
       (round(drift_percentage, 12) > 0.15) IS TRUE AS drift_detected
FROM rates
