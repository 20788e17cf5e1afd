SELECT feature_name,
       avg(value) FILTER (side = 'baseline') AS baseline_mean,
       avg(value) FILTER (side = 'current') AS current_mean,
       abs(current_mean - baseline_mean) / nullif(baseline_mean, 0) AS drift_percentage,
       (round(drift_percentage, 12) > 0.2) IS TRUE AS drift_detected
FROM {feature_names} LEFT JOIN {baseline_and_current_values} USING (feature_name)
GROUP BY feature_name
