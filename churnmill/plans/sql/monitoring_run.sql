WITH figures AS (
    SELECT completeness_rate, stale_fraction,
           (SELECT p95_latency_ms FROM {prediction_metrics}
            WHERE model_name = 'churn_model' AND model_version = 1) AS latency
    FROM {quality_report}
)
SELECT 'completeness' AS check_name, completeness_rate AS metric_value, 'warning' AS severity,
       (completeness_rate < 0.95) IS TRUE AS fired
FROM figures
UNION ALL SELECT 'staleness', stale_fraction, 'warning', (stale_fraction > 0.2) IS TRUE FROM figures
UNION ALL SELECT 'latency', latency, 'warning', (latency > 500) IS TRUE FROM figures
UNION ALL SELECT 'drift', drift_percentage, 'critical', drift_detected FROM {prediction_drift}
UNION ALL SELECT 'endpoint', max(error_rate), 'critical', bool_and(is_healthy) IS NOT TRUE
FROM {endpoint_health}
WHERE endpoint_name = 'churn-main' AND prediction_date = DATE '2025-12-31'
