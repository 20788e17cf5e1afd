WITH requests AS (
    SELECT customer_id,
           unnest([TIMESTAMPTZ '2025-12-30 03:00:00+00', TIMESTAMPTZ '2025-12-31 03:00:00+00']) AS prediction_timestamp
    FROM raw_customers
)
SELECT r.customer_id, prediction_timestamp, timezone('UTC', prediction_timestamp)::DATE AS prediction_date,
       'churn_model' AS model_name, 1 AS model_version, (z > 0)::INT AS prediction,
       1 / (1 + exp(-abs(z))) AS prediction_confidence, NULL::DOUBLE AS inference_time_ms
FROM requests r
ASOF LEFT JOIN {feed_logits} f ON f.customer_id = r.customer_id AND feature_timestamp <= prediction_timestamp
