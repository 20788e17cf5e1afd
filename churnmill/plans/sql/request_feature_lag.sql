SELECT request_id, r.customer_id, feature_timestamp, total_spend_30d,
       date_sub('minute', feature_timestamp, prediction_timestamp) AS lag_minutes
FROM inference_log r
LEFT JOIN feature_updates u ON u.customer_id = r.customer_id AND update_timestamp <= prediction_timestamp
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY feature_timestamp DESC) = 1
