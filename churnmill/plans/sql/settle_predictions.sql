SELECT request_id, r.customer_id, prediction_date, prediction,
       coalesce(r.actual_label, churn_label) AS actual_label,
       CASE WHEN r.actual_label IS NOT NULL THEN 'logged'
            WHEN churn_label IS NOT NULL THEN 'settled'
            ELSE 'open' END AS label_source
FROM (SELECT DISTINCT * FROM inference_log) r
LEFT JOIN customer_labels l
    ON l.customer_id = r.customer_id AND model_name = 'churn_model' AND churn_label IN (0, 1)
        AND label_timestamp >= prediction_timestamp
