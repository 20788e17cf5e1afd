SELECT model_name, model_version,
       count(*) FILTER (prediction = 1 AND actual_label = 1) AS tp,
       count(*) FILTER (prediction = 1 AND actual_label = 0) AS fp,
       count(*) FILTER (prediction = 0 AND actual_label = 1) AS fn,
       count(*) FILTER (prediction = 0 AND actual_label = 0) AS tn,
       avg((prediction = actual_label)::INT) AS accuracy,
       coalesce(avg(actual_label) FILTER (prediction = 1), 0) AS precision_score,
       coalesce(avg(prediction) FILTER (actual_label = 1), 0) AS recall_score,
       coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0) AS f1_score
FROM {judged_requests}
GROUP BY model_name, model_version
