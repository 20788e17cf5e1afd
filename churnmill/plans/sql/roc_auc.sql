-- The rank-sum form of the area, with tied scores sharing their mean rank.
WITH scored AS (
    SELECT model_name, model_version, actual_label,
           CASE prediction WHEN 1 THEN prediction_confidence ELSE 1 - prediction_confidence END AS score
    FROM {judged_requests}
    WHERE prediction_confidence IS NOT NULL
), ranked AS (
    SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mean_rank
    FROM scored
    WINDOW by_score AS (PARTITION BY model_name, model_version ORDER BY score)
)
SELECT model_name, model_version,
       count(*) FILTER (actual_label = 1) AS positives,
       count(*) FILTER (actual_label = 0) AS negatives,
       (sum(mean_rank * actual_label) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS roc_auc
FROM ranked
GROUP BY model_name, model_version
