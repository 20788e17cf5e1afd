-- Each request of a known model whose prediction and outcome are both known.
SELECT DISTINCT *
FROM inference_log
WHERE model_name IS NOT NULL AND model_version IS NOT NULL AND prediction IN (0, 1) AND actual_label IN (0, 1)
