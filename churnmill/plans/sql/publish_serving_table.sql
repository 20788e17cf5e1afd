SELECT * EXCLUDE (update_timestamp),
       CASE WHEN update_timestamp < TIMESTAMPTZ '2025-12-15 00:00:00+00' THEN 1 ELSE 2 END AS refresh_number
FROM feature_updates
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY feature_timestamp DESC) = 1
