-- Each customer's latest row of the feature feed.
SELECT * EXCLUDE (update_timestamp)
FROM feature_updates
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY feature_timestamp DESC) = 1
