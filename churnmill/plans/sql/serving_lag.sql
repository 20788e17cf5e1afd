WITH customers AS (
    SELECT max(feature_timestamp) FILTER (update_timestamp <= TIMESTAMPTZ '2025-12-31 23:00:00+00') AS served,
           max(feature_timestamp) AS newest
    FROM feature_updates
    GROUP BY customer_id
)
SELECT count(served) AS served_customers,
       max(served) AS latest_feature,
       date_sub('minute', max(served), TIMESTAMPTZ '2026-01-01 00:00:00+00') AS lag_minutes,
       count(*) FILTER (served IS DISTINCT FROM newest) AS customers_behind
FROM customers
