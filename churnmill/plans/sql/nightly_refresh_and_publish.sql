WITH computed AS {feature_refresh}
SELECT *, 'stored' AS origin FROM {latest_updates} ANTI JOIN computed USING (customer_id)
UNION ALL BY NAME
SELECT *, TIMESTAMPTZ '2026-01-01 00:00:00+00' AS feature_timestamp, 'computed' AS origin FROM computed
