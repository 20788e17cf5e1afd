SELECT feature_name, count(value) AS value_count, avg(value) AS mean_value, stddev_samp(value) AS std_value,
       min(value) AS min_value,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75, quantile_cont(value, 0.95) AS p95,
       max(value) AS max_value
FROM {feature_names}
LEFT JOIN (SELECT * FROM {baseline_and_current_values} WHERE side = 'current') USING (feature_name)
GROUP BY feature_name
