WITH dated AS (
    SELECT timezone('UTC', feature_timestamp)::DATE AS day, feature_name, value FROM {feed_values}
), samples AS (
    SELECT check_date, feature_name, value, day = check_date AS is_current
    FROM (SELECT DISTINCT day AS check_date FROM dated WHERE day >= DATE '2025-12-24')
    JOIN dated ON day = check_date OR day < DATE '2025-11-01'
), cumulative AS (
    SELECT *,
           sum((NOT is_current)::INT) OVER (test ORDER BY value) AS baseline_rank,
           sum(is_current::INT) OVER (test ORDER BY value) AS current_rank,
           sum((NOT is_current)::INT) OVER test AS n,
           sum(is_current::INT) OVER test AS m
    FROM samples
    WINDOW test AS (PARTITION BY check_date, feature_name)
), gaps AS (
    SELECT check_date, feature_name,
           avg(value) FILTER (NOT is_current) AS baseline_mean, avg(value) FILTER (is_current) AS current_mean,
           max(abs(baseline_rank / n - current_rank / m)) AS ks_statistic,
           ks_statistic * sqrt(n * m / (n + m)) AS x
    FROM cumulative
    WHERE n > 0 AND m > 0
    GROUP BY check_date, feature_name, n, m
), tests AS (
    SELECT *, list_sum([2 * pow(-1, k - 1) * exp(-2 * k * k * x * x) FOR k IN range(1, 101)]) AS series FROM gaps
)
SELECT check_date, feature_name, baseline_mean, current_mean,
       abs((current_mean - baseline_mean) / nullif(baseline_mean, 0)) AS drift_percentage,
       ks_statistic, CASE WHEN series < 1e-300 THEN 0 ELSE series END AS p_value
FROM tests
WHERE x >= 0.2 AND series < 0.05
ORDER BY drift_percentage DESC
