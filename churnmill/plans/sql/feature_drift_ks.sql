WITH cumulative AS (
    SELECT feature_name,
           sum((side = 'baseline')::INT) OVER (PARTITION BY feature_name ORDER BY value) AS baseline_rank,
           sum((side = 'current')::INT) OVER (PARTITION BY feature_name ORDER BY value) AS current_rank,
           nullif(sum((side = 'baseline')::INT) OVER (PARTITION BY feature_name), 0) AS n,
           nullif(sum((side = 'current')::INT) OVER (PARTITION BY feature_name), 0) AS m
    FROM {baseline_and_current_values}
), gaps AS (
    SELECT feature_name, max(abs(baseline_rank / n - current_rank / m)) AS ks_statistic,
           ks_statistic * sqrt(n * m / (n + m)) AS x
    FROM cumulative
    GROUP BY feature_name, n, m
), tests AS (
    SELECT *, list_sum([2 * pow(-1, k - 1) * exp(-2 * k * k * x * x) FOR k IN range(1, 101)]) AS series FROM gaps
)
SELECT feature_name, ks_statistic,
       CASE WHEN x < 0.2 THEN 1 WHEN series < 1e-300 THEN 0 ELSE series END AS p_value,
       baseline_mean, current_mean, abs(means.drift_percentage) AS drift_percentage,
       (p_value < 0.05) IS TRUE AS drift_detected
FROM {feature_drift_mean} means LEFT JOIN tests USING (feature_name)
