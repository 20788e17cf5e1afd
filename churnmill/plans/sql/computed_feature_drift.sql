WITH days AS (
    SELECT DATE '2025-12-03' + 7 * week::INT AS day FROM range(5) weeks(week)
), features AS (
    SELECT day, age,
           day - customer_since_date AS customer_tenure_days,
           count(transaction_id) AS total_transactions_30d,
           coalesce(sum(amount::DECIMAL(18, 2)), 0)::DOUBLE AS total_spend_30d,
           round(coalesce(total_spend_30d / nullif(count(amount), 0), 0), 6) AS avg_transaction_value_30d,
           coalesce(day - max(transaction_date), 999) AS days_since_last_transaction,
           total_spend_30d > 1000 AS is_high_value,
           total_transactions_30d >= 5 AS is_frequent_buyer
    FROM raw_customers c
    JOIN days ON customer_since_date IS NULL OR customer_since_date <= day
    LEFT JOIN raw_transactions t ON t.customer_id = c.customer_id AND transaction_date <= day
    GROUP BY c.customer_id, day, age, customer_since_date
), cells AS (
    FROM (SELECT day, COLUMNS(* EXCLUDE day)::DOUBLE FROM features)
    UNPIVOT (value FOR feature_name IN (COLUMNS(* EXCLUDE day)))
), checks AS (
    SELECT day AS check_date, feature_name FROM days, {feature_names} WHERE day > DATE '2025-12-03'
), cumulative AS (
    SELECT check_date, checks.feature_name, value, (day = check_date)::INT AS is_current,
           sum(1 - is_current) OVER so_far AS baseline_rank,
           sum(is_current) OVER so_far AS current_rank,
           nullif(sum(1 - is_current) OVER test, 0) AS n,
           nullif(sum(is_current) OVER test, 0) AS m
    FROM checks JOIN cells ON cells.feature_name = checks.feature_name AND day IN (DATE '2025-12-03', check_date)
    WINDOW test AS (PARTITION BY check_date, checks.feature_name),
           so_far AS (PARTITION BY check_date, checks.feature_name ORDER BY value)
), gaps AS (
    SELECT check_date, feature_name,
           avg(value) FILTER (is_current = 0) AS baseline_mean,
           avg(value) FILTER (is_current = 1) AS current_mean,
           max(abs(baseline_rank / n - current_rank / m)) AS ks_statistic,
           ks_statistic * sqrt(n * m / (n + m)) AS x
    FROM cumulative
    GROUP BY check_date, feature_name, n, m
), tests AS (
    SELECT *, list_sum([2 * pow(-1, k - 1) * exp(-2 * k * k * x * x) FOR k IN range(1, 101)]) AS series FROM gaps
)
SELECT check_date, feature_name, ks_statistic,
       CASE WHEN x < 0.2 THEN 1 WHEN series < 1e-300 THEN 0 ELSE series END AS p_value,
       baseline_mean, current_mean, abs(current_mean / nullif(baseline_mean, 0) - 1) AS drift_percentage,
       (p_value < 0.05) IS TRUE AS drift_detected
FROM checks LEFT JOIN tests USING (check_date, feature_name)
