WITH features AS {latest_updates}, rules(rule_order, message, bad_rows) AS (
    SELECT 1, 'Null values found in features',
           count(*) - (SELECT count(*) FROM features WHERE COLUMNS(*) IS NOT NULL) FROM features
    UNION ALL SELECT 2, 'Invalid age values found', count(*) FROM features WHERE age < 18 OR age > 100
    UNION ALL SELECT 3, 'Negative spend values found', count(*) FROM features WHERE total_spend_30d < 0
)
SELECT *, rule_order IS NOT DISTINCT FROM (SELECT min(rule_order) FROM rules WHERE bad_rows > 0) AS is_raised
FROM rules
