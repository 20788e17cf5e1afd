SELECT count(converted) FILTER (ab_variant = 'control') AS control_customers,
       count(converted) FILTER (ab_variant = 'treatment') AS treatment_customers,
       avg(converted) FILTER (ab_variant = 'control') AS control_rate,
       avg(converted) FILTER (ab_variant = 'treatment') AS treatment_rate,
       treatment_rate / nullif(control_rate, 0) - 1 AS lift
FROM (SELECT DISTINCT customer_id, ab_variant, converted FROM ab_assignments JOIN ab_outcomes USING (customer_id))
