SELECT usage_date, cluster_name, sum(dbu_consumed) AS total_dbu, sum(dbu_consumed * dbu_cost) AS total_cost_usd,
       avg(cluster_uptime_hours) AS avg_uptime_hours
FROM compute_usage
WHERE usage_date >= DATE '2025-12-01'
GROUP BY ALL
ORDER BY usage_date DESC, total_cost_usd DESC
