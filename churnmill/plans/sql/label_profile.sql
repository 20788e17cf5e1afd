SELECT count(*) AS customers_with_labels,
       count(*) FILTER (churn_label = 1) AS churned_count,
       count(*) FILTER (churn_label = 0) AS active_count,
       avg(churn_label) FILTER (churn_label IN (0, 1)) AS churn_rate
FROM customer_labels
