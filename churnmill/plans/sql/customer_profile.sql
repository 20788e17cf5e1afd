SELECT count(*) AS total_customers,
       count(*) - count(age) AS null_ages,
       count(*) FILTER (age < 18 OR age > 100) AS invalid_ages,
       min(age) AS min_age, max(age) AS max_age, avg(age) AS avg_age,
       min(customer_since_date) AS earliest_customer, max(customer_since_date) AS latest_customer
FROM raw_customers
