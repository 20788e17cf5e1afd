-- The log-odds of churn that the model in service gives each distinct row of the feed.
SELECT DISTINCT customer_id, feature_timestamp,
       -0.6931472::DOUBLE + 0.002::DOUBLE * age + 0.0001::DOUBLE * customer_tenure_days
           - 0.15::DOUBLE * total_transactions_30d - 0.0002 * total_spend_30d - 0.001 * avg_transaction_value_30d
           + 0.02::DOUBLE * days_since_last_transaction - 0.3::DOUBLE * is_high_value
           - 0.4::DOUBLE * is_frequent_buyer AS z
FROM feature_updates
