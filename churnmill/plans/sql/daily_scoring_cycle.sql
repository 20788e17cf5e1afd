WITH runs(run_time, day, seen_through) AS (
    VALUES (1, DATE '2025-11-30', TIMESTAMPTZ '2025-11-30 23:59:59.999999+00'),
           (2, DATE '2025-12-30', TIMESTAMPTZ '2025-12-30 23:59:59.999999+00'),
           (3, DATE '2025-12-31', NULL)
), logits AS (
    SELECT customer_id, day, is_valid,
           CASE WHEN is_valid THEN
               -0.6931472::DOUBLE + 0.002::DOUBLE * age + 0.0001::DOUBLE * customer_tenure_days
                   - 0.15::DOUBLE * total_transactions_30d - 0.0002 * total_spend_30d
                   - 0.001 * avg_transaction_value_30d + 0.02::DOUBLE * days_since_last_transaction
                   - 0.3::DOUBLE * is_high_value - 0.4::DOUBLE * is_frequent_buyer
           END AS z
    FROM {features_by_run}
)
SELECT customer_id, day AS prediction_date, is_valid, (z > 0)::INT AS prediction,
       1 / (1 + exp(-abs(z))) AS prediction_confidence
FROM logits
