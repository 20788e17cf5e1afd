SELECT count(*) AS buyers, avg(transaction_count) AS avg_txns, stddev_samp(transaction_count) AS std_txns,
       avg(total_spend) AS avg_spend
FROM {transaction_aggregates}
