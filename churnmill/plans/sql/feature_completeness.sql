SELECT total_rows, null_age, null_spend, null_recency, completeness_rate FROM {quality_report}
