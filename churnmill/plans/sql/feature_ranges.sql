SELECT min_age, max_age, min_spend, max_spend, min_recency, max_recency, invalid_age_count, negative_spend_count
FROM {quality_report}
