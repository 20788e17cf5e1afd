SELECT max_recency, avg_recency, p95_recency, stale_count, stale_fraction FROM {quality_report}
