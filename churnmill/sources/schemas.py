"""Declared schemas of the source tables.

Explicit schemas avoid a schema inference pass over the file footers, and make type mismatches fail on
read instead of propagating downstream. Several feeds deliver exact duplicates (rows identical in every
column); each job documents whether it deduplicates them or counts every occurrence.
"""

SOURCE_SCHEMAS = {
    "raw_customers": """
        customer_id bigint, age int, customer_since_date date, segment string, shopper_segment string,
        income bigint, city string, preferred_channel string, email_subscriber boolean""",
    "raw_transactions": """
        transaction_id bigint, customer_id bigint, amount double, transaction_date date, channel string,
        is_promotion boolean, discount_applied double, change_timestamp timestamp""",
    "basket_lines": "transaction_id bigint, line_number int, product_id bigint, quantity int",
    "products": """
        product_id bigint, product_name string, category string, base_price double, unit_cost double,
        stock_quantity bigint""",
    "customer_labels": "customer_id bigint, churn_label int, label_timestamp timestamp",
    "feature_updates": """
        customer_id bigint, feature_timestamp timestamp, age int, customer_tenure_days int,
        total_transactions_30d bigint, total_spend_30d double, avg_transaction_value_30d double,
        days_since_last_transaction int, is_high_value int, is_frequent_buyer int,
        update_timestamp timestamp""",
    "stream_events": """
        event_id string, customer_id bigint, event_timestamp timestamp, event_type string,
        session_id string, received_timestamp timestamp""",
    "inference_log": """
        request_id bigint, customer_id bigint, model_name string, model_version int, prediction_date date,
        prediction_timestamp timestamp, prediction int, prediction_confidence double,
        inference_time_ms double, actual_label int, endpoint_name string, endpoint_state string,
        status_code int""",
    "ab_assignments": "customer_id bigint, ab_variant string, assignment_date date",
    "ab_outcomes": "customer_id bigint, converted int, conversion_value double, conversion_date date",
    "job_runs": """
        run_id string, job_name string, run_timestamp timestamp, status string, duration_seconds double,
        num_customers_processed bigint, num_features_computed bigint, published_table string,
        error_message string""",
    "compute_usage": """
        usage_date date, cluster_name string, dbu_consumed double, dbu_cost double,
        cluster_uptime_hours double""",
}

# The expected primary key of each dimension or fact table.
SOURCE_KEYS = {
    "raw_customers": ("customer_id",),
    "customer_labels": ("customer_id",),
    "ab_assignments": ("customer_id",),
    "raw_transactions": ("transaction_id",),
    "basket_lines": ("transaction_id", "line_number"),
    "feature_updates": ("customer_id", "feature_timestamp"),
}
