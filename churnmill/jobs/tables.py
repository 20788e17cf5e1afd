"""Specs for the business tables that the jobs maintain. Log tables are declared next to the code that writes them."""

from dataclasses import replace

from churnmill.features.definitions import FEATURES, FEATURES_DDL, CUSTOMER_KEY
from churnmill.sources.catalog import TableSpec
from churnmill.store.lookups import FeatureLookup

RAW_CUSTOMERS = TableSpec("raw_customers", "The customer master", (CUSTOMER_KEY,))
RAW_TRANSACTIONS = TableSpec(
    "raw_transactions", "Purchases and refunds, as delivered", ("transaction_id",)
)
# Loads partition transactions by arrival month so that incremental reads can prune all earlier partitions.
ARRIVAL_MONTH = "arrival_month"
TRANSACTIONS_BY_ARRIVAL = replace(RAW_TRANSACTIONS, partition_by=(ARRIVAL_MONTH,))
CUSTOMER_LABELS = TableSpec(
    "customer_labels", "Whether each customer churned", (CUSTOMER_KEY,)
)
DAILY_METRICS = TableSpec(
    "daily_metrics", "Transactions and revenue of each day", ("metric_date",)
)

ACCEPTED_TRANSACTIONS = TableSpec(
    "accepted_transactions",
    "Transactions that pass all rules, each once",
    ("transaction_id",),
)
QUARANTINED_TRANSACTIONS = TableSpec(
    "quarantined_transactions",
    "Rejected transactions with their verdict",
    ("transaction_id",),
)

PRODUCTS = TableSpec("products", "The product catalogue", ("product_id",))
SHOPPERS = TableSpec("shoppers", "Customers by the way they shop", (CUSTOMER_KEY,))
SHOP_TRANSACTIONS = TableSpec(
    "shop_transactions", "Baskets with their final price", ("transaction_id",)
)
ENGAGEMENT_EVENTS = TableSpec(
    "engagement_events", "Visits, searches and email reactions", ("event_id",)
)
STREAM_EVENTS = TableSpec("stream_events", "Recent shop activity", ("event_id",))

CUSTOMER_FEATURES = TableSpec(
    "customer_features",
    "The current churn features of each customer",
    (CUSTOMER_KEY,),
    f"{CUSTOMER_KEY} bigint, {FEATURES_DDL}",
)
FEATURE_HISTORY = TableSpec(
    "customer_feature_history",
    "Dated snapshots of the churn features",
    (CUSTOMER_KEY, "feature_date"),
    f"{CUSTOMER_KEY} bigint, {FEATURES_DDL}, feature_date date",
    partition_by=("feature_date",),
)
CHURN_PREDICTIONS = TableSpec(
    "churn_predictions", "The latest batch of churn predictions", (CUSTOMER_KEY,)
)

# The churn model's registered name and feature lookups.
CHURN_MODEL = "churn_model"
CHURN_LOOKUPS = (FeatureLookup(CUSTOMER_FEATURES.name, FEATURES),)
# Point-in-time lookups of the same features as of each row's `label_timestamp`, to prevent leakage of future data.
POINT_IN_TIME_LOOKUPS = (
    FeatureLookup("feature_updates", FEATURES, as_of_column="label_timestamp"),
)
