"""Streaming jobs that keep feature tables up to date."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull
from pyspark.sql.streaming import StreamingQuery

from churnmill.features.definitions import CUSTOMER_KEY, activity_agg_exprs
from churnmill.features.stored import build_feature_rows
from churnmill.functions.clock import utc_date, utc_now
from churnmill.jobs.feature_table import merge_features
from churnmill.jobs.refresh import build_feed_publication
from churnmill.jobs.tables import CUSTOMER_FEATURES
from churnmill.operators.joins import prune_to_batch_keys
from churnmill.sources.catalog import Namespace, TableSpec
from churnmill.sources.scratch import cached
from churnmill.store.merge import upsert_grouped
from churnmill.streaming.runner import start_stream
from churnmill.streaming.sources import deduplicate_events

# Input columns read from transactions and events.
TRANSACTION_COLUMNS = (CUSTOMER_KEY, "amount", "transaction_date")
EVENT_COLUMNS = (CUSTOMER_KEY, "event_timestamp", "event_type")

EVENT_FEATURES = TableSpec(
    "customer_event_features",
    "Events and last-seen time per customer, day and event type",
    (CUSTOMER_KEY, "event_date", "event_type"),
    f"{CUSTOMER_KEY} bigint, event_type string, event_count bigint, last_seen timestamp, event_date date",
    partition_by=("event_date",),
)


def publish_updates(
    updates_df: DataFrame, namespace: Namespace, interval: str | None = None
) -> StreamingQuery:
    """Merge a stream of feature changes into the serving table, logging each refresh.

    An older row never replaces a newer one. The serving table is the only state.
    """
    publication = build_feed_publication(namespace)
    return start_stream(
        updates_df,
        namespace,
        "publish",
        lambda batch_df, _: publication.merge(batch_df),
        interval,
    )


def maintain_customer_features(
    transactions_df: DataFrame,
    namespace: Namespace,
    as_of: date | None = None,
    interval: str | None = None,
    keep_invalid: bool = False,
) -> StreamingQuery:
    """Update the feature table from a transaction stream, as of the given date (default: today).

    The state store holds each customer's activity totals. Transactions are partially aggregated before the
    shuffle, so hot keys cause no skew. Each batch upserts the customers whose totals changed, provided their
    features are valid; see `merge_features` for `keep_invalid`.
    """
    namespace.ensure(CUSTOMER_FEATURES)
    totals_df = (
        transactions_df.select(*TRANSACTION_COLUMNS)
        .filter(isnotnull(CUSTOMER_KEY))
        .groupBy(CUSTOMER_KEY)
        .agg(*activity_agg_exprs())
    )

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        with cached(batch_df):
            # Force a full read: state is committed as the batch is read, and the join alone might skip part of it.
            if batch_df.count():
                activity_df = prune_to_batch_keys(
                    namespace["raw_customers"], batch_df, [CUSTOMER_KEY]
                ).join(batch_df, CUSTOMER_KEY)
                merge_features(
                    namespace,
                    build_feature_rows(activity_df, as_of or utc_now().date()),
                    keep_invalid,
                )

    return start_stream(
        totals_df, namespace, "customer_features", upsert_batch, interval
    )


def maintain_event_features(
    events_df: DataFrame, namespace: Namespace, interval: str | None = None
) -> StreamingQuery:
    """Maintain daily event counts and last-seen timestamps per customer and event type.

    Events are deduplicated before counting. Each batch rewrites only the affected date partitions.
    """
    table = namespace.ensure(EVENT_FEATURES)
    counts_df = (
        deduplicate_events(events_df.dropna(subset=EVENT_COLUMNS), EVENT_COLUMNS)
        .groupBy(
            CUSTOMER_KEY, utc_date("event_timestamp").alias("event_date"), "event_type"
        )
        .agg(
            count("*").alias("event_count"), F.max("event_timestamp").alias("last_seen")
        )
    )

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        upsert_grouped(table, batch_df)

    return start_stream(counts_df, namespace, "event_features", upsert_batch, interval)
