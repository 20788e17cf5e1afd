"""Score customers as their events arrive."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from churnmill.features.definitions import CUSTOMER_KEY
from churnmill.functions.clock import utc_date, utc_now
from churnmill.jobs.feature_table import CurrentTables
from churnmill.jobs.scoring import truncate_probabilities
from churnmill.jobs.tables import CHURN_MODEL
from churnmill.ml.registry import load_model
from churnmill.operators.joins import prune_to_batch_keys
from churnmill.sources.catalog import Namespace, TableSpec
from churnmill.sources.scratch import cached
from churnmill.store.maintenance import compact_batches
from churnmill.streaming.runner import start_stream
from churnmill.streaming.sources import deduplicate_events

# Input columns read from each event, in addition to its ID.
REQUEST_COLUMNS = (CUSTOMER_KEY, "received_timestamp")
# Each batch writes its own partitions so a replay can overwrite them. They are compacted by day at this interval.
BATCHES_PER_FOLD = 100

EVENT_PREDICTIONS = TableSpec(
    "event_predictions",
    "The churn prediction made for each event",
    ("event_id",),
    f"event_id string, {CUSTOMER_KEY} bigint, churn_probability double, prediction int, received_date date, batch_id bigint",
    partition_by=("received_date", "batch_id"),
)


def score_events(
    events_df: DataFrame,
    namespace: Namespace,
    model_name: str = CHURN_MODEL,
    version: int | None = None,
    interval: str | None = None,
    as_of: date | None = None,
) -> StreamingQuery:
    """Score the customer once per event, using the published features as of the given date (default: today).

    Events whose customer has missing or incomplete features are kept without a prediction. The serving table is
    bucketed, so it is never shuffled, and a small batch reads only the data pages containing its customers.
    """
    model = load_model(namespace, model_name, version)
    serving_namespace = namespace.serving()
    table = namespace.ensure(EVENT_PREDICTIONS)

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        serving_tables = CurrentTables(serving_namespace, as_of or utc_now().date())
        with cached(batch_df):
            # Force a full read: state is committed as the batch is read, and fetching only its first keys
            # might skip part of it.
            if batch_df.count():
                table_names = {lookup.table_name for lookup in model.lookups}
                lookup_dfs = {
                    name: prune_to_batch_keys(
                        serving_tables[name], batch_df, [CUSTOMER_KEY]
                    )
                    for name in table_names
                }
                scored_df = truncate_probabilities(model.score(batch_df, lookup_dfs))
                table.overwrite_partitions(
                    scored_df.withColumn("batch_id", lit(batch_id))
                )
        if batch_id and batch_id % BATCHES_PER_FOLD == 0:
            compact_batches(table, through=batch_id - 1)

    requests_df = deduplicate_events(events_df, REQUEST_COLUMNS).withColumn(
        "received_date", utc_date("received_timestamp")
    )
    return start_stream(
        requests_df.drop("received_timestamp"),
        namespace,
        "scoring",
        score_batch,
        interval,
    )
