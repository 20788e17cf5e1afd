"""Write the prediction log and backfill it with late-arriving labels."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, isnull, lit, when

from churnmill.features.definitions import CUSTOMER_KEY, LABEL
from churnmill.ml.training_set import CLASSES
from churnmill.operators.joins import lookup_join
from churnmill.operators.latest import latest_per_key
from churnmill.sources.catalog import Namespace, Table, TableSpec
from churnmill.sources.partitions import prune_partitions
from churnmill.sources.schemas import SOURCE_SCHEMAS
from churnmill.store.merge import append_new

# Values of `label_source`: the label was logged with the request, was backfilled later, or is not known yet.
LOGGED = "logged"
SETTLED = "settled"
OPEN = "open"

PREDICTION_LOG = TableSpec(
    "prediction_log",
    "Every prediction, with the columns of the inference log so that all monitors can read it",
    (CUSTOMER_KEY, "prediction_timestamp", "model_name", "model_version"),
    f"{SOURCE_SCHEMAS['inference_log']}, is_valid boolean, label_source string",
    partition_by=("prediction_date",),
)


def append_predictions(
    namespace: Namespace,
    scored_df: DataFrame,
    model_name: str,
    version: int,
    scored_at: datetime,
) -> Table:
    """Append a batch of scored customers to the log. Idempotent for the same `scored_at` timestamp.

    Columns that only apply to online requests, such as latency, are null.
    """
    probability = col("churn_probability")
    prediction_date = scored_at.astimezone(UTC).date()
    entries_df = scored_df.withColumns(
        {
            "prediction_timestamp": lit(scored_at),
            "prediction_date": lit(prediction_date),
            "model_name": lit(model_name),
            "model_version": lit(version),
            "prediction_confidence": greatest(probability, 1 - probability),
            "label_source": lit(OPEN),
        }
    )
    log = namespace.ensure(PREDICTION_LOG)
    append_new(
        log,
        entries_df.to(log.read().schema),
        among=col("prediction_date") == prediction_date,
    )
    return log


def import_requests(namespace: Namespace, requests_df: DataFrame) -> Table:
    """Append rows from the serving system's inference log, skipping duplicates and any `request_id` already stored."""
    log = namespace.ensure(PREDICTION_LOG)
    new_df = requests_df.distinct().join(
        log.read().select("request_id"), "request_id", "left_anti"
    )
    entries_df = new_df.withColumn(
        "label_source", when(isnull("actual_label"), OPEN).otherwise(LOGGED)
    )
    log.append(entries_df.to(log.read().schema).hint("rebalance", "prediction_date"))
    return log


def backfill_prediction_labels(
    namespace: Namespace, model_name: str, labels_df: DataFrame
) -> Table:
    """Backfill a model's unlabeled predictions with customer labels observed at or after the prediction time.

    The latest label per customer in the batch is used. Existing labels are never overwritten, so the backfill is
    idempotent. Only date partitions with newly labeled predictions are rewritten, each atomically.
    """
    log = namespace.ensure(PREDICTION_LOG)
    valid_labels_df = (
        labels_df.select(CUSTOMER_KEY, LABEL, "label_timestamp")
        .dropna()
        .filter(col(LABEL).isin(*CLASSES))
    )
    latest_labels_df = latest_per_key(
        valid_labels_df, [CUSTOMER_KEY], "label_timestamp"
    )
    needs_label = (col("model_name") == model_name) & isnull("actual_label")
    should_backfill = needs_label & (
        col("label_timestamp") >= col("prediction_timestamp")
    )

    matched_df = lookup_join(
        log.read().filter(needs_label), latest_labels_df, [CUSTOMER_KEY], "inner"
    ).filter(should_backfill)
    partitions = [
        row.asDict()
        for row in matched_df.select(col("prediction_date").cast("string"))
        .distinct()
        .collect()
    ]
    if partitions:
        label_updates = {"actual_label": col(LABEL), "label_source": lit(SETTLED)}
        updated_df = lookup_join(
            prune_partitions(log.read(), partitions), latest_labels_df, [CUSTOMER_KEY]
        ).withColumns(
            {
                name: when(should_backfill, value).otherwise(col(name))
                for name, value in label_updates.items()
            }
        )
        log.overwrite_partitions(updated_df.hint("rebalance", "prediction_date"))
    return log
