"""Intraday refresh of the serving table, publishing only valid rows that have changed."""

import logging
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, unix_micros

from churnmill.features.definitions import FEATURES, CUSTOMER_KEY
from churnmill.features.stored import (
    NON_FEATURE_COLUMNS,
    feature_names,
    build_feature_rows,
)
from churnmill.functions.clock import minutes_between
from churnmill.jobs.feature_table import read_current_features, merge_features
from churnmill.jobs.incremental import ACTIVITY_TOTALS, incremental_run
from churnmill.jobs.refresh import publish_features
from churnmill.quality.validation import null_counts
from churnmill.sources.catalog import Namespace
from churnmill.sources.scratch import cached

logger = logging.getLogger(__name__)

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


@dataclass(frozen=True)
class IntradayResult:
    """The merged row count, per-column counts of nulls that caused rejections, and serving table freshness."""

    merged: int
    nulls: dict[str, int]
    latest_feature: datetime | None
    lag_minutes: int | None


def refresh_and_publish_changes(
    namespace: Namespace,
    as_of: date,
    run_time: datetime,
    through: datetime | None = None,
) -> IntradayResult:
    """Upsert and publish the valid feature rows that are new or differ from the stored ones.

    Those rows get `run_time` as their `feature_timestamp`. Only new transactions are read, optionally up
    to `through`; unlike an incremental run, this also detects new customers and changes to the customer master.
    Extra feature columns in the table are validated along with the computed ones. The run is idempotent.
    """
    with incremental_run(namespace, through) as run:
        activity_df = namespace["raw_customers"].join(
            namespace[ACTIVITY_TOTALS.name], CUSTOMER_KEY, "left"
        )
        computed_df = build_feature_rows(activity_df, as_of, run.run).withColumn(
            "feature_timestamp", lit(run_time)
        )
        stored_df = read_current_features(namespace, as_of)
        feature_struct = struct(*FEATURES)
        extra_features = [
            name for name in feature_names(stored_df) if name not in FEATURES
        ]
        with cached(
            computed_df.join(
                stored_df.select(
                    CUSTOMER_KEY, *extra_features, feature_struct.alias("_stored")
                ),
                CUSTOMER_KEY,
                "left",
            )
        ) as joined_df:
            null_count_rows = (
                null_counts(joined_df, [*NON_FEATURE_COLUMNS, "_stored"])
                .filter("null_count > 0")
                .collect()
            )
            changed_df = joined_df.filter(
                ~feature_struct.eqNullSafe(col("_stored"))
            ).drop("_stored")
            run.refreshed_customers = merge_features(namespace, changed_df)

    serving_df = publish_features(namespace, as_of, changes_only=True).read()
    latest_timestamp = F.max("feature_timestamp")
    latest_micros, lag = serving_df.agg(
        unix_micros(latest_timestamp), minutes_between(latest_timestamp, lit(run_time))
    ).first()
    result = IntradayResult(
        merged=run.refreshed_customers,
        nulls={row.column_name: row.null_count for row in null_count_rows},
        latest_feature=(
            None
            if latest_micros is None
            else EPOCH + timedelta(microseconds=latest_micros)
        ),
        lag_minutes=lag,
    )
    logger.info("Run of %s: %s", run_time, result)
    return result
