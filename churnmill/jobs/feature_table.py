"""The single write and read path for the shared feature table.

Writes validate the computed rows. Reads recompute the date-dependent features, because those change over time
even when no run updates the customer.
"""

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from churnmill.features.stored import (
    COMPUTED,
    recompute_date_features,
    can_recompute_date_features,
    feature_names,
)
from churnmill.functions.clock import utc_date, utc_now
from churnmill.jobs.tables import CUSTOMER_FEATURES
from churnmill.quality.validation import is_valid
from churnmill.sources.catalog import Namespace
from churnmill.store.merge import SchemaChange, upsert_grouped


def merge_features(
    namespace: Namespace, df: DataFrame, keep_invalid: bool = False
) -> int:
    """Upsert the valid rows, one per customer, with a new `update_timestamp`, and return the row count.

    All feature columns are validated, including any that this merge adds to the table. Use `keep_invalid` only for
    tables that are inspected but never served or scored.
    """
    accepted_df = df if keep_invalid else df.filter(is_valid(feature_names(df)))
    timestamped_df = accepted_df.withColumn("update_timestamp", lit(utc_now()))
    return upsert_grouped(
        namespace.ensure(CUSTOMER_FEATURES), timestamped_df, SchemaChange.ADD_COLUMNS
    )


def read_current_features(namespace: Namespace, as_of: date | None = None) -> DataFrame:
    """Read the feature table, or its serving copy, as of a date. Defaults to the latest date used by a refresh."""
    features_df = namespace[CUSTOMER_FEATURES.name]
    if as_of is None and can_recompute_date_features(features_df):
        # Subtract one microsecond so that a midnight timestamp maps to the day that just ended.
        latest_date = utc_date(
            timestamp_micros(unix_micros(F.max("feature_timestamp")) - 1)
        )
        (as_of,) = (
            features_df.filter(col("origin") == COMPUTED).agg(latest_date).first()
        )
    return features_df if as_of is None else recompute_date_features(features_df, as_of)


@dataclass(frozen=True)
class CurrentTables:
    """A namespace's tables for feature lookups, with the feature table read through `read_current_features`.

    If `updated_since` is set, feature rows written before that time are filtered out.
    """

    namespace: Namespace
    as_of: date | None = None
    updated_since: datetime | None = None

    def __getitem__(self, name: str) -> DataFrame:
        if name != CUSTOMER_FEATURES.name:
            return self.namespace[name]
        df = read_current_features(self.namespace, self.as_of)
        return (
            df
            if self.updated_since is None
            else df.filter(col("update_timestamp") >= self.updated_since)
        )
