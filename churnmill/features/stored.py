"""Feature table rows: feature values plus the metadata needed to keep tenure and recency up to date."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from churnmill.features.definitions import (
    CUSTOMER_KEY,
    all_features,
    date_dependent_features,
)
from churnmill.functions.clock import end_of_day

# `origin` values for rows computed from the raw tables and rows supplied by an external system.
COMPUTED, DELIVERED = "computed", "stored"

# Row metadata: effective time, origin, write time, the incremental run that wrote the row, and the
# dates used to derive tenure and recency.
METADATA_COLUMNS = {
    "feature_timestamp": "timestamp",
    "origin": "string",
    "update_timestamp": "timestamp",
    "last_run": "int",
    "customer_since_date": "date",
    "last_transaction_date": "date",
}
NON_FEATURE_COLUMNS = (CUSTOMER_KEY, *METADATA_COLUMNS)


def build_feature_rows(
    activity: DataFrame, as_of: date, run_number: int | None = None
) -> DataFrame:
    """Build the rows to upsert into the feature table from customers joined to their activity totals."""
    return activity.select(
        CUSTOMER_KEY,
        *all_features(lit(as_of)),
        lit(end_of_day(as_of)).alias("feature_timestamp"),
        lit(COMPUTED).alias("origin"),
        lit(run_number).cast("int").alias("last_run"),
        "customer_since_date",
        "last_transaction_date",
    )


def feature_names(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name not in NON_FEATURE_COLUMNS]


def with_metadata_columns(df: DataFrame) -> DataFrame:
    """Add any missing metadata columns as nulls, and default a null `origin` to `DELIVERED`."""
    missing_columns = {
        name: lit(None).cast(data_type)
        for name, data_type in METADATA_COLUMNS.items()
        if name not in df.columns
    }
    return df.withColumns(missing_columns).withColumn(
        "origin", coalesce("origin", lit(DELIVERED))
    )


def can_recompute_date_features(df: DataFrame) -> bool:
    return {"origin", "customer_since_date", "last_transaction_date"} <= set(df.columns)


def recompute_date_features(df: DataFrame, as_of: date) -> DataFrame:
    """Recompute tenure and recency for `as_of`. Externally supplied rows lack the source dates and are unchanged."""
    if not can_recompute_date_features(df):
        return df
    is_computed = col("origin") == COMPUTED
    date_features = date_dependent_features(lit(as_of))
    return df.withColumns(
        {
            name: when(is_computed, expr).otherwise(col(name))
            for name, expr in date_features.items()
        }
    )
