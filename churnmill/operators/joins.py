"""Skew-aware joins that distribute hot keys across tasks."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    lit,
    max_by,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    unix_seconds,
    when,
)
from pyspark.sql.types import DateType, IntegralType, StringType, TimestampType

from churnmill.functions.conditions import all_of, isin_null_safe
from churnmill.operators.reshape import union_by_name
from churnmill.operators.skew import find_hot_keys, is_small, get_split_count

# Length of the time slices used to partition a hot key's timeline.
SLICE_SECONDS = 60
# Column types hashed into the salt. Doubles are excluded because their sums can change on recomputation.
HASHED_TYPES = (IntegralType, StringType, DateType, TimestampType)
# Maximum number of keys pushed down to a scan as an IN filter.
MAX_PUSHDOWN_KEYS = 256


def prune_to_batch_keys(
    lookup_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prune a stored table before joining it to a cached or materialized batch.

    If the batch has few keys, they are pushed down as a filter so the scan skips all other buckets and pages.
    """
    batch_keys = batch_df.select(*keys).distinct().take(MAX_PUSHDOWN_KEYS + 1)
    if len(batch_keys) > MAX_PUSHDOWN_KEYS:
        return lookup_df
    return lookup_df.filter(
        all_of(
            isin_null_safe(col(key), {row[key] for row in batch_keys}) for key in keys
        )
    )


def lookup_join(
    fact_df: DataFrame,
    lookups: DataFrame | Sequence[DataFrame],
    keys: Sequence[str],
    how: Literal["left", "inner", "left_semi", "left_anti"] = "left",
) -> DataFrame:
    """Equi-join a possibly skewed fact table to one or more lookup tables with one row per key.

    Lookup tables within the broadcast threshold are left for Spark to broadcast, so the fact table is not
    shuffled. Otherwise, hot keys are salted and only their lookup rows are replicated; one shuffle of the
    fact table serves all joins. AQE skew join handling is not a substitute, because it is skipped when
    an aggregate reuses the join's shuffle.
    """
    tables, keys = [lookups] if isinstance(lookups, DataFrame) else lookups, list(keys)
    is_hot = None if all(map(is_small, tables)) else find_hot_keys(fact_df, keys)
    if is_hot is not None:
        num_salts = when(is_hot, get_split_count(fact_df.sparkSession)).otherwise(1)
        fact_df = fact_df.withColumn("_salt", pmod(_row_hash(fact_df), num_salts))
        tables = [
            table.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
            for table in tables
        ]
        keys.append("_salt")
    for table in tables:
        fact_df = fact_df.join(table, keys, how)
    return fact_df.drop("_salt")


def as_of_join(
    probe_df: DataFrame,
    history_df: DataFrame,
    keys: Sequence[str],
    *,
    at: str,
    known_from: str,
    columns: Sequence[str],
    newest_by: str | None = None,
) -> DataFrame:
    """Join each probe row to the `columns` of the latest history row available for its key at its timestamp.

    A history row is eligible if its `known_from` is at or before the probe row's `at`. The eligible row with
    the greatest `newest_by` (default: `known_from`) is selected. Probe rows with a null key, a null timestamp
    or no eligible match are kept, with nulls in the added columns.

    Both sides are unioned into one timeline per key and the latest version is forward-filled, which avoids
    a many-to-many join between probe and history rows.
    """
    time_keys = [*keys, "_time"]
    timed_probe_df = probe_df.withColumn("_time", col(at))
    versions_df = history_df.dropna(subset=[*keys, known_from]).select(
        *keys,
        col(known_from).alias("_time"),
        struct(col(newest_by or known_from).alias("_newest"), *columns).alias(
            "_version"
        ),
    )
    time_keys_df = union_by_name(
        [timed_probe_df.select(*time_keys), versions_df.select(*time_keys)]
    )
    is_hot = find_hot_keys(time_keys_df, keys)
    if is_hot is None or find_hot_keys(time_keys_df, time_keys) is None:
        joined_df = _forward_fill_versions(timed_probe_df, versions_df, keys, is_hot)
    else:
        # Time slicing cannot split rows that share a timestamp, such as a burst of duplicates, so resolve
        # each distinct key and timestamp once and join the result back to the probe rows.
        versions_df = versions_df.groupBy(*time_keys).agg(
            _latest_version().alias("_version")
        )
        resolved_df = _forward_fill_versions(
            timed_probe_df.select(*time_keys).distinct(), versions_df, keys, is_hot
        )
        joined_df = lookup_join(timed_probe_df, resolved_df, time_keys)
    return joined_df.select(
        *probe_df.columns, *(col("_version")[name].alias(name) for name in columns)
    )


def _row_hash(df: DataFrame) -> Column:
    """Return a row hash that is stable across task retries. The partition ID is included to spread duplicate rows."""
    hash_cols = [
        field.name for field in df.schema if isinstance(field.dataType, HASHED_TYPES)
    ]
    return F.hash(spark_partition_id(), *hash_cols)


def _latest_version() -> Column:
    return max_by("_version", "_version._newest")


def _forward_fill_versions(
    probe_df: DataFrame,
    versions_df: DataFrame,
    keys: Sequence[str],
    is_hot: Column | None,
) -> DataFrame:
    """Return each probe row with the latest `_version` for its key as of its `_time`.

    A hot key's timeline is split into time slices that run in separate tasks. Each slice starts with a seed
    row holding the latest version from all preceding slices.
    """
    timeline_df = union_by_name(
        [probe_df.withColumn("_is_probe", lit(True)), versions_df]
    )
    partition_cols = list(keys)
    if is_hot is not None:
        timeline_df = timeline_df.withColumn(
            "_slice", when(is_hot, floor(unix_seconds("_time") / SLICE_SECONDS))
        )
        partition_cols.append("_slice")
        slices_df = (
            timeline_df.filter(is_hot)
            .groupBy(*partition_cols)
            .agg(_latest_version().alias("_version"))
        )
        preceding_window = (
            Window.partitionBy(*keys)
            .orderBy("_slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        timeline_df = union_by_name(
            [
                timeline_df,
                slices_df.withColumn(
                    "_version", _latest_version().over(preceding_window)
                ),
            ]
        )

    # Nulls sort first, so each slice starts with its seed row and history rows precede probe rows at the same timestamp.
    running_window = Window.partitionBy(*partition_cols).orderBy("_time", "_is_probe")
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    filled_df = timeline_df.withColumn(
        "_version", _latest_version().over(running_window)
    )
    return filled_df.filter("_is_probe").select(*probe_df.columns, "_version")
