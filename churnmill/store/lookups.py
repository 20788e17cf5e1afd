"""Join stored features onto a DataFrame of entity keys."""

from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame

from churnmill.features.definitions import CUSTOMER_KEY
from churnmill.functions.clock import end_of_day_column
from churnmill.operators.joins import as_of_join, lookup_join


class Tables(Protocol):
    """Any object that maps table names to DataFrames, such as a namespace or a dictionary."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


@dataclass(frozen=True)
class FeatureLookup:
    """Specifies a feature table, the features to select from it and the join keys.

    By default the table must have one row per key. If `as_of_column` names a timestamp column of the input,
    the lookup is a point-in-time join against a history table: each row gets the version with the latest
    `feature_timestamp` at or before that time. Daily snapshot tables have a `feature_date` instead, and each
    snapshot is valid from the end of that day.
    """

    table_name: str
    feature_names: Sequence[str]
    keys: Sequence[str] = (CUSTOMER_KEY,)
    as_of_column: str | None = None


def apply_lookups(
    df: DataFrame, lookups: Sequence[FeatureLookup], tables: Tables
) -> DataFrame:
    """Join each lookup's features onto `df`. No rows are dropped or duplicated; unmatched keys get nulls."""
    columns = [
        *df.columns,
        *(name for lookup in lookups for name in lookup.feature_names),
    ]
    duplicate_columns = [
        name for name, count in Counter(map(str.lower, columns)).items() if count > 1
    ]
    if duplicate_columns:
        raise ValueError(
            f"The lookups would give several columns the same name: {duplicate_columns}"
        )

    dfs_by_join_keys = defaultdict(list)
    for lookup in lookups:
        if lookup.as_of_column is None:
            features = tables[lookup.table_name].select(
                *lookup.keys, *lookup.feature_names
            )
            dfs_by_join_keys[tuple(lookup.keys)].append(features)
    for join_keys, features in dfs_by_join_keys.items():
        df = lookup_join(df, features, join_keys)

    for lookup in lookups:
        if lookup.as_of_column is not None:
            history_df = _with_feature_timestamp(tables[lookup.table_name])
            df = as_of_join(
                df,
                history_df,
                lookup.keys,
                at=lookup.as_of_column,
                known_from="feature_timestamp",
                columns=lookup.feature_names,
            )
    return df.select(*columns)


def _with_feature_timestamp(history_df: DataFrame) -> DataFrame:
    if "feature_timestamp" in history_df.columns:
        return history_df
    return history_df.withColumn("feature_timestamp", end_of_day_column("feature_date"))
