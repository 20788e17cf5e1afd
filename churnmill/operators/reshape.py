"""Union and unpivot helpers."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_source(
    source_col: str, dfs_by_source: Mapping[str, DataFrame]
) -> DataFrame:
    """Apply `union_by_name`, adding a leading `source_col` with the name of each row's source."""
    return union_by_name(
        df.select(lit(name).alias(source_col), "*")
        for name, df in dfs_by_source.items()
    )


def unpivot_features(
    df: DataFrame, features: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric `features` to long format: the `keep` columns, `feature_name` and `value`.

    Long format lets all features share one scan and one shuffle.
    """
    cast_df = df.select(*keep, *(col(name).cast("double") for name in features))
    return cast_df.unpivot(list(keep), list(features), "feature_name", "value")


def pad_missing_features(long_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add a row of nulls per feature, so that a feature without rows still forms a group."""
    names_df = long_df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(features)))
    )
    return union_by_name([long_df, names_df.toDF("feature_name")])
