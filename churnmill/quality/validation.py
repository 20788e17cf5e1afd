"""Validation rules that features must pass before they are written."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count_if,
    get,
    isnull,
    lit,
    posexplode,
    transform,
)

from churnmill.features.definitions import FEATURES, CUSTOMER_KEY, SPEND
from churnmill.functions.conditions import any_of, holds

MIN_AGE, MAX_AGE = 18, 100


class FeatureValidationError(ValueError):
    """Raised when features fail validation and must not be written."""


def has_invalid_age() -> Column:
    return ~col("age").between(MIN_AGE, MAX_AGE)


def feature_rules(feature_cols: Sequence[str] = FEATURES) -> dict[str, Column]:
    """Map each rule's error message to its failure condition, in reporting order."""
    return {
        "Null values found in features": any_of(map(isnull, feature_cols)),
        "Invalid age values found": (
            has_invalid_age() if "age" in feature_cols else lit(False)
        ),
        "Negative spend values found": (
            col(SPEND) < 0 if SPEND in feature_cols else lit(False)
        ),
    }


def is_valid(feature_cols: Sequence[str] = FEATURES) -> Column:
    """Return a boolean column that is true when a feature row passes all rules. Never null."""
    return ~holds(any_of(feature_rules(feature_cols).values()))


def validation_report(
    df: DataFrame, feature_cols: Sequence[str] = FEATURES
) -> DataFrame:
    """Return one row per rule with its `bad_rows` count and whether it is the first to fail, using a single scan."""
    rules = feature_rules(feature_cols)
    counts = df.agg(array(*map(count_if, rules.values())).alias("bad"))
    first_failure = array_position(transform("bad", lambda count: count > 0), True)
    return counts.select(
        posexplode("bad"), first_failure.alias("first_failure")
    ).select(
        (col("pos") + 1).alias("rule_order"),
        get(lit(list(rules)), col("pos")).alias("message"),
        col("col").alias("bad_rows"),
        (col("pos") + 1 == col("first_failure")).alias("is_raised"),
    )


def require_valid(df: DataFrame, ignore: Sequence[str] = (CUSTOMER_KEY,)) -> None:
    """Raise `FeatureValidationError` with the first failing rule's message. An empty DataFrame passes.

    All columns not in `ignore` are treated as features. The message also lists any that contain nulls.
    """
    feature_cols = [name for name in df.columns if name not in ignore]
    for failure in validation_report(df, feature_cols).filter("is_raised").collect():
        null_count_rows = null_counts(df, ignore).filter("null_count > 0").collect()
        null_details = "".join(
            f", {row.null_count} in {row.column_name}" for row in null_count_rows
        )
        raise FeatureValidationError(
            f"{failure.message}: {failure.bad_rows} rows{null_details}"
        )


def null_counts(df: DataFrame, ignore: Sequence[str] = ()) -> DataFrame:
    """Return `row_count` and `null_count` for each `column_name`, using a single scan."""
    columns = [name for name in df.columns if name not in ignore]
    counts = df.agg(
        F.count("*").alias("_rows"),
        *(count_if(isnull(name)).alias(name) for name in columns),
    )
    return counts.unpivot("_rows", columns, "column_name", "null_count").select(
        "column_name", col("_rows").alias("row_count"), "null_count"
    )
