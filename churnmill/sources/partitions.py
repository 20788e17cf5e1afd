"""Helpers for parsing partition paths, building SQL partition clauses and pruning partitions."""

from collections.abc import Collection, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from churnmill.functions.conditions import isin_null_safe
from churnmill.sources.ddl import sql_literal, quoted

# Maps each partition column to its value as a string.
Partition = dict[str, str | None]

# The placeholder Spark uses for null in partition directory names.
NULL_VALUE = "__HIVE_DEFAULT_PARTITION__"


def parse_partition_path(path: str, columns: Sequence[str]) -> Partition:
    """Parse partition values from a path ending in Hive-style ``column=value`` segments."""
    values = [
        unquote(segment.split("=")[1]) for segment in path.split("/")[-len(columns) :]
    ]
    return {
        column: None if value == NULL_VALUE else value
        for column, value in zip(columns, values)
    }


def partition_clause(partition: Partition) -> str:
    values = ", ".join(
        f"{quoted(column)} = {sql_literal(value)}"
        for column, value in partition.items()
    )
    return f"PARTITION ({values})"


def prune_partitions(df: DataFrame, partitions: Collection[Partition]) -> DataFrame:
    """Filter each partition column independently to the values it has in `partitions`."""
    if not partitions:
        return df.limit(0)
    for column in next(iter(partitions)):
        data_type = df.schema[column].dataType
        raw_values = {partition[column] for partition in partitions}
        values = [
            None if raw_value is None else lit(raw_value).cast(data_type)
            for raw_value in raw_values
        ]
        df = df.filter(isin_null_safe(col(column), values))
    return df
