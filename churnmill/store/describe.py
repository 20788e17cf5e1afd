"""Inspect the tables and columns in a namespace."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, inline, lit, struct

from churnmill.operators.reshape import union_by_name
from churnmill.sources.catalog import Namespace, Table
from churnmill.sources.local import create_dataframe

PREVIEW_ROWS = 5
TABLE_LIST_DDL = "table_name string, primary_keys string, description string, column_count int, row_count bigint"


def describe_columns(table: Table) -> DataFrame:
    """Return one row per column with its position, type, primary key flag, and total and non-null row counts."""
    keys, df = table.spec.keys, table.read()
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            lit(position).alias("column_position"),
            lit(data_type).alias("data_type"),
            lit(name in keys).alias("is_primary_key"),
            count("*").alias("row_count"),
            count(name).alias("filled_count"),
        )
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    ]
    return df.agg(array(*column_stats).alias("entries")).select(inline("entries"))


def describe_tables(namespace: Namespace) -> DataFrame:
    """Return one row per table with its primary key, description, column count and row count."""
    summary_dfs = [create_dataframe(namespace.spark, [], TABLE_LIST_DDL)]
    for table in namespace.tables():
        spec, df = table.spec, table.read()
        metadata = (table.name, ", ".join(spec.keys), spec.description, len(df.columns))
        summary_dfs.append(
            df.agg(*map(lit, metadata), count("*")).toDF(*summary_dfs[0].columns)
        )
    return union_by_name(summary_dfs)


def preview(table: Table, num_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return a deterministic preview: the first `num_rows` rows ordered by key, or by all columns if there is none."""
    df = table.read()
    return df.orderBy(*(table.spec.keys or df.columns)).limit(num_rows)


def with_file_numbers(table: Table) -> DataFrame:
    """Read the table with a `file_number` column identifying each row's data file, for auditing the file layout."""
    df = table.read()
    # Reuse the file listing that Spark already has for planning the scan.
    files = [
        {"_file": uri.replace(":///", ":/", 1), "file_number": file_number}
        for file_number, uri in enumerate(sorted(df.inputFiles()))
    ]
    file_numbers_df = create_dataframe(
        table.spark, files, "_file string, file_number int"
    )
    with_path_df = df.withColumn("_file", col("_metadata.file_path"))
    return with_path_df.join(file_numbers_df, "_file", "left").drop("_file")
