"""Read corpus tables and materialize intermediate tables so that they survive executor loss."""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, collect_list, xxhash64

from churnmill.operators.joins import lookup_join
from churnmill.operators.skew import estimate_size_bytes
from churnmill.sources.files import TempFolderManager, source_path
from churnmill.sources.scratch import cached, shared_folder, unique_name

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

# Maximum number of 64-bit keys to broadcast, about 100 MB as a hash table.
MAX_BROADCAST_KEYS = 2_000_000
# Materialized tables are written as one file per core, subject to these file size limits.
MIN_FILE_BYTES, MAX_FILE_BYTES = 2 << 20, 32 << 20
# Typical Parquet row group size. Files can only be split at row group boundaries.
ROW_GROUP_BYTES = 128 << 20

# The signature of `store` without the `path` parameter.
Store = Callable[..., DataFrame]


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a corpus table and cast it to its declared schema, dropping any other columns.

    Text processing costs far more than a shuffle, so the table is repartitioned if it has so few input splits that
    most cores would be idle.
    """
    df = spark.read.parquet(source_path(source_dir, name))
    size_bytes = estimate_size_bytes(df)
    num_partitions = min(
        spark.sparkContext.defaultParallelism, size_bytes // MIN_FILE_BYTES
    )
    if 2 * max(1, len(df.inputFiles()), size_bytes // ROW_GROUP_BYTES) < num_partitions:
        df = df.repartition(num_partitions)
    schema_fields = (column.split() for column in SCHEMAS[name].split(", "))
    return df.select(
        *(
            col(column).cast(data_type).alias(column)
            for column, data_type in schema_fields
        )
    )


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the cluster's shared folder."""
    return f"{shared_folder(spark)}/{unique_name(label)}"


def store(rows: DataFrame, path: str | None = None, bulk: bool = False) -> DataFrame:
    """Materialize `rows` as Parquet in the shared folder, giving readers size statistics and column pruning.

    The result is sized and coalesced first to avoid writing many small files. Set `bulk` to write directly when
    every partition is already large.
    """
    spark = rows.sparkSession
    path = path or new_scratch_path(spark, "table")
    if bulk:
        rows.write.parquet(path)
    else:
        with cached(rows):
            rows.count()
            size_bytes = estimate_size_bytes(rows.select("*"))
            target_files = min(
                spark.sparkContext.defaultParallelism, size_bytes // MIN_FILE_BYTES
            )
            rows.coalesce(
                max(1, target_files, math.ceil(size_bytes / MAX_FILE_BYTES))
            ).write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a variant of `store` for temporary tables, which are deleted when the context exits."""
    temp_folders = TempFolderManager()
    try:
        yield lambda rows, bulk=False: store(
            rows, temp_folders.new(shared_folder(spark), "work"), bulk
        )
    finally:
        temp_folders.remove(spark)


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized key table if it is small enough, to avoid shuffling the joined texts."""
    return broadcast(keys) if keys.count() <= MAX_BROADCAST_KEYS else keys


def join_stored(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join a materialized table with unique keys, using a broadcast if it is small or else a skew-aware join."""
    if lookup_df.count() <= MAX_BROADCAST_KEYS:
        return rows.join(broadcast(lookup_df), list(keys))
    return lookup_join(rows, lookup_df, keys, "inner")


def with_hash_arrays(
    rows: DataFrame, key: Column, hashes_df: DataFrame, array_cols: Mapping[str, Column]
) -> DataFrame:
    """Collect the materialized `hashes_df` into arrays, grouped by its first column, and left join them on `key`.

    Unmatched rows get nulls. The caller must limit the number of hashes per key. `rows` is not shuffled unless
    `hashes_df` is too large to broadcast.
    """
    join_key = unique_name("key")
    grouped = hashes_df.groupBy(xxhash64(hashes_df.columns[0]).alias(join_key))
    arrays_df = store(
        grouped.agg(
            *(collect_list(value).alias(column) for column, value in array_cols.items())
        )
    )
    keyed_df = rows.withColumn(join_key, xxhash64(key))
    if hashes_df.count() <= MAX_BROADCAST_KEYS:
        return keyed_df.join(broadcast(arrays_df), join_key, "left").drop(join_key)
    return lookup_join(keyed_df, arrays_df, [join_key]).drop(join_key)


def document_key() -> Column:
    """Return a 64-bit hash key that distinguishes documents even when `doc_id` is null or duplicated."""
    return xxhash64("doc_id", "text")
