"""Streaming file sources and event deduplication."""

import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from churnmill.sources.files import read_source, source_path
from churnmill.sources.schemas import SOURCE_SCHEMAS
from churnmill.sources.scratch import shared_folder, unique_name

REPLAY_BATCHES = 3
# By default Spark ignores files over a week older than the newest one, which could skip restored or late files.
UNLIMITED_FILE_AGE = "365000d"


def stream_folder(
    spark: SparkSession,
    folder: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a folder's Parquet files, regardless of age, using the declared source schema for `table_name`."""
    reader = spark.readStream.schema(SOURCE_SCHEMAS[table_name]).option(
        "maxFileAge", UNLIMITED_FILE_AGE
    )
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def replay_source(
    spark: SparkSession,
    source_dir: str,
    table_name: str,
    columns: Sequence[str] = ("*",),
    num_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay a source table's `columns` as a stream of roughly `num_batches` micro-batches, for a backfill.

    Micro-batches consume whole files. A table with enough files is streamed in place; otherwise the
    selected columns are first split into more files in the shared scratch folder.
    """
    df = read_source(spark, source_dir, table_name).select(*columns)
    folder = source_path(source_dir, table_name)
    num_files = len(df.inputFiles())
    if num_files < num_batches:
        folder = f"{shared_folder(spark)}/{unique_name(table_name)}"
        df.write.option(
            "maxRecordsPerFile", math.ceil(df.count() / num_batches)
        ).parquet(folder)
        num_files = len(spark.read.schema(df.schema).parquet(folder).inputFiles())
    return stream_folder(
        spark, folder, table_name, math.ceil(num_files / num_batches)
    ).select(*columns)


def deduplicate_events(events_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by `event_id`, returning the ID and `columns` from each event's first delivery.

    Every ID is retained in the executors' on-disk state store, so duplicates are dropped however late they arrive.
    """
    return _deduplicate_within_batches(
        events_df.select("event_id", *columns)
    ).dropDuplicates(["event_id"])


def _deduplicate_within_batches(events_df: DataFrame) -> DataFrame:
    """Drop duplicate events within each Arrow batch.

    Streaming ``dropDuplicates`` does no map-side deduplication before its shuffle, so a burst of duplicates
    of one event would all go to a single task.
    """

    # Nested functions are serialized by value, so executors do not need this package installed.
    def keep_first_per_id(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["event_id"]
            yield batch.take(pc.index_in(pc.unique(ids), ids))

    return events_df.mapInArrow(keep_first_per_id, events_df.schema)
