"""Compaction, rebucketing and clustering to speed up table reads without changing the data."""

import math
from collections import Counter
from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile_approx, regexp_replace

from churnmill.concurrency import map_concurrently
from churnmill.functions.conditions import bucket_index
from churnmill.operators.skew import estimate_size_bytes
from churnmill.sources.catalog import Table
from churnmill.sources.files import list_files
from churnmill.sources.partitions import prune_partitions, parse_partition_path

MEGABYTE = 1024 * 1024
MIN_FILE_BYTES = 4 * MEGABYTE
MAX_FILE_BYTES = 128 * MEGABYTE


@dataclass(frozen=True)
class FileLayout:
    files: int
    total_bytes: int

    @classmethod
    def total(cls, layouts: Collection["FileLayout"]) -> "FileLayout":
        return cls(
            sum(layout.files for layout in layouts),
            sum(layout.total_bytes for layout in layouts),
        )

    def files_needed(self, file_bytes: int) -> int:
        return max(1, math.ceil(self.total_bytes / file_bytes))


def file_layout(table: Table) -> FileLayout:
    return FileLayout.total(_folder_layouts(table).values())


def compact(
    table: Table, target_file_bytes: int | None = None, slack: float = 1.0
) -> bool:
    """Compact small files to roughly the target size, and return whether anything was rewritten.

    Compaction runs when the file count exceeds `slack` times the target count. In a partitioned table, only
    partitions over this threshold are rewritten. The default target size is the table size per core, clamped
    to 4-128 MB, to keep scans parallel. Bucketed tables get one file per bucket instead, and are the only
    ones that require a shuffle. A delta layer is always merged into the base layer.
    """
    layouts = _folder_layouts(table)
    table_layout = FileLayout.total(layouts.values())
    target_bytes = target_file_bytes or _default_file_bytes(table, table_layout)
    spec, df = table.spec, table.read()

    def has_too_many_files(layout: FileLayout) -> bool:
        return layout.files > slack * (
            spec.buckets or layout.files_needed(target_bytes)
        )

    def compact_partition(path: str) -> None:
        partition_df = prune_partitions(
            df, [parse_partition_path(path, spec.partition_by)]
        )
        table.overwrite_partitions(
            partition_df.coalesce(layouts[path].files_needed(target_bytes))
        )

    if spec.partition_by:
        to_compact = [
            path for path, layout in layouts.items() if has_too_many_files(layout)
        ]
        map_concurrently(table.spark, compact_partition, to_compact)
        return bool(to_compact)
    needs_compaction = table.is_layered or has_too_many_files(table_layout)
    if needs_compaction:
        table.overwrite(df.coalesce(table_layout.files_needed(target_bytes)))
    return needs_compaction


def compact_batches(table: Table, through: int) -> None:
    """Merge each day's batches, up to and including batch `through`, into a single partition.

    The table must be partitioned by day and batch ID. Days with only one such batch are skipped. The update is atomic.
    """
    spec = table.spec
    day_col, batch_col = spec.partition_by
    partitions = {
        path: parse_partition_path(path, spec.partition_by)
        for path in table.data_folders()
    }
    eligible = {
        path: partition
        for path, partition in partitions.items()
        if int(partition[batch_col]) <= through
    }
    count_by_day = Counter(partition[day_col] for partition in eligible.values())
    if to_compact := {
        path: partition
        for path, partition in eligible.items()
        if count_by_day[partition[day_col]] > 1
    }:
        df = prune_partitions(table.read(), to_compact.values()).withColumn(
            batch_col, lit(through)
        )
        draft = table.namespace.draft(
            spec, table.conform(df).hint("rebalance", day_col)
        )
        draft.publish_beside(
            {path: partitions[path] for path in partitions.keys() - to_compact.keys()}
        )


def grow_buckets(table: Table, bucket_bytes: int = MAX_FILE_BYTES) -> None:
    """Rewrite a keyed table with more buckets once the average bucket size exceeds `bucket_bytes`."""
    if table.is_layered:
        return
    min_buckets = math.ceil(estimate_size_bytes(table.read()) / bucket_bytes)
    if min_buckets > 1 and min_buckets > ((spec := table.spec).buckets or 1):
        table.namespace.save(
            replace(spec, buckets=1 << min_buckets.bit_length()), table.read()
        )


def cluster(
    table: Table,
    columns: Sequence[str],
    min_files: int = 1,
    target_file_bytes: int | None = None,
) -> None:
    """Cluster a table by `columns` so that each file covers a narrow range of each column.

    Parquet min/max statistics then enable data skipping for filters on any of these columns. All columns
    but the last are split into quantile bins, and each bin is range-partitioned by the last column. Only
    the last column may be a string.
    """
    spec, df = table.spec, table.read()
    if spec.buckets:
        raise ValueError(
            f"{table} has buckets, which already decide the file of each row"
        )
    layout = file_layout(table)
    num_files = max(
        min_files,
        layout.files_needed(target_file_bytes or _default_file_bytes(table, layout)),
    )
    *leading_cols, last_col = columns
    quantile_bins = _quantile_buckets(
        df, leading_cols, slabs=max(2, round(num_files ** (1 / len(columns))))
    )
    # Use the primary key as a tiebreaker so that skewed values are spread across multiple files.
    sort_cols = [*spec.partition_by, *quantile_bins, last_col, *spec.keys]
    table.overwrite(
        df.repartitionByRange(num_files, *sort_cols).sortWithinPartitions(*sort_cols)
    )


def _folder_layouts(table: Table) -> dict[str, FileLayout]:
    paths = table.data_folders()
    if not paths:
        return {}
    files_df = list_files(
        table.spark, *(paths if table.spec.partition_by else [table.location])
    )
    sizes_df = files_df.groupBy(regexp_replace("path", "/[^/]*$", "")).agg(
        F.count("*"), F.sum("length")
    )
    return {
        path: FileLayout(count, total_bytes)
        for path, count, total_bytes in sizes_df.collect()
    }


def _default_file_bytes(table: Table, layout: FileLayout) -> int:
    bytes_per_core = math.ceil(
        layout.total_bytes / table.spark.sparkContext.defaultParallelism
    )
    return min(MAX_FILE_BYTES, max(MIN_FILE_BYTES, bytes_per_core))


def _quantile_buckets(
    df: DataFrame, columns: Sequence[str], slabs: int
) -> list[Column]:
    if not columns:
        return []
    probabilities = [i / slabs for i in range(1, slabs)]
    quantiles = df.agg(
        *(percentile_approx(name, probabilities) for name in columns)
    ).first()
    return [
        bucket_index(col(name), sorted(set(bounds or ())))
        for name, bounds in zip(columns, quantiles)
    ]
