"""Helpers for running NumPy code over a DataFrame's text column in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, explode, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from churnmill.sources.scratch import unique_name

# Intermediate arrays take about 20x the size of the input text. This is a soft limit: a longer text is never split.
SLICE_BYTES = 1 << 20

Columns = Mapping[str, Any]


def slice_batches(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into non-empty slices with about `size` bytes in the `text` column.

    Invalid UTF-8, which can occur in crawled text, is replaced with U+FFFD.
    """
    for batch in batches:
        lengths = (
            pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
        )
        starts = np.flatnonzero(
            np.diff((np.cumsum(lengths) - lengths) // size, prepend=-1)
        )
        for start, end in pairwise([*starts, len(lengths)]):
            yield _sanitize_utf8(batch.slice(start, end - start))


def windows(arrays: Iterable[pa.Array], size: int) -> Iterator[list[pa.Array]]:
    """Buffer consecutive arrays into windows of at least `size` bytes. The last window may be smaller."""
    window, buffered_bytes = [], 0
    for array in arrays:
        window.append(array)
        buffered_bytes += array.nbytes
        if buffered_bytes >= size:
            yield window
            window, buffered_bytes = [], 0
    if window:
        yield window


def with_computed_columns(
    df: DataFrame,
    inputs: Sequence[Column | str],
    compute: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Add the columns defined in `schema`, replacing existing columns with the same name.

    `compute` receives slices of `inputs`, which must include a `text` column, and returns one value per row for each
    new column. All other columns stay in the JVM.
    """
    return with_streamed_columns(
        df, inputs, lambda batches: map(compute, batches), schema
    )


def with_streamed_columns(
    df: DataFrame,
    inputs: Sequence[Column | str],
    compute: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Like `with_computed_columns`, but `compute` takes an iterator of slices and may read ahead before yielding."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(structs: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for columns in compute(
            slice_batches(map(pa.RecordBatch.from_struct_array, structs))
        ):
            yield pa.record_batch(dict(columns), arrow_schema).to_struct_array()

    # The explode blocks predicate pushdown, which would evaluate the UDF a second time for a filter on its result.
    computed = explode(
        F.array(arrow_udf(process_batches, spark_schema)(struct(*inputs)))
    )
    temp_column = unique_name("computed")
    output_columns = {name: col(temp_column)[name] for name in spark_schema.names}
    return (
        df.withColumn(temp_column, computed)
        .withColumns(output_columns)
        .drop(temp_column)
    )


def map_slices(
    df: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `compute` to the slices of each partition. It may produce any number of output rows."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in compute(slice_batches(batches)):
            yield pa.record_batch(dict(columns), arrow_schema)

    return df.mapInArrow(process_batches, schema)


def list_array(
    values: np.ndarray | pa.Array, lengths: np.ndarray | Sequence[int]
) -> pa.ListArray:
    """Build a list array by splitting `values` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from the bytes between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_lists(lists: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    """Convert each numeric list to a NumPy array. Null lists become empty arrays."""
    values = pc.list_flatten(lists).to_numpy()
    offsets = lengths_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())
    return [values[start:end] for start, end in pairwise(offsets.tolist())]


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def _sanitize_utf8(batch: pa.RecordBatch) -> pa.RecordBatch:
    try:
        batch["text"].validate(full=True)
        return batch
    except pa.ArrowInvalid:
        texts = [
            raw and raw.decode(errors="replace")
            for raw in batch["text"].cast(pa.binary()).to_pylist()
        ]
        return batch.set_column(
            batch.schema.get_field_index("text"), "text", pa.array(texts, pa.string())
        )
