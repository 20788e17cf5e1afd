"""Helpers for building small test inputs and comparing results."""

import json
import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from typing import Any

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from churnmill.operators.skew import GROUP_LIMIT_SETTING
from churnmill.sources.local import create_dataframe
from churnmill.sources.schemas import SOURCE_SCHEMAS

TODAY = date(2025, 12, 31)

LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    GROUP_LIMIT_SETTING: "3",
}


def days_before_today(days: int) -> date:
    return TODAY - timedelta(days=days)


def utc_timestamp(
    day: int, hour: int = 0, minute: int = 0, second: int = 0
) -> datetime:
    """Return a UTC timestamp in December 2025."""
    return datetime(2025, 12, day, hour, minute, second, tzinfo=UTC)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence[Any]]
) -> DataFrame:
    """Create a DataFrame from tuples. Omitted trailing columns are null."""
    columns = create_dataframe(spark, [], schema).columns
    return create_dataframe(spark, [dict(zip(columns, row)) for row in rows], schema)


def source(
    spark: SparkSession,
    table_name: str,
    rows: Iterable[Sequence[Any] | Mapping[str, Any]],
) -> DataFrame:
    """Create a DataFrame with a source table's schema from tuples or dicts. Omitted columns are null."""
    rows = list(rows)
    if rows and isinstance(rows[0], Mapping):
        return create_dataframe(spark, rows, SOURCE_SCHEMAS[table_name])
    return make_df(spark, SOURCE_SCHEMAS[table_name], rows)


def collect_records(df: DataFrame) -> list[dict[str, Any]]:
    """Collect the rows as dicts with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def collect_single_record(df: DataFrame) -> dict[str, Any]:
    (record,) = collect_records(df)
    return record


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls last."""
    return _sort_rows(
        tuple(record.values())
        for record in collect_records(df.select(*columns) if columns else df)
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    previous = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stopping(owner: Any, function: str) -> Iterator[None]:
    """Simulate a job crash by patching `function` on `owner` to raise, and assert that the block is interrupted."""

    def interrupt(*_: Any, **__: Any) -> None:
        raise InterruptedError("stopped")

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(InterruptedError):
        monkeypatch.setattr(owner, function, interrupt)
        yield


@contextmanager
def rows_moved(spark: SparkSession, folder: Path) -> Iterator[Counter]:
    """Yield counts of rows `read`, `shuffled` and `written` in the block, populated from the event log on exit."""
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    row_counts = Counter()
    log_conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        log_conf,
        sc.hadoopConfiguration(),
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield row_counts
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    for line in (folder / "events").read_bytes().splitlines():
        if task_metrics := json.loads(line).get("Task Metrics"):
            row_counts["read"] += task_metrics["Input Metrics"]["Records Read"]
            row_counts["shuffled"] += task_metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            row_counts["written"] += task_metrics["Output Metrics"]["Records Written"]


def run_sql(source_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against an extract and return the result as an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_name in SOURCE_SCHEMAS:
            path = Path(source_dir) / f"{table_name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table_name)
        return connection.sql(query).to_arrow_table()


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and within floating-point tolerance."""
    actual_table = actual.toArrow()
    assert _column_types(actual_table) == _column_types(expected)
    assert actual_table.num_rows == expected.num_rows
    sorted_tables = (
        _sort_rows(tuple(row.values()) for row in table.to_pylist())
        for table in (actual_table, expected)
    )
    for actual_row, expected_row in zip(*sorted_tables):
        assert all(
            map(_same_value, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_mean(sample: Iterable[float], expected: float) -> None:
    """Assert that the sample mean is within five standard errors of `expected`."""
    values = np.asarray(list(sample), dtype=float)
    assert len(values) > 30
    assert abs(values.mean() - expected) <= 5 * values.std() / math.sqrt(len(values)), (
        values.mean(),
        expected,
    )


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split("[")[0]) for field in table.schema]


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(value: Any) -> tuple:
        return value is None, (
            float(f"{value:.7g}") if isinstance(value, float) else value
        )

    return sorted(rows, key=lambda row: [sort_key(value) for value in row])


def _same_value(actual: Any, expected: Any) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected
