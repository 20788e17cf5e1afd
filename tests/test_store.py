from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import date

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from churnmill.plans import store as plans
from churnmill.plans.extract import feature_table
from churnmill.sources.catalog import Table, TableSpec
from churnmill.sources.schemas import SOURCE_SCHEMAS
from churnmill.store import maintenance, serving
from churnmill.store.describe import with_file_numbers
from churnmill.store.lookups import FeatureLookup, apply_lookups
from churnmill.store.merge import MergeError, SchemaChange, append_new, upsert
from churnmill.store.schema_check import schema_report
from churnmill.store.serving import PUBLISH_LOG, Publication
from tests.helpers import (
    LARGE_DATA_SETTINGS,
    utc_timestamp,
    make_df,
    get_physical_plan,
    collect_records,
    rows_moved,
    run_sql,
    settings,
    stopping,
    collect_tuples,
)

PETS = TableSpec("pets", "Pets", ("id",), "id bigint, name string, age int")
STORED = [(1, "Rex", 3), (2, "Tom", 5)]


@pytest.fixture
def pets(spark, namespace):
    return namespace.save(PETS, make_df(spark, PETS.schema, STORED))


def test_upsert_updates_inserts_preserves_unmatched_rows_and_is_idempotent(spark, pets):
    batch = make_df(
        spark, "age int, id bigint, name string", [(None, 2, "Tim"), (1, 3, "Kit")]
    )
    for _ in range(2):
        assert upsert(pets, batch) == 2
        assert collect_tuples(pets.read()) == [
            (1, "Rex", 3),
            (2, "Tim", None),
            (3, "Kit", 1),
        ]
    assert (pets.spec.keys, pets.spec.description) == (PETS.keys, PETS.description)


@pytest.mark.parametrize(
    ("schema", "rows", "message"),
    [
        (PETS.schema, [(None, "a", 1)], "1 null"),
        (PETS.schema, [(7, "a", 1), (7, "a", 1)], "1 repeated"),
        ("name string, age int", [("a", 1)], "keyed by"),
        ("id bigint, name string", [(1, "a")], "age is missing"),
        (f"{PETS.schema}, legs int", [(1, "a", 1, 4)], "legs is added"),
        ("id bigint, name string, age bigint", [(1, "a", 1)], "age is retyped"),
    ],
)
def test_upsert_rejects_invalid_batch_without_modifying_table(
    spark, pets, schema, rows, message
):
    with pytest.raises(MergeError, match=message):
        upsert(pets, make_df(spark, schema, rows))
    assert collect_tuples(pets.read()) == STORED


@pytest.mark.parametrize(
    ("change", "schema", "expected"),
    [
        (
            SchemaChange.KEEP_STORED,
            PETS.schema,
            [(1, "Rex", 3), (2, "Tom", None), (3, None, 1)],
        ),
        (
            SchemaChange.ADD_COLUMNS,
            f"{PETS.schema}, legs int",
            [(1, "Rex", 3, None), (2, "Tom", None, 4), (3, None, 1, 2)],
        ),
        (
            SchemaChange.REPLACE,
            "id bigint, legs int, age bigint",
            [(1, None, 3), (2, 4, None), (3, 2, 1)],
        ),
    ],
)
def test_schema_evolution_modes(spark, pets, change, schema, expected):
    batch = make_df(spark, "id bigint, legs int, age bigint", [(2, 4, None), (3, 2, 1)])
    for _ in range(2):
        upsert(pets, batch, change)
        assert (pets.read().schema, collect_tuples(pets.read())) == (
            StructType.fromDDL(schema),
            expected,
        )
    assert pets.spec.keys == PETS.keys


def test_upsert_fails_when_value_overflows_target_type(spark, pets):
    with pytest.raises(PySparkException, match="OVERFLOW"):
        upsert(
            pets,
            make_df(spark, "id bigint, age bigint", [(1, 2**40)]),
            SchemaChange.KEEP_STORED,
        )
    assert collect_tuples(pets.read()) == STORED


def test_upsert_rewrites_only_affected_partitions(spark, namespace):
    spec = TableSpec(
        "visits",
        keys=("id", "day"),
        schema="id bigint, n int, day date",
        partition_by=("day",),
    )
    monday = date(2025, 12, 1)
    tuesday = date(2025, 12, 2)
    table = namespace.save(
        spec,
        make_df(spark, spec.schema, [(1, 1, monday), (1, 1, tuesday), (2, 1, tuesday)]),
    )
    original_folders = table.data_folders()
    upsert(table, make_df(spark, spec.schema, [(1, 9, tuesday)]))
    assert collect_tuples(table.read()) == [
        (1, 1, monday),
        (1, 9, tuesday),
        (2, 1, tuesday),
    ]
    assert [
        folder.rsplit("/", 1)[1] for folder in original_folders & table.data_folders()
    ] == [f"day={monday}"]


class TestBuckets:
    @pytest.fixture
    def scores(self, spark, namespace):
        """Create a bucketed table of keys 0 to 499, each tagged with the index of the last upsert that wrote it."""
        table = namespace.ensure(
            TableSpec("scores", keys=("id",), schema="id bigint, merge int", buckets=4)
        )
        for batch_index in range(4):
            upsert(
                table,
                spark.range(100 * batch_index, 100 * batch_index + 200).withColumn(
                    "merge", lit(batch_index)
                ),
            )
        return table

    def test_upserts_preserve_bucketing_and_limit_file_count(self, namespace, scores):
        assert (scores.spec.buckets, namespace.tables()) == (4, [scores])
        assert maintenance.file_layout(scores).files == 8
        assert maintenance.compact(scores) and not maintenance.compact(scores)
        assert collect_tuples(scores.read()) == [
            (key, min(key // 100, 3)) for key in range(500)
        ]
        with pytest.raises(ValueError, match="buckets"):
            maintenance.cluster(scores, ["merge"])

    def test_lookup_does_not_shuffle_bucketed_table_after_schema_change(
        self, spark, namespace, scores
    ):
        upsert(
            scores,
            spark.range(3).withColumn("note", lit("new")),
            SchemaChange.ADD_COLUMNS,
        )
        with settings(spark, LARGE_DATA_SETTINGS):
            result_df = apply_lookups(
                spark.range(501),
                [FeatureLookup("scores", ["merge"], ["id"])],
                namespace,
            )
            assert get_physical_plan(result_df).count("Exchange") == 1
            assert collect_tuples(result_df) == [
                *((key, min(key // 100, 3)) for key in range(500)),
                (500, None),
            ]


class TestSmallMergesIntoALargeTable:
    SPEC = TableSpec(
        "scores", "Scores", ("id",), "id bigint, score bigint, note string"
    )
    ROWS = 50_000

    @pytest.fixture
    def scores(self, request, spark, namespace):
        df = spark.range(self.ROWS).selectExpr(
            "id", "xxhash64(id) AS score", "'old' AS note"
        )
        return namespace.save(
            replace(self.SPEC, buckets=getattr(request, "param", None)), df
        )

    def merge(self, table, *keys, note="new"):
        upsert(
            table,
            make_df(table.spark, self.SPEC.schema, [(key, 0, note) for key in keys]),
        )

    def changes(self, table):
        return collect_tuples(
            table.spark.sql(
                f"SELECT id, note FROM {table.identifier} WHERE note != 'old'"
            )
        )

    @pytest.mark.parametrize("scores", [None, 4], indirect=True)
    def test_merge_io_scales_with_batch_size_and_changes_are_visible_in_sql(
        self, spark, namespace, scores, tmp_path
    ):
        spec = scores.spec
        with rows_moved(spark, tmp_path) as row_metrics:
            self.merge(scores, 7, 8, -1)
            self.merge(scores, 8, 9, note="newer")
        assert 0 < row_metrics["written"] and max(row_metrics.values()) < 50
        assert self.changes(scores) == [
            (-1, "new"),
            (7, "new"),
            (8, "newer"),
            (9, "newer"),
        ]
        assert (scores.read().count(), scores.spec, namespace.tables()) == (
            self.ROWS + 1,
            spec,
            [scores],
        )

    def test_other_write_operations_preserve_delta_rows(self, spark, scores):
        self.merge(scores, 1)
        upsert(
            scores,
            make_df(spark, "id bigint, note string", [(2, "part")]),
            SchemaChange.KEEP_STORED,
        )
        snapshot_df = scores.read()
        assert (
            scores.is_layered and maintenance.compact(scores) and not scores.is_layered
        )
        self.merge(scores, 3)
        scores.append_records({"id": -4, "note": "appended"})
        self.merge(scores, 5)
        upsert(
            scores,
            make_df(spark, "id bigint, legs int", [(1, 4)]),
            SchemaChange.ADD_COLUMNS,
        )
        assert self.changes(scores) == [
            (-4, "appended"),
            (1, "new"),
            (2, "part"),
            (3, "new"),
            (5, "new"),
        ]
        assert (
            scores.read().where("score IS NOT NULL").count(),
            snapshot_df.count(),
        ) == (self.ROWS, self.ROWS)

    def test_delta_rows_are_compacted_before_exceeding_base_table_size(
        self, spark, scores
    ):
        layered_states = []
        for start_id in range(0, 20_000, 5_000):
            upsert(
                scores,
                spark.range(start_id, start_id + 5_000).selectExpr(
                    "id", "xxhash64(-id) score", "'new' note"
                ),
            )
            layered_states.append(scores.is_layered)
        assert layered_states == [True, True, False, True]
        assert collect_tuples(scores.read().groupBy("note").count()) == [
            ("new", 20_000),
            ("old", 30_000),
        ]

    def test_rows_from_interrupted_merge_never_become_visible(self, scores):
        with stopping(Table, "_swap_in"):
            self.merge(scores, 1)
        assert self.changes(scores) == []
        self.merge(scores, 2)
        assert self.changes(scores) == [(2, "new")]

    def test_concurrent_reads_see_all_rows_during_merge_and_compaction(self, scores):
        def merge_and_compact():
            for key in range(3):
                self.merge(scores, key)
                scores.settle()

        with ThreadPoolExecutor(1) as pool:
            write_future = pool.submit(merge_and_compact)
            counts = set()
            while not write_future.done():
                counts.add(scores.read().count())
        write_future.result()
        assert counts == {self.ROWS}

    def test_bucket_count_scales_with_table_size(self, scores):
        for _ in range(2):
            maintenance.grow_buckets(scores, bucket_bytes=250_000)
        assert (scores.spec.buckets, scores.read().count()) == (4, self.ROWS)


def test_append_new_skips_existing_keys(spark, pets):
    append_new(pets, make_df(spark, PETS.schema, [(2, "again", 0), (3, "Kit", 1)]))
    assert collect_tuples(pets.read()) == [*STORED, (3, "Kit", 1)]


def test_schema_report_counts_values_that_overflow_target_type(spark):
    target_schema = StructType.fromDDL("id int, name string, age int, born date")
    ids = [2**31 - 1, 2**31, 2**31, -(2**31), -(2**31) - 1, None]
    batch = make_df(
        spark,
        "legs int, id bigint, name string, born boolean",
        [(4, id_, "a", None) for id_ in ids],
    )
    assert collect_tuples(schema_report(target_schema, batch)) == [
        ("age", "int", None, "missing", 0),
        ("born", "date", "boolean", "retyped", 0),
        ("id", "int", "bigint", "retyped", 3),
        ("legs", None, "int", "added", 0),
        ("name", "string", "string", "same", 0),
    ]


def test_schema_check_reports_customer_ids_outside_int_range(spark, awkward_extract):
    report = plans.schema_check(spark, awkward_extract).where("unfit_rows > 0")
    query = "SELECT count(*) AS n FROM {} WHERE customer_id NOT BETWEEN -2147483648 AND 2147483647"
    assert collect_tuples(report, "source_table", "column_name", "unfit_rows") == [
        (
            name,
            "customer_id",
            run_sql(awkward_extract, query.format(name))["n"][0].as_py(),
        )
        for name in ("feature_updates", "raw_customers")
    ]


@pytest.mark.parametrize("names", [[["name"], ["NAME"]], [["id"]]])
def test_lookups_reject_duplicate_column_names(spark, namespace, pets, names):
    with pytest.raises(ValueError, match="same name"):
        apply_lookups(
            spark.range(3),
            [FeatureLookup("pets", features, ["id"]) for features in names],
            namespace,
        )


def test_point_in_time_lookup_uses_daily_snapshot_only_after_day_ends(spark):
    snapshots = [(1, utc_timestamp(day).date(), day) for day in (1, 2)]
    tables = {
        "history": make_df(spark, "id bigint, feature_date date, visits int", snapshots)
    }
    entity_df = make_df(
        spark,
        "id bigint, asked timestamp",
        [
            (1, utc_timestamp(1, 23)),
            (1, utc_timestamp(2)),
            (1, utc_timestamp(2, 23)),
            (1, utc_timestamp(9)),
        ],
    )
    result_df = apply_lookups(
        entity_df, [FeatureLookup("history", ["visits"], ["id"], "asked")], tables
    )
    assert [visits for *_, visits in collect_tuples(result_df)] == [None, 1, 1, 2]


def test_describe_tables_reports_primary_keys_and_size(spark, extract):
    metadata_by_table = {
        row["table_name"]: row
        for row in collect_records(plans.describe_tables(spark, extract))
    }
    assert set(metadata_by_table) == set(SOURCE_SCHEMAS)
    lines_metadata = metadata_by_table["basket_lines"]
    assert (lines_metadata["primary_keys"], lines_metadata["column_count"]) == (
        "transaction_id, line_number",
        4,
    )
    assert lines_metadata["row_count"] == run_sql(extract, "FROM basket_lines").num_rows


class TestPublication:
    FEED = TableSpec(
        "feed", schema="id bigint, valid timestamp, value int, arrived timestamp"
    )

    @pytest.fixture
    def publication(self, namespace):
        self.deliver(
            namespace,
            (1, utc_timestamp(2), 10, utc_timestamp(2)),
            (2, utc_timestamp(2), 20, utc_timestamp(2)),
        )
        publication = Publication(
            namespace, "feed", "served", ["id"], newest_by="valid", arrived_at="arrived"
        )
        publication.full_copy()
        return publication

    def deliver(self, namespace, *rows):
        namespace.ensure(self.FEED).append(
            make_df(namespace.spark, self.FEED.schema, rows)
        )

    def test_incremental_refresh_ignores_stale_rows_and_rerun_is_noop(
        self, namespace, publication
    ):
        self.deliver(
            namespace,
            (1, utc_timestamp(1), 9, utc_timestamp(5)),
            (2, utc_timestamp(3), None, utc_timestamp(5)),
            (3, utc_timestamp(1), 30, utc_timestamp(5)),
        )
        publication.increment()
        location = publication.table.location
        publication.increment()
        assert publication.table.location == location
        assert collect_tuples(publication.table.read()) == [
            (1, utc_timestamp(2), 10, 1),
            (2, utc_timestamp(3), None, 2),
            (3, utc_timestamp(1), 30, 2),
        ]
        assert collect_tuples(
            namespace[PUBLISH_LOG.name],
            "refresh_number",
            "mode",
            "status",
            "primary_keys",
        ) == [
            (1, "full", "success", ["id"]),
            (2, "incremental", "success", ["id"]),
            (3, "incremental", "success", ["id"]),
        ]

    def test_late_row_at_arrival_watermark_is_published(self, namespace, publication):
        self.deliver(namespace, (3, utc_timestamp(2), 30, utc_timestamp(2)))
        publication.increment()
        assert collect_tuples(publication.table.read(), "value", "refresh_number") == [
            (10, 1),
            (20, 1),
            (30, 2),
        ]

    def test_merge_treats_null_timestamp_as_oldest_and_rejects_schema_mismatch(
        self, spark, publication
    ):
        publication.merge(
            make_df(
                spark,
                self.FEED.schema,
                [(1, None, 0), (3, None, 30), (4, None, 0), (4, utc_timestamp(1), 40)],
            )
        )
        with pytest.raises(MergeError, match="value"):
            publication.merge(
                make_df(spark, "id bigint, valid timestamp", [(1, utc_timestamp(9))])
            )
        assert collect_tuples(publication.table.read(), "value") == [
            (10,),
            (20,),
            (30,),
            (40,),
        ]

    def test_small_batch_avoids_full_scan_and_rewrite_of_serving_table(
        self, spark, namespace, tmp_path
    ):
        time_columns = {
            "valid": lit(utc_timestamp(2)),
            "arrived": lit(utc_timestamp(2)),
        }
        namespace.save(
            self.FEED,
            spark.range(80_000)
            .withColumn("value", F.hash("id"))
            .withColumns(time_columns),
        )
        publication = Publication(
            namespace, "feed", "served", ["id"], newest_by="valid", arrived_at="arrived"
        )
        publication.full_copy()
        with rows_moved(spark, tmp_path) as row_metrics:
            publication.merge(
                make_df(spark, self.FEED.schema, [(7, utc_timestamp(3), 0)] * 2)
            )
        assert (
            row_metrics["read"] < 80_000 / 6
            and row_metrics["shuffled"] < 50
            and row_metrics["written"] == 2
        )
        assert collect_tuples(
            publication.table.read().groupBy("refresh_number").count()
        ) == [(1, 79_999), (2, 1)]

    def test_publish_log_is_compacted_periodically(
        self, namespace, publication, monkeypatch
    ):
        monkeypatch.setattr(serving, "REFRESHES_PER_COMPACTION", 3)
        for _ in range(3):
            publication.increment()
        log_table = namespace.table(PUBLISH_LOG.name)
        assert maintenance.file_layout(log_table).files == 2
        assert collect_tuples(log_table.read(), "refresh_number") == [
            (1,),
            (2,),
            (3,),
            (4,),
        ]

    def test_failed_refresh_is_logged_and_recovers_on_retry(
        self, namespace, publication
    ):
        self.deliver(namespace, (1, utc_timestamp(3), 11, utc_timestamp(3)))
        with stopping(Table, "register"):
            publication.increment()
        assert collect_tuples(publication.table.read(), "value") == [(10,), (20,)]
        assert ("failed", "stopped") in collect_tuples(
            namespace[PUBLISH_LOG.name], "status", "error_message"
        )
        publication.increment()
        assert collect_tuples(publication.table.read(), "value", "refresh_number") == [
            (11, 2),
            (20, 1),
        ]


def test_compaction_merges_files_and_preserves_rows(spark, namespace):
    df = spark.range(3000).selectExpr("id % 1000 AS id", "int(id % 20) AS day")
    table = namespace.ensure(TableSpec("log", "A log", schema="id bigint, day int"))
    table.append_loads(df, "day")
    original_layout = maintenance.file_layout(table)
    assert (
        original_layout.files
        == with_file_numbers(table).select("file_number", "day").distinct().count()
        == 20
    )

    assert maintenance.compact(
        table, target_file_bytes=original_layout.total_bytes // 3
    )
    assert 1 < maintenance.file_layout(table).files <= 4
    assert maintenance.compact(table) and not maintenance.compact(table)
    table.analyze()
    assert collect_tuples(table.read()) == collect_tuples(df)
    assert (
        table.statistics["num_rows"] == 3000 and table.statistics["size_in_bytes"] > 0
    )


def test_layout_of_attached_file_excludes_sibling_files(namespace, empty_extract):
    table = namespace.attach(empty_extract, "products").table("products")
    assert maintenance.file_layout(table).files == 1 and not maintenance.compact(table)


def test_compaction_preserves_partitioning(spark, namespace):
    df = spark.range(800, numPartitions=8).selectExpr("id", "int(id % 3) AS day")
    table = namespace.save(TableSpec("log", partition_by=("day",)), df)
    assert maintenance.compact(table) and not maintenance.compact(table)
    assert (maintenance.file_layout(table).files, table.spec.partition_by) == (
        3,
        ("day",),
    )
    assert collect_tuples(table.read()) == collect_tuples(df)


def test_compaction_skips_already_compact_partitions(spark, namespace):
    table = namespace.save(
        TableSpec("log", partition_by=("day",)),
        spark.range(1).withColumn("day", lit(1)),
    )
    (original_folder,) = table.data_folders()
    table.append(spark.range(80, numPartitions=8).withColumn("day", lit(2)))
    assert not maintenance.compact(table, slack=8) and maintenance.compact(table)
    assert original_folder in table.data_folders()
    assert (maintenance.file_layout(table).files, table.read().count()) == (2, 81)


def share_of_files_read(pdf, column):
    """Return the fraction of files whose min/max range contains a value, averaged over the column's non-null rows."""
    ranges = pdf.groupby("file_number")[column].agg(["min", "max"])
    values = pdf[column].dropna().to_numpy()[:, None]
    return np.mean(
        (ranges["min"].to_numpy() <= values) & (values <= ranges["max"].to_numpy())
    )


def test_clustering_enables_data_skipping_on_key_and_recency(spark, extract):
    clustered_df = plans.cluster_table(spark, extract)
    assert collect_tuples(clustered_df.drop("file_number")) == collect_tuples(
        feature_table(spark, extract)
    )
    clustered_pdf = clustered_df.toPandas()
    rows_per_file = clustered_pdf["file_number"].value_counts(dropna=False)
    assert len(rows_per_file) >= 16 and rows_per_file.max() <= 3 * rows_per_file.mean()
    assert share_of_files_read(clustered_pdf, "customer_id") < 0.4
    assert share_of_files_read(clustered_pdf, "days_since_last_transaction") < 0.4


@pytest.mark.parametrize(
    ("columns", "limit"), [(["c"], 0.1), (["a", "b"], 0.45), (["a", "b", "c"], 0.6)]
)
def test_clustering_on_single_or_multiple_columns(spark, namespace, columns, limit):
    df = spark.range(6000).selectExpr(
        "id",
        "xxhash64(id) AS a",
        "nullif(pmod(hash(id), 12), 0) AS b",
        "string(hash(id, 1)) AS c",
    )
    table = namespace.save(TableSpec("points", keys=("id",)), df)
    maintenance.cluster(table, columns, min_files=27)
    clustered_pdf = with_file_numbers(table).toPandas()
    assert (len(clustered_pdf), table.spec.keys) == (6000, ("id",))
    assert max(share_of_files_read(clustered_pdf, column) for column in columns) < limit
