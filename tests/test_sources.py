from dataclasses import replace
from datetime import date
from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql.functions import assert_true, col, expr, length, lit

from churnmill.sources.catalog import (
    UnregisteredTablesError,
    Namespace,
    Table,
    TableSpec,
)
from churnmill.sources.local import create_dataframe
from churnmill.sources.partitions import prune_partitions
from churnmill.sources.scratch import cached, shared_folder
from tests.helpers import make_df, collect_tuples

PETS = TableSpec("pets", "It's a \\ description", ("id",), "id bigint, name string")
VISITS = TableSpec(
    "visits", "By day", ("id", "day"), "id bigint, day date", partition_by=("day",)
)
MONDAY = date(2025, 12, 1)
TUESDAY = date(2025, 12, 2)


def test_create_dataframe_converts_pandas_nan_to_null(spark):
    pdf = pd.DataFrame(
        {"id": [1, 2], "age": [30, float("nan")], "spend": [float("nan"), 1.5]}
    )
    assert collect_tuples(
        create_dataframe(spark, pdf, "id bigint, age int, spend double")
    ) == [(1, 30, None), (2, None, 1.5)]


def test_scratch_tables_are_stored_in_checkpoint_dir(spark, namespace):
    assert spark.conf.get("spark.checkpoint.dir") in namespace.location


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_create_namespace_rejects_local_warehouse_on_cluster():
    cluster_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn"),
        catalog=SimpleNamespace(databaseExists=lambda name: False),
        conf={"spark.sql.warehouse.dir": "file:/home/someone/spark-warehouse"},
    )
    with pytest.raises(RuntimeError, match="spark.sql.warehouse.dir"):
        Namespace.create(cluster_session, "shop")


def test_cached_unpersists_only_data_it_persisted(spark):
    df = spark.range(17)
    with cached(df):
        with cached(spark.range(17)):
            pass
        assert df.storageLevel.useMemory
    assert not df.storageLevel.useMemory


def test_ensure_preserves_existing_table(namespace):
    namespace.ensure(PETS).append_records({"name": "Rex", "id": 1})
    table = namespace.ensure(replace(PETS, description="other", keys=("name",)))
    assert (table.spec.keys, table.spec.description) == (PETS.keys, PETS.description)
    assert collect_tuples(table.read()) == [(1, "Rex")]
    assert namespace.tables() == [table]


def test_append_matches_columns_by_name(spark, namespace):
    table = namespace.ensure(PETS)
    table.append(make_df(spark, "name string, id bigint", [("Rex", 1)]))
    assert collect_tuples(table.read()) == [(1, "Rex")]


def test_self_overwrite_preserves_reader_snapshot(spark, namespace):
    table = namespace.save(PETS, make_df(spark, PETS.schema, [(1, "Rex")]))
    snapshot_df = table.read()
    original_location = table.location
    table.overwrite(table.read().select("id", length("name").alias("letters")))
    assert (collect_tuples(snapshot_df), collect_tuples(table.read())) == (
        [(1, "Rex")],
        [(1, 3)],
    )
    assert (table.spec.keys, table.spec.description) == (PETS.keys, PETS.description)
    assert table.superseded_versions() == [original_location]
    assert namespace.tables() == [table]


def test_unpublished_draft_is_neither_visible_nor_superseded(spark, namespace):
    table = namespace.save(PETS, make_df(spark, PETS.schema, [(1, "Rex")]))
    draft = namespace.draft(PETS, make_df(spark, PETS.schema, [(2, "Tom")]))
    draft.add(make_df(spark, PETS.schema, [(3, "Kit")]))
    assert (collect_tuples(table.read()), table.superseded_versions()) == (
        [(1, "Rex")],
        [],
    )
    assert (
        collect_tuples(draft.publish().read())
        == collect_tuples(draft.read())
        == [(2, "Tom"), (3, "Kit")]
    )


@pytest.mark.parametrize(
    ("condition", "matching"),
    [("nullif(id, 3) > 1", [2]), ("id < 0", []), ("true", range(4))],
)
def test_save_split_writes_each_row_to_exactly_one_table(
    spark, namespace, condition, matching
):
    tables = namespace.save_split(
        spark.range(4), expr(condition), TableSpec("yes"), TableSpec("no")
    )
    actual_keys = [[key for (key,) in collect_tuples(table.read())] for table in tables]
    assert actual_keys == [
        list(matching),
        [key for key in range(4) if key not in matching],
    ]


def test_failed_write_preserves_rows_and_schema(spark, namespace):
    table = namespace.save(PETS, make_df(spark, PETS.schema, [(1, "Rex")]))
    with pytest.raises(PySparkException):
        table.overwrite(spark.range(100).where(assert_true(col("id") < 90).isNull()))
    assert collect_tuples(table.read()) == [(1, "Rex")]


def test_interrupted_schema_change_preserves_original_table(
    spark, namespace, monkeypatch
):
    table = namespace.save(PETS, make_df(spark, PETS.schema, [(1, "Rex")]))
    original_rename = Table._rename

    def interrupt_rename_to_target(source_table, name):
        if name == PETS.name:
            raise InterruptedError
        original_rename(source_table, name)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "_rename", interrupt_rename_to_target)
        table.overwrite(spark.range(1))
    assert collect_tuples(namespace.ensure(PETS).read()) == [(1, "Rex")]
    table.overwrite(spark.range(1))
    assert (collect_tuples(table.read()), table.spec.keys) == ([(0,)], PETS.keys)


def test_overwrite_partitions_replaces_only_affected_partitions(spark, tmp_path):
    namespace = Namespace.create(spark, "spaced", str(tmp_path / "a folder's name"))
    table = namespace.ensure(VISITS)
    table.overwrite_partitions(
        make_df(spark, VISITS.schema, [(1, MONDAY), (2, TUESDAY)])
    )
    table.overwrite_partitions(make_df(spark, VISITS.schema, [(3, TUESDAY)]))
    assert table.superseded_versions() == []
    table.overwrite_partitions(make_df(spark, VISITS.schema, [(4, TUESDAY)]))
    table.append(make_df(spark, VISITS.schema, [(5, TUESDAY)]))
    assert collect_tuples(table.read()) == [(1, MONDAY), (4, TUESDAY), (5, TUESDAY)]
    assert len(table.superseded_versions()) == 1


def test_partition_values_support_nulls_and_special_characters(spark, namespace):
    table = namespace.ensure(
        TableSpec("tagged", schema="id bigint, tag string", partition_by=("tag",))
    )
    tags = ["a/b=c", "it's 100%", None]
    for key in (1, 2):
        partitions = table.overwrite_partitions(
            make_df(spark, "id bigint, tag string", [(key, tag) for tag in tags])
        )
    assert collect_tuples(table.read()) == [(2, tag) for tag in tags]
    for partition in partitions:
        assert collect_tuples(prune_partitions(table.read(), [partition])) == [
            (2, partition["tag"])
        ]


def test_create_namespace_rejects_location_with_unregistered_tables(spark, namespace):
    namespace.save(PETS, spark.range(1))
    assert Namespace.create(spark, namespace.name, namespace.location) == namespace
    with pytest.raises(UnregisteredTablesError, match="metastore"):
        Namespace.create(spark, "after_a_restart", namespace.location)


def test_namespace_accepts_catalog_qualified_name(spark):
    namespace = Namespace.create(spark, "spark_catalog.qualified")
    namespace.save(PETS, spark.range(1)).overwrite(
        spark.range(2).withColumn("n", lit(1))
    )
    assert Namespace.create(spark, "qualified")["pets"].count() == 2
    assert namespace.serving().name == "spark_catalog.qualified_online"


def test_attach_fails_for_missing_source(namespace, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        namespace.attach(str(tmp_path), "raw_customers")
