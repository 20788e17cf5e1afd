"""Parquet tables in Spark's catalog.

A table's primary key and description are stored as catalog properties. An overwrite stages the data in a
new directory, as a `Draft`, and then points the catalog at it. Overwrites are therefore atomic for readers,
a failed write changes nothing, and a job can read the table it is overwriting. Directories from earlier
runs are never deleted here; `Table.superseded_versions` lists them for the storage retention policy.

Between rewrites, a keyed table may be a merge-on-read view over two regular tables: a base layer ("settled")
and a delta layer ("recent") that overrides it. This is transparent to readers, including SQL queries.

Each table expects one writer at a time.
"""

import json
from collections.abc import Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass, field, replace
from functools import cached_property
from typing import Any
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from churnmill.functions.clock import utc_now
from churnmill.functions.conditions import holds
from churnmill.sources.ddl import sql_literal, quoted, schema_ddl
from churnmill.sources.files import (
    TempFolderManager,
    ensure_folder,
    qualified_path,
    source_path,
    list_subfolders,
)
from churnmill.sources.local import create_dataframe
from churnmill.sources.partitions import (
    Partition,
    partition_clause,
    parse_partition_path,
)
from churnmill.sources.schemas import SOURCE_KEYS, SOURCE_SCHEMAS
from churnmill.sources.scratch import shared_folder, unique_name, warehouse_folder

KEYS_PROPERTY = "churnmill.keys"
SERVING_SUFFIX = "_online"
RETIRED_SUFFIX = "__retired"
LAYER_SUFFIXES = ("__settled", "__recent")
VERSIONS_SUFFIX = ".versions"
READ_RETRIES = 4


class UnregisteredTablesError(RuntimeError):
    """Raised when a directory contains tables that are not registered in the catalog."""


@dataclass(frozen=True)
class TableSpec:
    """A table's description, primary key and layout. `schema` is a DDL string, or None to use the data's schema.

    If `buckets` is set, the table is hash-bucketed by key, so merges and joins on the key only shuffle
    the other side.
    """

    name: str
    description: str = ""
    keys: tuple[str, ...] = ()
    schema: str | None = None
    partition_by: tuple[str, ...] = ()
    buckets: int | None = None


@dataclass(frozen=True)
class Namespace:
    """A catalog schema, named ``schema`` or ``catalog.schema``. ``namespace[name]`` reads a table."""

    spark: SparkSession
    name: str
    # Tracks the version directories created through this instance, i.e. by the current run.
    own_versions: TempFolderManager = field(
        default_factory=TempFolderManager, init=False, compare=False, repr=False
    )

    @classmethod
    def create(
        cls, spark: SparkSession, name: str, location: str | None = None
    ) -> "Namespace":
        """Return the namespace, creating it at `location` or in the warehouse directory if it does not exist.

        A new namespace cannot reuse a directory written by earlier jobs. Their tables would start empty
        while their streams resumed from the old checkpoints, causing silent data loss.
        """
        namespace = cls(spark, name)
        if spark.catalog.databaseExists(namespace.identifier):
            return namespace
        path = qualified_path(
            spark, location or f"{warehouse_folder(spark)}/{name.split('.')[-1]}.db"
        )
        if any(
            subdir.endswith(VERSIONS_SUFFIX) for subdir in list_subfolders(spark, path)
        ):
            raise UnregisteredTablesError(
                f"{path} holds tables that this catalog does not know. Tables outlive a session only in a "
                "metastore (spark.sql.catalogImplementation=hive); without one, choose a new folder."
            )
        location_clause = f"LOCATION {sql_literal(path)}" if location else ""
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {namespace.identifier} {location_clause}"
        )
        return namespace

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Namespace":
        """Create an empty namespace in the cluster's shared scratch directory."""
        name = unique_name("churnmill")
        return cls.create(spark, name, f"{shared_folder(spark)}/{name}")

    @property
    def identifier(self) -> str:
        return ".".join(map(quoted, self.name.split(".")))

    @cached_property
    def location(self) -> str:
        metadata = dict(self.spark.sql(f"DESCRIBE SCHEMA {self.identifier}").collect())
        return metadata["Location"].rstrip("/")

    def serving(self) -> "Namespace":
        """Return the sibling namespace for published serving tables, creating it if needed."""
        return self._serving

    @cached_property
    def _serving(self) -> "Namespace":
        return Namespace.create(
            self.spark, self.name + SERVING_SUFFIX, self.location + SERVING_SUFFIX
        )

    def table(self, name: str) -> "Table":
        return Table(self, name)

    def __getitem__(self, name: str) -> DataFrame:
        return self.table(name).read()

    def tables(self) -> list["Table"]:
        entries = self.spark.sql(f"SHOW TABLES IN {self.identifier}").collect()
        names = sorted(entry.tableName for entry in entries if not entry.isTemporary)
        return [self.table(name) for name in names if not name.endswith(LAYER_SUFFIXES)]

    def ensure(self, spec: TableSpec) -> "Table":
        """Return the table for `spec`, creating an empty one if needed. An existing table is not modified."""
        table = self.table(spec.name)
        if not table.exists():
            table.register(spec, ensure_folder(self.spark, table.new_location()))
        return table

    def draft(self, spec: TableSpec, df: DataFrame) -> "Draft":
        """Stage `df` as an unpublished version of the table, using the DataFrame's schema."""
        table = self.table(spec.name)
        draft = Draft(table, replace(spec, schema=schema_ddl(df)), table.new_location())
        if spec.buckets:
            # Use one task per bucket so that each bucket is written as a single file.
            df = df.repartitionById(
                spec.buckets, pmod(F.hash(*spec.keys), lit(spec.buckets))
            )
        draft.add(df)
        return draft

    def save(self, spec: TableSpec, df: DataFrame) -> "Table":
        """Create or replace a table with the data and schema of `df` and the keys and description of `spec`."""
        return self.draft(spec, df).publish()

    def save_split(
        self,
        df: DataFrame,
        condition: Column,
        matched_spec: TableSpec,
        unmatched_spec: TableSpec,
    ) -> tuple["Table", "Table"]:
        """Split `df` on `condition` to create or replace two unpartitioned tables, in one pass without caching."""
        location = self.table(matched_spec.name).new_location()
        df.withColumn("matches", holds(condition)).write.partitionBy("matches").parquet(
            location
        )
        # Register the directory's owner last, so it never reports a version the other table still reads as superseded.
        for spec, value in ((unmatched_spec, "false"), (matched_spec, "true")):
            path = ensure_folder(self.spark, f"{location}/matches={value}")
            self.table(spec.name).register(replace(spec, schema=schema_ddl(df)), path)
        return self.table(matched_spec.name), self.table(unmatched_spec.name)

    def attach(self, source_dir: str, *names: str) -> "Namespace":
        """Register an extract's source files as external tables with their declared schemas, without copying."""
        for name in names:
            spec = TableSpec(
                name,
                "Attached source files",
                SOURCE_KEYS.get(name, ()),
                SOURCE_SCHEMAS[name],
            )
            path = qualified_path(self.spark, source_path(source_dir, name))
            # Fail fast on a missing path: the file reader raises, whereas the catalog would return an empty table.
            self.spark.read.schema(spec.schema).parquet(path)
            self.table(name).register(spec, path)
        return self


@dataclass(frozen=True)
class Draft:
    """Staged data that is not yet visible to readers, so a job can validate or append to it before publishing."""

    table: "Table"
    spec: TableSpec
    location: str

    def read(self) -> DataFrame:
        return self.table.spark.read.schema(self.spec.schema).parquet(self.location)

    def add(self, df: DataFrame) -> None:
        if not self.spec.buckets:
            df.write.mode("append").partitionBy(list(self.spec.partition_by)).parquet(
                self.location
            )
            return
        # Bucketed writes require a catalog table. Dropping an external table leaves its files in place.
        temp_table = self.table.namespace.table(unique_name(self.table.name))
        temp_table.register(self.spec, self.location)
        try:
            temp_table.append(df)
        finally:
            temp_table.spark.sql(f"DROP TABLE {temp_table.identifier}")

    def partitions(self) -> dict[str, Partition]:
        """Return the non-empty partitions, keyed by path."""
        columns = self.spec.partition_by
        paths = (
            list_subfolders(self.table.spark, self.location, len(columns))
            if columns
            else []
        )
        return {path: parse_partition_path(path, columns) for path in paths}

    def publish(self) -> "Table":
        """Replace the table's data and schema with this draft."""
        self.table.register(self.spec, self.location)
        return self.table

    def publish_partitions(self) -> list[Partition]:
        """Replace only the partitions present in this draft, each atomically, and return them."""
        partitions = self.partitions()
        self.table.link_partitions(partitions)
        return list(partitions.values())

    def publish_beside(self, retained_partitions: Mapping[str, Partition]) -> None:
        """Atomically replace the table with this draft plus `retained_partitions`, which is keyed by path."""
        self.table._redefine(self.spec, self.location, retained_partitions)

    def publish_as_recent(self) -> None:
        """Publish this draft as the table's delta layer, overriding base rows with the same keys."""
        table, (base, delta) = self.table, self.table.layers
        delta.register(self.spec, self.location)
        if table.is_layered:
            return
        base.register(self.spec, table.location)
        columns, keys = (
            ", ".join(map(quoted, names))
            for names in (self.read().columns, self.spec.keys)
        )
        view = table.namespace.table(unique_name(table.name))
        table.spark.sql(
            f"CREATE VIEW {view.identifier} AS "
            f"SELECT {columns} FROM {base.identifier} ANTI JOIN {delta.identifier} USING ({keys}) "
            f"UNION ALL SELECT {columns} FROM {delta.identifier}"
        )
        table._swap_in(view)


@dataclass(frozen=True)
class Table:
    """A reference to a table that may not exist yet."""

    namespace: Namespace
    name: str

    @property
    def spark(self) -> SparkSession:
        return self.namespace.spark

    @property
    def identifier(self) -> str:
        return f"{self.namespace.identifier}.{quoted(self.name)}"

    def __str__(self) -> str:
        return f"{self.namespace.name}.{self.name}"

    def exists(self) -> bool:
        return self._is_listed() or self._retired._is_listed()

    def read(self) -> DataFrame:
        """Refresh and read the table, including data written by other sessions."""
        for _ in range(READ_RETRIES):
            # A concurrent writer may swap the catalog entries during the lookup.
            with suppress(AnalysisException):
                return self._read_entry()
        return self._read_entry()

    @property
    def layers(self) -> tuple["Table", ...]:
        """The base and delta layer tables. Only valid while `is_layered` is true."""
        return tuple(
            Table(self.namespace, self.name + suffix) for suffix in LAYER_SUFFIXES
        )

    @property
    def is_layered(self) -> bool:
        return self.layers[0]._is_listed() and self._entry._kind == "VIEW"

    @property
    def is_report(self) -> bool:
        """Whether this is a view with no data of its own, such as a dashboard."""
        return self._entry._kind == "VIEW" and not self.is_layered

    def settle(self) -> "Table":
        """Compact the base and delta layers into a single set of files, if the table is layered."""
        if self.is_layered:
            self.overwrite(self.read())
        return self

    @property
    def spec(self) -> TableSpec:
        """The table definition stored in the catalog."""
        metadata = self._describe()
        return TableSpec(
            name=self.name,
            description=metadata.get("comment", ""),
            keys=tuple(
                json.loads(
                    metadata.get("table_properties", {}).get(KEYS_PROPERTY, "[]")
                )
            ),
            schema=schema_ddl(self.read()),
            partition_by=tuple(metadata.get("partition_columns", ())),
            buckets=metadata.get("num_buckets"),
        )

    @property
    def location(self) -> str:
        return self._describe()["location"]

    @property
    def statistics(self) -> Mapping[str, Any]:
        """The size and row count recorded by the last `analyze`, if any."""
        return self._describe().get("statistics", {})

    @property
    def properties(self) -> Mapping[str, str]:
        return self._describe().get("table_properties", {})

    def set_property(self, name: str, value: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {self._entry.identifier} SET TBLPROPERTIES ({sql_literal(name)} = {sql_literal(value)})"
        )

    def analyze(self) -> None:
        """Compute row count and size statistics and store them in the catalog for the optimizer."""
        self.spark.sql(
            f"ANALYZE TABLE {self.settle()._entry.identifier} COMPUTE STATISTICS"
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast columns by name to match the table schema. Raises if a column is missing."""
        schema = self.read().schema
        return df.select(*schema.names).to(schema)

    def append(self, df: DataFrame) -> None:
        self.conform(df).write.insertInto(self.settle()._entry.identifier)

    def append_loads(self, df: DataFrame, load_column: str) -> None:
        """Backfill an unpartitioned table in one job, writing separate files for each value of `load_column`."""
        loads_df = df.select(*self.read().columns, col(load_column).alias("load"))
        loads_df.hint("rebalance", "load").write.mode("append").partitionBy(
            "load"
        ).parquet(self.settle().location)

    def append_records(self, *records: Mapping[str, Any]) -> None:
        """Append a few driver-side records, such as log entries, as a single file."""
        df = create_dataframe(self.spark, records, schema_ddl(self.read()))
        df.coalesce(1).write.insertInto(self.settle()._entry.identifier)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the data and schema, preserving the keys, description and partitioning."""
        self.namespace.save(self.spec, df)

    def overwrite_partitions(
        self, df: DataFrame, target_partitions: Sequence[Partition] = ()
    ) -> list[Partition]:
        """Overwrite the partitions present in `df`, each atomically, and return them.

        Any `target_partitions` absent from `df` are dropped from the table. Their files are not deleted.
        """
        written = self.namespace.draft(self.spec, self.conform(df)).publish_partitions()
        if to_drop := [
            partition_clause(partition)
            for partition in target_partitions
            if partition not in written
        ]:
            self._require_external()
            self.spark.sql(
                f"ALTER TABLE {self._entry.identifier} DROP IF EXISTS {', '.join(to_drop)}"
            )
        return written

    def register(self, spec: TableSpec, location: str) -> None:
        """Point the table at the Parquet files in `location`, creating or redefining it as needed."""
        if not self.exists():
            self._create(spec, location)
        elif (
            self._is_listed()
            and not spec.partition_by
            and not self.is_layered
            and self.spec == spec
        ):
            self.spark.sql(
                f"ALTER TABLE {self.identifier} SET LOCATION {sql_literal(location)}"
            )
        else:
            self._redefine(spec, location)

    def link_partitions(self, partitions: Mapping[str, Partition]) -> None:
        """Set each partition's location to the given path, adding partitions that do not exist yet."""
        if not partitions:
            return
        table = self._entry.identifier
        existing = self._listed_like(list(partitions.values()))
        add_clauses = []
        for path, partition in partitions.items():
            if partition in existing:
                self.spark.sql(
                    f"ALTER TABLE {table} {partition_clause(partition)} SET LOCATION {sql_literal(path)}"
                )
            else:
                add_clauses.append(
                    f"{partition_clause(partition)} LOCATION {sql_literal(path)}"
                )
        if add_clauses:
            self.spark.sql(f"ALTER TABLE {table} ADD {' '.join(add_clauses)}")

    def new_location(self) -> str:
        """Return a unique path for a new version of this table. The paths sort chronologically."""
        return self.namespace.own_versions.new(
            self._versions_folder, utc_now().strftime("v%Y%m%dT%H%M%S%f")
        )

    def data_folders(self) -> set[str]:
        """Return the directories that contain the current data files."""
        paths = {unquote(uri.rsplit("/", 1)[0]) for uri in self.read().inputFiles()}
        return {qualified_path(self.spark, path) for path in paths}

    def superseded_versions(self) -> list[str]:
        """List unreferenced, superseded version directories, oldest first. Safe to delete once no reader needs them."""
        active_paths = [f"{path}/" for path in (self.location, *self.data_folders())]
        versions = list_subfolders(self.spark, self._versions_folder)
        in_use = {
            version
            for version in versions
            if any(path.startswith(f"{version}/") for path in active_paths)
        }
        return [
            version
            for version in versions
            if version not in in_use and version < max(in_use, default="")
        ]

    @property
    def _versions_folder(self) -> str:
        return f"{self.namespace.location}/{self.name}{VERSIONS_SUFFIX}"

    @property
    def _retired(self) -> "Table":
        return Table(self.namespace, self.name + RETIRED_SUFFIX)

    @property
    def _entry(self) -> "Table":
        """The active catalog entry. Falls back to the retired entry while a table swap is incomplete."""
        return (
            self
            if self._is_listed() or not self._retired._is_listed()
            else self._retired
        )

    def _read_entry(self) -> DataFrame:
        entry = self._entry
        for table in self.layers if self.is_layered else [entry]:
            self.spark.catalog.refreshTable(table.identifier)
        return self.spark.table(entry.identifier)

    def _is_listed(self) -> bool:
        return self.spark.catalog.tableExists(self.identifier)

    @property
    def _kind(self) -> str:
        return (
            "VIEW"
            if self.spark.catalog.getTable(self.identifier).tableType == "VIEW"
            else "TABLE"
        )

    def _describe(self) -> dict[str, Any]:
        table = self.layers[0] if self.is_layered else self._entry
        return json.loads(
            self.spark.sql(
                f"DESCRIBE TABLE EXTENDED {table.identifier} AS JSON"
            ).collect()[0][0]
        )

    def _listed_like(self, partitions: Sequence[Partition]) -> list[Partition]:
        """List the registered partitions that match the values common to all `partitions`, such as a batch ID."""
        first = partitions[0]
        shared = {
            name: value
            for name, value in first.items()
            if all(other[name] == value for other in partitions)
        }
        names = self.spark.sql(
            f"SHOW PARTITIONS {self._entry.identifier} {partition_clause(shared) if shared else ''}"
        )
        return [parse_partition_path(name, list(first)) for (name,) in names.collect()]

    def _create(self, spec: TableSpec, location: str) -> None:
        # An unpartitioned table may store each load in its own subdirectory.
        layout = "OPTIONS (recursiveFileLookup true)"
        if spec.partition_by:
            layout = f"PARTITIONED BY ({', '.join(map(quoted, spec.partition_by))})"
        if spec.buckets:
            keys = ", ".join(map(quoted, spec.keys))
            layout += (
                f" CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {spec.buckets} BUCKETS"
            )
        self.spark.sql(
            f"CREATE TABLE {self.identifier} ({spec.schema}) USING parquet {layout} "
            f"LOCATION {sql_literal(location)} COMMENT {sql_literal(spec.description)} "
            f"TBLPROPERTIES ('{KEYS_PROPERTY}' = {sql_literal(json.dumps(spec.keys))})"
        )
        self.link_partitions(Draft(self, spec, location).partitions())

    def _require_external(self) -> None:
        if self._describe()["type"] != "EXTERNAL":
            raise ValueError(
                f"{self} is not an external table, so this change would delete its files"
            )

    def _redefine(
        self,
        spec: TableSpec,
        location: str,
        retained: Mapping[str, Partition] | None = None,
    ) -> None:
        """Replace the catalog entry, since Parquet tables do not support dropping columns or changing their types."""
        staged = Table(self.namespace, unique_name(self.name))
        staged._create(spec, location)
        staged.link_partitions(retained or {})
        self._swap_in(staged)
        for layer in self.layers:
            layer._unlist()

    def _swap_in(self, staged: "Table") -> None:
        """Rename `staged` to this table's name. The old entry stays readable under its retired name during the swap."""
        self._require_external()
        if self._is_listed():
            self._retired._unlist()
            self._rename(self._retired.name)
        staged._rename(self.name)
        self._retired._unlist()

    def _rename(self, name: str) -> None:
        self.spark.sql(f"ALTER {self._kind} {self.identifier} RENAME TO {quoted(name)}")

    def _unlist(self) -> None:
        """Drop the view or external table if it exists, leaving its files in place."""
        if self._is_listed():
            self.spark.sql(f"DROP {self._kind} {self.identifier}")
