"""Audit the integrity of WARC file replicas with Merkle trees.

Each file has one tree: leaves are records, internal nodes are ordered offset ranges, and the root covers the file.
Tasks hash the records one file split at a time, and each higher level aggregates the level below.
Replicas are then compared top-down, descending only into nodes that differ. An intact file therefore costs one row
in the comparison, and a corrupt record a few hundred.
"""

from collections.abc import Iterator, Mapping, Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_position,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    format_string,
    inline,
    lit,
    max_by,
    min_by,
    sequence,
    sha2,
    shiftright,
    size,
    sort_array,
    struct,
    substr,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from churnmill.llm.tables import broadcast_if_small, new_scratch_path, store
from churnmill.llm.warc import resolve_filesystem, read_extents
from churnmill.operators.reshape import union_by_name, union_with_source
from churnmill.operators.skew import get_shuffle_partitions
from churnmill.sources.files import list_files, qualified_path

# A node at level 1, 2 or 3 covers the records that start within a range of 2**16, 2**24 or 2**63 bytes, and its
# `position` is the index of that range. Level 0 nodes are records, whose position is their byte offset.
RANGE_BITS = (0, 16, 24, 63)
ROOT_LEVEL = len(RANGE_BITS) - 1
NODES_DDL = "replica string, archive string, position bigint, digest binary, length bigint, record_id string, url string"
SPLIT_BYTES = 64 << 20
RECORDS_PER_BATCH = 10_000


def audit_replicas(spark: SparkSession, replicas: Mapping[str, str]) -> DataFrame:
    """Report integrity problems in named directories that should hold the same WARC files. See `compare_merkle_trees`."""
    return compare_merkle_trees(build_merkle_trees(spark, replicas), list(replicas))


def build_merkle_trees(
    spark: SparkSession,
    replicas: Mapping[str, str],
    path: str | None = None,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Build a Merkle tree for every ``.warc`` and ``.warc.gz`` file in the replicas and return the nodes.

    Nodes are written to `path`, partitioned by `level`. Saved trees can be used in place of a replica in later audits.
    """
    path = path or new_scratch_path(spark, "trees")
    files = union_with_source(
        "replica",
        {
            name: _list_archives(spark, directory)
            for name, directory in replicas.items()
        },
    )
    nodes = store(_build_leaf_nodes(files, split_bytes), f"{path}/level=0")
    for level in range(1, ROOT_LEVEL + 1):
        entries = sort_array(
            collect_list(format_string("%016x%s", "position", F.hex("digest")))
        )
        digest = unhex(sha2(concat_ws(" ", lit(str(level)), entries), 256))
        parents = nodes.groupBy(
            "replica", "archive", _parent_position(level - 1).alias("position")
        )
        nodes = store(parents.agg(digest.alias("digest")), f"{path}/level={level}")
    return spark.read.schema(f"{NODES_DDL}, level int").parquet(path)


def compare_merkle_trees(nodes: DataFrame, replicas: Sequence[str]) -> DataFrame:
    """Return one row per problem: `replica`, `archive`, `problem`, `offset`, `length`, `record_id`, `url`, `sound_in`.

    The canonical version of a record is the valid version held by the most replicas. Ties are broken by the order of
    `replicas`, and `sound_in` names a replica that has this version. The problem types are:

    - ``unreadable``: a byte range that is not a valid record. Its `record_id`, `url` and `sound_in` are null.
    - ``missing``: the replica has no valid record with this id. Offset and length come from the canonical version.
    - ``altered``: the record is valid but differs from the canonical version.
    - ``moved``: the record matches the canonical version but is at a different offset.

    All records of an absent or empty file are reported missing. Corruption identical in all replicas is not reported.
    """
    leaves = find_differing_nodes(nodes, len(replicas))[0]
    location_cols = [col("position").alias("offset"), "length", "record_id", "url"]
    unreadable = leaves.where("record_id IS NULL").select(
        "replica", "archive", *location_cols
    )

    records = leaves.where("record_id IS NOT NULL")
    precedence = array_position(lit(list(replicas)), col("replica"))
    versions = records.groupBy(
        "archive", "record_id", "digest", "position", "length", "url"
    ).agg(
        struct(count("*"), -F.min(precedence), -col("position")).alias("support"),
        min_by("replica", precedence).alias("sound_in"),
    )
    version = struct("digest", "position", "length", "url", "sound_in")
    canonical = versions.groupBy("archive", "record_id").agg(
        max_by(version, "support").alias("right")
    )
    expected = canonical.withColumn("replica", explode(lit(list(replicas))))
    problem = (
        when(col("digest").isNull(), "missing")
        .when(col("digest") != col("right.digest"), "altered")
        .when(col("position") != col("right.position"), "moved")
    )
    compared = expected.join(
        records, ["archive", "record_id", "replica"], "left"
    ).select(
        "replica",
        "archive",
        problem.alias("problem"),
        coalesce("position", "right.position").alias("offset"),
        coalesce("length", "right.length").alias("length"),
        "record_id",
        "right.url",
        "right.sound_in",
    )
    return union_by_name(
        [
            compared.where("problem IS NOT NULL"),
            unreadable.withColumn("problem", lit("unreadable")),
        ]
    )


def find_differing_nodes(nodes: DataFrame, n_replicas: int) -> dict[int, DataFrame]:
    """Return the nodes that differ between replicas, keyed by level. Subtrees of matching nodes are skipped."""
    differing: dict[int, DataFrame] = {}
    for level in range(ROOT_LEVEL, -1, -1):
        candidates = nodes.where(col("level") == level)
        if level < ROOT_LEVEL:
            parents = broadcast_if_small(
                differing[level + 1].select(
                    xxhash64("archive", "position").alias("branch")
                )
            )
            candidates = candidates.join(
                parents,
                xxhash64("archive", _parent_position(level)) == col("branch"),
                "left_semi",
            )
        # Each node has at most one row per replica.
        grouped = candidates.groupBy("archive", "position").agg(
            collect_list(struct("*")).alias("copies")
        )
        differs = (size("copies") < n_replicas) | (
            array_min("copies.digest") != array_max("copies.digest")
        )
        differing[level] = store(grouped.where(differs).select(inline("copies")))
    return differing


def _parent_position(level: int) -> Column:
    """Return the parent's position for a node at `level`."""
    return shiftright("position", RANGE_BITS[level + 1] - RANGE_BITS[level])


def _list_archives(spark: SparkSession, directory: str) -> DataFrame:
    """List each WARC file's `path` and `length`, with its path relative to `directory` as `archive`."""
    root = qualified_path(spark, directory)
    files = list_files(spark, root).where(col("path").rlike(r"\.warc(\.gz)?$"))
    return files.withColumn("archive", substr("path", lit(len(root) + 2)))


def _build_leaf_nodes(files: DataFrame, split_bytes: int) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(NODES_DDL))

    def hash_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (row for batch in batches for row in batch.to_pylist()):
            file_system, file_path = resolve_filesystem(split["path"])
            with file_system.open_input_file(file_path) as file:
                extents = read_extents(
                    file,
                    file_path.endswith(".gz"),
                    split["start"],
                    split["start"] + split_bytes,
                )
                leaves = (
                    split | extent._asdict() | {"position": extent.offset}
                    for extent in extents
                )
                while chunk := list(islice(leaves, RECORDS_PER_BATCH)):
                    yield pa.RecordBatch.from_pylist(chunk, schema)

    splits = files.withColumn(
        "start", explode(sequence(lit(0), "length", lit(split_bytes)))
    )
    return splits.repartition(get_shuffle_partitions(files.sparkSession)).mapInArrow(
        hash_splits, NODES_DDL
    )
