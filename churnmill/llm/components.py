"""Connected components of a graph of document ids."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least

from churnmill.llm.tables import Store
from churnmill.operators.joins import lookup_join

# Maximum number of edges (about 4 MB) to label in a single task.
EDGES_PER_TASK = 250_000


def connected_components(
    input_edges: DataFrame, materialize: Store, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each non-root `doc_id` with its `component_id`, the smallest id in its component.

    `input_edges` has two id columns. Large-star and small-star steps (Kiveris et al., 2014) alternate until every
    component is a star, which takes a number of steps logarithmic in the component size. Each step is a
    pre-aggregated minimum and a salted join, so no task receives all neighbours of a vertex. A graph with at most
    `edges_per_task` edges is labelled in a single task, with the same result.
    """
    id_cols = input_edges.columns
    edges = input_edges.select(
        greatest(*id_cols).alias("high"), least(*id_cols).alias("low")
    ).filter("high > low")
    edges = materialize(edges)
    while edges.count() > edges_per_task:
        parents = materialize(
            edges.groupBy("high").agg(
                F.min("low").alias("parent"), count("*").alias("degree")
            )
        )
        joined = materialize(
            lookup_join(
                edges, parents.select(col("high").alias("low"), "parent"), ["low"]
            )
        )
        if (
            parents.filter("degree > 1").isEmpty()
            and joined.filter("parent IS NOT NULL").isEmpty()
        ):
            return edges.toDF("doc_id", "component_id")
        edges = materialize(
            _small_star(
                joined.select("high", coalesce("parent", "low").alias("low")),
                materialize,
            )
        )
    return materialize(
        edges.coalesce(1).mapInArrow(
            _label_components, "doc_id bigint, component_id bigint"
        )
    )


def _small_star(edges: DataFrame, materialize: Store) -> DataFrame:
    """Connect each vertex and all its smaller neighbours to its minimum neighbour."""
    parents = materialize(edges.groupBy("high").agg(F.min("low").alias("parent")))
    neighbour_edges = (
        lookup_join(edges, parents, ["high"], "inner")
        .filter("low > parent")
        .select("low", "parent")
    )
    return parents.union(neighbour_edges).distinct().toDF("high", "low")


def _label_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label components in memory using union-find with path compression, merging larger roots into smaller ones."""
    edge_arrays = [
        np.stack([batch["high"].to_numpy(), batch["low"].to_numpy()])
        for batch in batches
    ]
    if not edge_arrays:
        return
    ids, endpoints = np.unique(
        np.concatenate(edge_arrays, axis=1).astype(np.int64), return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(ids))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    is_non_root = ids[roots] != ids
    yield pa.record_batch(
        {"doc_id": ids[is_non_root], "component_id": ids[roots][is_non_root]}
    )
