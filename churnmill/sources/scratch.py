"""Checkpointing and caching of intermediate results.

Checkpoints are written to the shared directory set by ``spark.checkpoint.dir``, so they survive executor loss.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from churnmill.session import default_settings

CHECKPOINT_SETTING = "spark.checkpoint.dir"
WAREHOUSE_SETTING = "spark.sql.warehouse.dir"
# Cached data is written out or scanned repeatedly, so let AQE size its partitions as in any other stage.
CACHE_DEFAULTS = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}


def shared_folder(spark: SparkSession) -> str:
    """This application's folder below ``spark.checkpoint.dir``.

    Only a session on a single machine may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not checkpoint_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="churnmill-"))
    return sc.getCheckpointDir()


def warehouse_folder(spark: SparkSession) -> str:
    """Return the Spark warehouse directory. Raises if it is a local path and Spark is running on a cluster."""
    warehouse_dir = spark.conf.get(WAREHOUSE_SETTING)
    if warehouse_dir.startswith("file:") and not spark.sparkContext.master.startswith(
        "local"
    ):
        raise RuntimeError(
            f"Set {WAREHOUSE_SETTING} to shared storage, or name a location that all executors reach"
        )
    return warehouse_dir


def unique_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared directory, truncating its lineage."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the DataFrame for the duration of the block. If it was already cached, it stays cached on exit."""
    if rows.storageLevel.useMemory or rows.storageLevel.useDisk:
        yield rows
        return
    with default_settings(rows.sparkSession, CACHE_DEFAULTS):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
