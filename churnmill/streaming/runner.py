"""Start streaming queries that resume from their checkpoints."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from churnmill.session import default_settings
from churnmill.sources.catalog import Namespace

# State grows with the number of customers or events, so it is kept on disk rather than on the executor heap,
# and each batch uploads only its changelog. Explicit session settings override these defaults.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress reports would cost a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# On a mounted file system, the default checkpoint file manager spawns dozens of shell commands per committed file.
MOUNTED_FOLDER_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


def start_stream(
    stream_df: DataFrame,
    namespace: Namespace,
    job_name: str,
    write_batch: Callable[[DataFrame, int], None],
    interval: str | None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch's new or updated rows to `write_batch`.

    With a trigger `interval` such as "5 minutes", the query runs until stopped; without one, it processes
    all available data and terminates. The checkpoint is stored in the namespace's location under `job_name`,
    so restarting the same job resumes it.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{namespace.location}/checkpoints/{job_name}")
        .trigger(**trigger)
        .foreachBatch(write_batch)
    )
    # A query copies the session's settings when it starts.
    with default_settings(stream_df.sparkSession, _stream_settings(namespace)):
        return writer.start()


def _stream_settings(namespace: Namespace) -> dict[str, str]:
    settings = dict(STATE_DEFAULTS)
    sc = namespace.spark.sparkContext
    if namespace.location.startswith("file:"):
        settings |= MOUNTED_FOLDER_DEFAULTS
    if sc.master.startswith("local"):
        # Each state partition commits files in every batch, and AQE cannot coalesce state partitions.
        settings["spark.sql.shuffle.partitions"] = str(sc.defaultParallelism)
    return settings
