"""File helpers for reading an extract: a directory with one ``<table>.parquet`` file or directory per source table."""

from collections.abc import Iterable

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from churnmill.sources.schemas import SOURCE_SCHEMAS
from churnmill.sources.scratch import unique_name


def source_path(source_dir: str, name: str) -> str:
    return f"{str(source_dir).rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a source table with its declared schema."""
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(
        source_path(source_dir, name)
    )


def list_files(spark: SparkSession, *paths: str) -> DataFrame:
    """Recursively list the `path` and `length` in bytes of each data file in `paths`, without opening any."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(list(paths))
    )
    return files_df.select("path", "length")


def qualified_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path. The catalog would resolve a relative path against the warehouse."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def ensure_folder(spark: SparkSession, path: str) -> str:
    """Create the directory if needed and return its path. Spark warns on every read of a table without one."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    return path


def list_subfolders(spark: SparkSession, path: str, depth: int = 1) -> list[str]:
    """List the directories `depth` levels below `path`, sorted by name."""
    fs, pattern = _get_fs_and_path(spark, path + "/*" * depth)
    statuses = fs.globStatus(pattern) or ()
    return sorted(
        status.getPath().toString() for status in statuses if status.isDirectory()
    )


class TempFolderManager:
    """Allocates unique directory paths. An instance can only delete the directories it allocated."""

    def __init__(self) -> None:
        self._paths: dict[str, str] = {}

    def new(self, parent: str, prefix: str) -> str:
        name = unique_name(prefix)
        self._paths[name] = f"{parent}/{name}"
        return self._paths[name]

    def remove(self, spark: SparkSession, in_use: Iterable[str] = ()) -> None:
        """Delete all tracked directories except those containing an `in_use` path."""
        for name in self._paths.keys() - {
            part for path in in_use for part in path.split("/")
        }:
            fs, hadoop_path = _get_fs_and_path(spark, self._paths.pop(name))
            fs.delete(hadoop_path, True)


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and Path objects, for which PySpark has no wrapper."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
