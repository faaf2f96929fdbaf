"""Hadoop file system utilities, and scratch tables in the cluster's shared folder."""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Snappy, Spark's default, only compresses repeated sequences, so it does not shrink columns of distinct IDs.
PARQUET_CODEC = "zstd"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists. Works on any file system that Spark can access."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths that match a Hadoop glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file and any missing parent folders."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.createNewFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so that paths can be compared."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured except in local mode."""
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="ordermill-"))
    return context.getCheckpointDir()


def save_table(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write a DataFrame as Parquet and return the stored table."""
    df.write.parquet(path, mode=mode, compression=PARQUET_CODEC)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Scratch:
    """A temporary folder for intermediate tables, inside the shared folder.

    A materialized table survives executor loss, truncates the lineage of iterative jobs and gives Spark accurate
    size statistics, so a later join broadcasts it only if it is actually small. The folder is deleted when the
    ``with`` block exits, or otherwise when the application does. ``compact`` uses slightly slower compression that
    halves the size of tables consisting mostly of IDs.
    """

    def __init__(self, spark: SparkSession, compact: bool = False):
        self.spark = spark
        self._codec = PARQUET_CODEC if compact else None
        self.path = f"{shared_folder(spark)}/scratch-{uuid4().hex}"
        self._file_system, self._folder = _resolve_hadoop_path(spark, self.path)
        self._file_system.mkdirs(self._folder)
        self._file_system.deleteOnExit(self._folder)

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame as Parquet and read it back with this instance's SparkSession."""
        path = f"{self.path}/{uuid4().hex}"
        df.write.parquet(path, compression=self._codec)
        return self.spark.read.schema(df.schema).parquet(path)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        self._file_system.delete(self._folder, True)
        self._file_system.cancelDeleteOnExit(self._folder)


def location_or_scratch(spark: SparkSession, location: str | None) -> str:
    """Return ``location`` if given, otherwise a new scratch path that is deleted when the application exits."""
    return location or f"{Scratch(spark).path}/output"


def materialize(df: DataFrame) -> DataFrame:
    """Store a DataFrame for the lifetime of the application to avoid recomputing it."""
    return Scratch(df.sparkSession).store(df)
