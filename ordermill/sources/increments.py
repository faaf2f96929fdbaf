"""Append-only Parquet tables with idempotent, numbered increments, for feeds and streams that may redeliver a batch."""

from collections.abc import Sequence
from functools import cached_property
from uuid import NAMESPACE_URL, uuid4, uuid5

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill import storage
from ordermill.functions.values import sql_string
from ordermill.operators.joins import JoinKeys, normalize_keys, lookup
from ordermill.operators.versions import last_per_key
from ordermill.session import shuffle_partitions
from ordermill.sources.schemas import to_ddl

INCREMENT = "increment"


class IncrementalTable:
    """An append-only table at ``location`` with the given columns, plus each row's increment number.

    Each write attempt goes to a new folder and is committed by its ``_SUCCESS`` marker. Increments are therefore
    atomic, even on object stores, and nothing is ever overwritten. ``partition_by`` enables partition pruning on
    that column. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        columns: dict[str, str],
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.location = location
        self.columns = {**columns, INCREMENT: "bigint"}
        self.partition_by = partition_by

    def next_number(self) -> int:
        """Return the next increment number, or 0 if no increment has been committed."""
        return max(self._folders(), default=-1) + 1

    def append(self, df: DataFrame, number: int | None = None) -> DataFrame:
        """Write ``df`` as increment ``number`` (default: the next) unless it exists; return the stored increment."""
        number = self.next_number() if number is None else number
        folder = self._folders().get(number)
        if folder is None:
            folder = f"{self.location}/attempt={number:012d}_{uuid4().hex}"
            typed_columns = (
                F.col(name).cast(data_type) for name, data_type in self.columns.items()
            )
            self._write(
                df.withColumn(INCREMENT, F.lit(number)).select(*typed_columns), folder
            )
            storage.touch(self.spark, f"{folder}/_SUCCESS")
        return self._read([folder])

    def read(self, before: int | None = None) -> DataFrame:
        """Read all currently committed increments, or only those numbered below ``before``."""
        return self._read(
            [
                folder
                for number, folder in self._folders().items()
                if before is None or number < before
            ]
        )

    def newest(self) -> DataFrame:
        """Read only the most recent increment, for small tables where each increment is a full snapshot."""
        return self._read(list(self._folders().values())[-1:])

    def latest(self, on: JoinKeys) -> DataFrame:
        """Return the latest row for each key, assuming keys are unique within each increment.

        The first increment is usually a snapshot much larger than the rest, so it is anti-joined, not aggregated.
        """
        folders = list(self._folders().values())
        if len(folders) < 2:
            return self._read(folders)
        snapshot_df = self._read(folders[:1])
        updates_df = self._read(folders[1:])
        unchanged_df = lookup(
            snapshot_df,
            updates_df.select(*normalize_keys(on)).distinct(),
            on,
            "left_anti",
            match_nulls=True,
        )
        return unchanged_df.unionByName(last_per_key(updates_df, on, [INCREMENT]))

    def _folders(self) -> dict[int, str]:
        markers = storage.glob(self.spark, f"{self.location}/attempt=*/_SUCCESS")
        folders = (marker.removesuffix("/_SUCCESS") for marker in markers)
        return {
            int(_parse_attempt_id(folder).partition("_")[0]): folder
            for folder in folders
        }

    def _read(self, folders: list[str]) -> DataFrame:
        if folders:
            return self._scan(folders).select(*self.columns)
        null_columns = (
            F.lit(None).cast(data_type).alias(name)
            for name, data_type in self.columns.items()
        )
        return self.spark.range(0).select(*null_columns).limit(0)

    def _scan(self, folders: list[str]) -> DataFrame:
        return (
            self.spark.read.schema(to_ddl(self.columns))
            .option("basePath", self.location)
            .parquet(*folders)
        )

    def _write(self, df: DataFrame, folder: str) -> None:
        output_df = df.hint("rebalance", self.partition_by) if self.partition_by else df
        output_df.write.parquet(
            folder, partitionBy=self.partition_by, compression=storage.PARQUET_CODEC
        )


class BucketedTable(IncrementalTable):
    """An incremental table bucketed by ``key``, so joins and aggregations on that key never shuffle it.

    The bucket count is the shuffle partition count of the session that first writes the table, and is recorded in
    the folder name for later sessions. Spark only uses bucketing through its catalog, so the table is registered there.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        columns: dict[str, str],
        key: Sequence[str],
    ):
        folders = storage.glob(spark, f"{location}/buckets-*") or [
            f"{location}/buckets-{shuffle_partitions(spark)}"
        ]
        super().__init__(spark, storage.qualify_path(spark, folders[0]), columns)
        self._key = key
        self._buckets = int(folders[0].rpartition("-")[2])

    def aligned(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` to match the table's buckets. With more partitions, a join would shuffle the table."""
        return df.repartition(self._buckets, *self._key)

    @cached_property
    def _name(self) -> str:
        name = f"bucketed_{uuid5(NAMESPACE_URL, self.location).hex}"
        storage.make_folder(self.spark, self.location)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({to_ddl(self.columns)}, attempt string) USING parquet "
            f"PARTITIONED BY (attempt) CLUSTERED BY ({', '.join(self._key)}) INTO {self._buckets} BUCKETS "
            f"LOCATION {sql_string(self.location)}"
        )
        self.spark.catalog.recoverPartitions(name)
        return name

    def _scan(self, folders: list[str]) -> DataFrame:
        return self.spark.table(self._name).filter(
            F.col("attempt").isin(*map(_parse_attempt_id, folders))
        )

    def _write(self, df: DataFrame, folder: str) -> None:
        self.aligned(df).withColumn(
            "attempt", F.lit(_parse_attempt_id(folder))
        ).write.insertInto(self._name)


def _parse_attempt_id(folder: str) -> str:
    return folder.rpartition("=")[2]
