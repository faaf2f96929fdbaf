"""Shared components for streaming jobs: a file source and exactly-once micro-batch processing."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordermill.functions.values import ColumnOrName
from ordermill.operators.reshape import union_all
from ordermill.sources.increments import IncrementalTable
from ordermill.sources.schemas import COLUMNS, to_ddl
from ordermill.storage import Scratch

DEFAULT_BATCH_BYTES = 64 * 1024**3


def read_table_stream(
    spark: SparkSession, folder: str, table: str, batch_bytes: int = DEFAULT_BATCH_BYTES
) -> DataFrame:
    """Stream the Parquet files of a source table as they appear in ``folder``, oldest first."""
    return (
        spark.readStream.schema(to_ddl(COLUMNS[table]))
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(folder)
    )


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under ``location`` and resumes on restart.

    Spark replays an uncommitted batch with the same batch ID, and table writes are idempotent per ID. No rows are
    lost or double-counted, regardless of when or how often the job is stopped.
    """

    # Source table names, in the order that ``start`` expects their streams.
    inputs: tuple[str, ...]
    output_mode = "append"
    checkpoint = "checkpoint"

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Process all available data and stop, or keep running on a trigger ``interval`` such as '5 minutes'."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .trigger(**trigger)
        )
        return writer.foreachBatch(self._on_batch).start(
            checkpointLocation=f"{self.location}/{self.checkpoint}"
        )

    def watch(
        self,
        input_dir: str,
        interval: str | None = None,
        batch_bytes: int = DEFAULT_BATCH_BYTES,
    ) -> StreamingQuery:
        """Start the job on the Parquet files that arrive in ``<input_dir>/<table>`` for each input table.

        ``batch_bytes`` limits how much is reprocessed after a failure. Results do not depend on batch boundaries.
        """
        streams = (
            read_table_stream(self.spark, f"{input_dir}/{name}", name, batch_bytes)
            for name in self.inputs
        )
        return self.start(*streams, interval=interval)

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to ``apply_batch``."""
        return union_all(streams)

    @abstractmethod
    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output table as of the last completed batch."""

    def _table(
        self, name: str, columns: dict[str, str], partition_by: str | None = None
    ) -> IncrementalTable:
        return IncrementalTable(
            self.spark, f"{self.location}/{name}", columns, partition_by
        )

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch so that streaming state is updated only once, however often the batch is read. Its
        # joins also get the size-based broadcasts and skew handling that stateful streaming plans lack.
        with Scratch(self.spark, compact=True) as scratch:
            self.apply_batch(scratch.store(batch_df), batch_id)


def get_batch_periods(batch_df: DataFrame, period: ColumnOrName) -> list:
    """Collect a batch's distinct days or months as partition filter literals. Their low cardinality makes this safe."""
    return [value for (value,) in batch_df.select(period).dropna().distinct().collect()]


def merge_running_totals(
    totals_table: IncrementalTable,
    deltas_df: DataFrame,
    keys: Sequence[str],
    batch_id: int,
) -> None:
    """Add a batch's ``deltas_df`` to a small table of running totals by key, and write the result as a new snapshot."""
    aggregations = (
        F.sum(column).alias(column)
        for column in deltas_df.columns
        if column not in keys
    )
    totals_table.append(
        union_all([totals_table.newest(), deltas_df]).groupBy(*keys).agg(*aggregations),
        batch_id,
    )
