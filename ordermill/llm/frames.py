"""DataFrame utilities shared by the operators: vectorised columns, row hashes and passthrough columns."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordermill.llm.arrays import slice_by_size
from ordermill.session import shuffle_partitions

Columns = Sequence[np.ndarray | pa.Array | pa.ChunkedArray | list]

SLICE_BYTES = 1 << 19
ROW_OVERHEAD_BYTES = 16
ROWS_PER_BATCH = 10_000


def iter_text_slices(
    batches: Iterator[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of whole documents with about ``slice_bytes`` of text, to bound task memory."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy()
        for row_slice in slice_by_size(lengths + ROW_OVERHEAD_BYTES, slice_bytes):
            yield batch[row_slice]


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def build_arrow_table(columns: Columns, schema: pa.Schema) -> pa.Table:
    """Build an Arrow table from columns, casting them to the schema's types."""
    return pa.Table.from_arrays(list(columns), schema=schema)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame from driver-side rows, converting to Arrow in batches to limit live Python objects."""
    schema = ddl_to_arrow_schema(ddl)
    row_iter = iter(rows)
    tables = [schema.empty_table()]
    while batch := list(islice(row_iter, ROWS_PER_BATCH)):
        tables.append(build_arrow_table(list(zip(*batch)), schema))
    return spark.createDataFrame(pa.concat_tables(tables).combine_chunks())


def add_computed_columns(
    docs: DataFrame,
    compute: Callable[[pa.RecordBatch], Columns],
    added_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns that ``compute`` returns for each slice of documents, replacing any of the same name."""
    fields = StructType.fromDDL(added_ddl).fields
    schema = ddl_to_arrow_schema(added_ddl)
    retained_cols = [name for name in docs.columns if name.lower() not in schema.names]

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches, slice_bytes):
            columns = (
                batch.select(retained_cols).columns
                + build_arrow_table(compute(batch), schema).columns
            )
            yield from pa.table(
                columns, names=retained_cols + schema.names
            ).to_batches()

    return docs.mapInArrow(
        append_columns,
        StructType([docs.schema[name] for name in retained_cols] + fields),
    )


def digest(*columns: str | Column) -> Column:
    """Return a 128-bit hash of the column values that is never null and distinguishes null from the empty string."""
    values = (
        F.col(column) if isinstance(column, str) else column for column in columns
    )
    hashes = (
        F.coalesce(F.sha2(value.cast("string"), 256), F.lit("")) for value in values
    )
    return F.unhex(F.substring(F.sha2(F.concat_ws(":", *hashes), 256), 1, 32))


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, numbering the copies from 0 in ``copy``.

    Copies are generated in batches of ``ROWS_PER_BATCH``. Rows with several batches are repartitioned to avoid skew.
    """
    total, start = F.col(count_col), F.col("copy")
    batch_starts = F.explode(F.sequence(F.lit(0), total - 1, F.lit(ROWS_PER_BATCH)))
    single_batch = df.where(total.between(1, ROWS_PER_BATCH)).withColumn(
        "copy", F.lit(0)
    )
    multi_batch = df.where(total > ROWS_PER_BATCH).withColumn("copy", batch_starts)
    batches = single_batch.unionByName(
        multi_batch.repartition(shuffle_partitions(df.sparkSession), "copy")
    )
    return batches.withColumn(
        "copy", F.explode(F.sequence(start, F.least(start + ROWS_PER_BATCH, total) - 1))
    )


def total_span_length(spans_col: str) -> Column:
    """Sum the lengths of the spans in an array column."""
    return F.aggregate(
        spans_col,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


class PassthroughColumns:
    """Alias all columns except ``used_cols`` so that they pass through an operator without name collisions."""

    def __init__(self, docs: DataFrame, *used_cols: str):
        self._names = {
            name if name in used_cols else f"_carried_{idx}": name
            for idx, name in enumerate(docs.columns)
        }
        self.docs = docs.toDF(*self._names)

    def tie_order(self) -> Column:
        """Return a tiebreaker sort key for rows with identical text that works for any column types."""
        return F.struct(*self.docs.drop("text").columns).cast("string")

    def restore(self, result: DataFrame, *added_cols: str) -> DataFrame:
        """Restore the original columns still in ``result`` and append ``added_cols``, replacing same-named columns."""
        remaining = (
            (alias, name)
            for alias, name in self._names.items()
            if alias in result.columns
        )
        original_cols = (
            F.col(alias).alias(name)
            for alias, name in remaining
            if name.lower() not in added_cols
        )
        return result.select(*original_cols, *added_cols)
