"""Shuffle large numbers of small records by packing those sent from one task to one bucket into a single row.

With one row per word or byte, Spark's per-row overhead would exceed the record size. A packet is a NumPy record
array with a destination address. Spark groups packets by address, and the number of addresses grows with the input,
so group size is constant at any scale. Packets shrink as a result, down to single records. Only large packets are
worth compressing; small ones are sliced from a shared buffer with no per-packet Python overhead.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.arrays import find_runs
from ordermill.llm.frames import (
    ROW_OVERHEAD_BYTES,
    Columns,
    ddl_to_arrow_schema,
    build_arrow_table,
    repeat_rows,
)
from ordermill.llm.texts import build_binary_array
from ordermill.session import shuffle_partitions

PACKET_SCHEMA = (
    "address bigint, sender bigint, records bigint, compressed boolean, payload binary"
)
BLOCK_BYTES = 4 << 20
MIN_COMPRESSION_BYTES = 512
# Once one row's duplicates exceed this fraction of a block, collapsing them is worth an extra shuffle.
SKEW_THRESHOLD = 0.25


def compute_bucket_count(spark: SparkSession, total_size: int, bucket_size: int) -> int:
    """Return the number of buckets of ``bucket_size`` needed for ``total_size``, at least one per shuffle partition."""
    return max(math.ceil(total_size / bucket_size), shuffle_partitions(spark))


def pack_records(
    records: np.ndarray, addresses: np.ndarray, sender: int = 0
) -> pa.Table:
    """Pack records into one packet per distinct address."""
    order = np.argsort(addresses, kind="stable")
    addresses = addresses[order].astype(np.int64)
    starts, lengths = find_runs(addresses)
    payloads = build_binary_array(
        records.take(order).view(np.uint8), lengths * records.itemsize
    ).cast(pa.binary())
    should_compress = records.nbytes >= MIN_COMPRESSION_BYTES * len(starts)
    if should_compress:
        codec = pa.Codec("zstd")
        payloads = pa.array(
            [codec.compress(payload, asbytes=True) for payload in payloads.to_pylist()],
            pa.binary(),
        )
    columns = [
        addresses[starts],
        np.full(len(starts), sender),
        lengths,
        np.full(len(starts), should_compress),
        payloads,
    ]
    return pa.table(
        columns, names=["address", "sender", "records", "compressed", "payload"]
    )


def unpack_records(
    packets: pa.Table, record_dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return all records in the packets and the sender of each record."""
    uncompressed = packets.filter(pc.invert(packets["compressed"]))
    compressed = packets.filter(packets["compressed"])
    codec = pa.Codec("zstd")
    buffer = bytearray().join(uncompressed["payload"].to_numpy())
    for payload, length in zip(
        compressed["payload"].to_numpy(), compressed["records"].to_pylist()
    ):
        buffer += codec.decompress(
            payload, length * record_dtype.itemsize, asbytes=True
        )
    ordered = pa.concat_tables([uncompressed, compressed])
    return np.frombuffer(buffer, record_dtype), np.repeat(
        ordered["sender"].to_numpy(), ordered["records"].to_numpy()
    )


def apply_by_address(
    packets: DataFrame,
    handler: Callable[[pa.Table], pa.Table],
    schema: str = PACKET_SCHEMA,
) -> DataFrame:
    """Group packets by address and apply ``handler`` to each group."""
    return packets.groupBy("address").applyInArrow(lambda group: handler(group), schema)


class CorpusBlocks:
    """A corpus hash-partitioned into numbered blocks of similar size, for jobs that make several passes over it.

    Documents with the same text are spread across all blocks. Each block is always sorted by id (nulls last) and
    then by text, so positions within it are stable across passes and task retries. All passes within one query
    reuse the same shuffle.

    Rows with the same id and text always hash to the same block. If they would skew it, only the first two are
    kept, and the result for the second is reused for the remaining duplicates.
    """

    def __init__(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES):
        df = docs.select(
            F.col("doc_id").cast("long"), F.col("text").cast("string")
        ).toDF("doc_id", "text")
        total_bytes, duplicate_bytes, max_duplicate_bytes = _measure_duplicate_bytes(df)
        self._is_folded = max_duplicate_bytes > SKEW_THRESHOLD * block_bytes
        self._docs = (
            _collapse_duplicates(df)
            if self._is_folded
            else df.withColumn("times", F.lit(1).cast("long"))
        )
        self.count = compute_bucket_count(
            docs.sparkSession,
            total_bytes - duplicate_bytes if self._is_folded else total_bytes,
            block_bytes,
        )

    def visit(self, handler: Callable[[int, pa.Table], pa.Table]) -> DataFrame:
        """Apply ``handler(block_id, docs)`` to each block and return the packets it emits."""
        return self._grouped().applyInArrow(
            lambda key, docs: handler(key[0].as_py(), _sort_docs(docs)), PACKET_SCHEMA
        )

    def deliver(
        self,
        packets: DataFrame,
        handler: Callable[[int, pa.Table, pa.Table], pa.Table],
        schema: str = PACKET_SCHEMA,
    ) -> DataFrame:
        """Cogroup each block with the packets addressed to it and apply ``handler(block_id, docs, block_packets)``."""
        cogrouped = self._grouped().cogroup(packets.groupBy("address"))
        return cogrouped.applyInArrow(
            lambda key, docs, block_packets: handler(
                key[0].as_py(), _sort_docs(docs), block_packets
            ),
            schema,
        )

    def conclude(
        self,
        packets: DataFrame,
        handler: Callable[[pa.Table, pa.Table], Columns],
        schema: str,
    ) -> DataFrame:
        """Return one row per input row, built from the columns ``handler(docs, block_packets)`` returns per block."""
        result_schema = f"{schema}, times bigint"
        arrow_schema = ddl_to_arrow_schema(result_schema)

        def apply_with_counts(
            _block_id: int, docs: pa.Table, block_packets: pa.Table
        ) -> pa.Table:
            return build_arrow_table(
                [*handler(docs, block_packets), docs["times"]], arrow_schema
            )

        result_df = self.deliver(packets, apply_with_counts, result_schema)
        return (repeat_rows(result_df, "times") if self._is_folded else result_df).drop(
            "times", "copy"
        )

    def _grouped(self) -> GroupedData:
        return self._docs.withColumn(
            "block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(self.count))
        ).groupBy("block")


def _measure_duplicate_bytes(df: DataFrame) -> list[int]:
    """Return total bytes, duplicate bytes (copies of a row beyond its second) and the most duplicate bytes of any row."""
    row_bytes = (
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ROW_OVERHEAD_BYTES
    )
    counts_df = df.groupBy(
        F.xxhash64("doc_id", "text"), row_bytes.alias("size")
    ).count()
    duplicate_bytes = F.col("size") * F.greatest(F.col("count") - 2, F.lit(0))
    stats = counts_df.agg(
        F.sum(F.col("size") * F.col("count")),
        F.sum(duplicate_bytes),
        F.max(duplicate_bytes),
    ).first()
    return [value or 0 for value in stats]


def _collapse_duplicates(df: DataFrame) -> DataFrame:
    """Keep at most two copies of each row, with ``times`` holding the number of input rows each represents."""
    multiplicity = F.explode(
        F.array_remove(F.array(F.lit(1), F.col("count") - 1), 0)
    ).alias("times")
    return df.groupBy("doc_id", "text").count().select("doc_id", "text", multiplicity)


def _sort_docs(docs: pa.Table) -> pa.Table:
    return docs.sort_by(
        [("doc_id", "ascending"), ("text", "ascending"), ("times", "ascending")]
    )
