"""Size-balanced sharding by longest-processing-time scheduling (Graham, 1969), co-locating identical texts.

The algorithm is sequential: it assigns groups, largest first, to the least-loaded shard. However, groups with the
same size and row count (a size class) are interchangeable, so the scheduler only needs the group count per class.
Because classes must differ in size, their number grows roughly with the square root of the corpus size. A min-heap
allocates group counts to shards, and Spark ranks the groups within each class to convert those counts into
assignments. The schedule is exact.
"""

import heapq
from collections import Counter
from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.frames import (
    PassthroughColumns,
    digest,
    repeat_rows,
    create_local_dataframe,
)
from ordermill.operators.skew import (
    salted_lookup,
    join_with_row_index,
    with_preceding_sum,
)
from ordermill.storage import Scratch, materialize

SHARD_ALLOCATION_SCHEMA = "size bigint, rows bigint, deals array<struct<first_group: bigint, shard: int, first_slot: bigint>>"


def build_shard_manifest(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Return each row's ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``, without shuffling any text.

    A row's size is its UTF-8 byte length plus one for a separator. Identical texts get consecutive slots in one
    shard, and each shard's slots are contiguous from 0. Shard sizes differ by at most the size of the last group
    assigned to the largest shard. Ties are broken by hashes of text and id, so the result is deterministic.

    Null texts are treated as empty, with checksum 0, and texts are never truncated. Ids may be null, and each
    duplicate row gets its own slot. Other columns are ignored, and empty input returns an empty result.
    """
    assigned_df = repeat_rows(_assign_shard_slots(docs, shards), "rows")
    return assigned_df.select(
        "doc_id",
        "size",
        "text_crc32",
        "shard",
        (F.col("first_slot") + F.col("copy")).alias("slot"),
    )


def assign_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Add ``shard`` and ``slot`` as in ``build_shard_manifest``, overwriting existing columns of those names.

    Rows with the same id and text are assigned slots in the order of their other columns. The order is arbitrary if
    there are too many of them for one task.
    """
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    slots_df = _assign_shard_slots(passthrough.docs, shards).select(
        "identity", "rows", "shard", "first_slot"
    )
    keyed_df = passthrough.docs.withColumn(
        "identity", digest("doc_id", F.hex(_content_hash()))
    )
    assigned_df = join_with_row_index(
        keyed_df, slots_df, "identity", "rows", passthrough.tie_order(), "copy"
    )
    return passthrough.restore(
        assigned_df.withColumn("slot", F.col("first_slot") + F.col("copy")),
        "shard",
        "slot",
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new Parquet directory, partitioned by shard and sorted by slot."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def schedule_groups(
    size_classes: Iterable[tuple[int, int]], shards: int
) -> Iterator[Counter]:
    """Yield the group count per shard for each (size, number of groups) pair, given in descending size order.

    Shards whose loads differ by less than one group are filled round-robin, so multiple rounds are batched together.
    """
    heap = [(0, shard) for shard in range(shards)]
    for size, remaining_groups in size_classes:
        groups_per_shard = Counter()
        while remaining_groups:
            least_loaded = [heapq.heappop(heap)]
            while (
                heap
                and len(least_loaded) < remaining_groups
                and heap[0][0] < least_loaded[0][0] + size
            ):
                least_loaded.append(heapq.heappop(heap))
            rounds = remaining_groups // len(least_loaded)
            if heap:
                rounds = min(rounds, (heap[0][0] - least_loaded[-1][0]) // size + 1)
            for load, shard in least_loaded:
                heapq.heappush(heap, (load + rounds * size, shard))
                groups_per_shard[shard] += rounds
            remaining_groups -= rounds * len(least_loaded)
        yield groups_per_shard


def _content_hash() -> Column:
    return digest(F.coalesce("text", F.lit("")))


def _assign_shard_slots(docs: DataFrame, shards: int) -> DataFrame:
    """Return the row count, shard and first slot for each distinct (id, text) pair, keyed by ``identity``."""
    if shards < 1:
        raise ValueError("shards must be positive")
    content = F.coalesce("text", F.lit("")).cast("binary")
    size = F.length(content).cast("long") + 1
    checksum = F.crc32(content)
    metadata_df = docs.select(
        "doc_id",
        _content_hash().alias("group"),
        size.alias("size"),
        checksum.alias("text_crc32"),
    )
    distinct_df = metadata_df.groupBy(*metadata_df.columns).agg(
        F.count("*").alias("rows")
    )

    with Scratch(docs.sparkSession) as scratch:
        members_df = scratch.store(
            distinct_df.withColumn("identity", digest("doc_id", F.hex("group")))
        )
        groups_df = scratch.store(
            members_df.groupBy("group", "size").agg(F.sum("rows").alias("rows"))
        )
        ranked_df = scratch.store(
            with_preceding_sum(groups_df, ["size", "rows"], "group", F.lit(1), "rank")
        )
        allocated_df = salted_lookup(
            ranked_df,
            scratch.store(_build_shard_allocations(groups_df, shards)),
            ["size", "rows"],
        )
        allocation = F.element_at(
            F.filter("deals", lambda x: x["first_group"] <= F.col("rank")), -1
        )
        group_slot = F.col("deal.first_slot") + (
            F.col("rank") - F.col("deal.first_group")
        ) * F.col("rows")
        slots_df = allocated_df.withColumn("deal", allocation).select(
            "group", "deal.shard", group_slot.alias("group_slot")
        )

        offsets_df = scratch.store(
            with_preceding_sum(members_df, "group", "identity", F.col("rows"), "offset")
        )
        first_slot = F.col("group_slot") + F.col("offset")
        assigned_df = salted_lookup(
            offsets_df, scratch.store(slots_df), "group"
        ).withColumn("first_slot", first_slot)
        return materialize(assigned_df.drop("group", "group_slot", "offset"))


def _build_shard_allocations(groups_df: DataFrame, shards: int) -> DataFrame:
    """Return the starting group rank and starting slot of each shard's allocation, per size class."""
    counts_df = (
        groups_df.groupBy("size", "rows")
        .count()
        .select((F.col("size") * F.col("rows")).alias("bytes"), "*")
    )
    size_classes = (
        counts_df.toArrow()
        .sort_by([("bytes", "descending"), ("rows", "ascending")])
        .to_pydict()
    )
    schedule = schedule_groups(
        zip(size_classes["bytes"], size_classes["count"]), shards
    )

    def iter_allocation_rows() -> Iterator[tuple]:
        next_slots = [0] * shards
        for size, num_rows, groups_per_shard in zip(
            size_classes["size"], size_classes["rows"], schedule
        ):
            rank, allocations = 0, []
            for shard, count in groups_per_shard.items():
                allocations.append((rank, shard, next_slots[shard]))
                rank, next_slots[shard] = (
                    rank + count,
                    next_slots[shard] + count * num_rows,
                )
            yield size, num_rows, allocations

    return create_local_dataframe(
        groups_df.sparkSession, iter_allocation_rows(), SHARD_ALLOCATION_SCHEMA
    )
