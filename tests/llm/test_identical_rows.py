"""Data skew tests: a third of a corpus may be duplicates of one row, including its ID. All texts are synthetic."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from ordermill.llm.frames import ROWS_PER_BATCH, repeat_rows
from ordermill.llm.mixing import mix, plan_mix
from ordermill.llm.parcels import PACKET_SCHEMA, CorpusBlocks
from ordermill.llm.recompression import remove_repeated_windows
from ordermill.llm.sharding import assign_shards, build_shard_manifest
from ordermill.llm.simhash import drop_near_duplicates
from ordermill.llm.suffix_dedup import remove_later_repeats
from tests.llm.corpora import collect_row_counts, make_docs_df
from tests.llm.test_repeats import without_later_repeats, without_repeated_windows
from tests.llm.test_sharding import assert_contiguous_slots

ROWS, COPIES, TASKS = 12_000, 4000, 12


def session_without_broadcast_or_coalesce(spark):
    """Create a session that disables the broadcast joins and partition coalescing that small tables would trigger."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", TASKS)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    return session


def make_corpus(spark):
    ids = (
        session_without_broadcast_or_coalesce(spark)
        .range(ROWS)
        .select(F.when(F.col("id") >= COPIES, F.col("id")).alias("doc_id"))
    )
    return ids.selectExpr(
        "doc_id", "concat('text ', coalesce(doc_id, 0)) AS text", "'web' AS source"
    )


def max_partition_rows(df) -> int:
    return max(
        collect_row_counts(df.select(F.spark_partition_id().alias("task"))).values()
    )


def test_repeat_rows_distributes_copies_across_partitions(spark):
    large_count = 30 * ROWS_PER_BATCH + 1
    counts = [0, 1, ROWS_PER_BATCH, ROWS_PER_BATCH + 1, large_count]
    copies = repeat_rows(
        session_without_broadcast_or_coalesce(spark)
        .range(1)
        .select(F.explode(F.lit(counts)).alias("times")),
        "times",
    )
    summary = copies.groupBy("times").agg(
        F.count("*"), F.count_distinct("copy"), F.min("copy"), F.max("copy")
    )
    assert sorted(summary.collect()) == [
        (count, count, count, 0, count - 1) for count in counts[1:]
    ]
    assert max_partition_rows(copies) < large_count / 3


def test_sharding_assigns_slots_to_duplicates_without_skew(spark):
    docs = make_corpus(spark)
    sharded = assign_shards(docs, 2)
    assert_contiguous_slots(sharded.collect())
    assert collect_row_counts(sharded, "doc_id", "shard", "slot") == collect_row_counts(
        build_shard_manifest(docs, 2), "doc_id", "shard", "slot"
    )
    assert max_partition_rows(sharded) < 2 * ROWS / TASKS


def test_mixing_distributes_duplicates_across_partitions(spark):
    mixed = mix(make_corpus(spark), {"web": 1})
    assert collect_row_counts(mixed, "doc_id") == Counter(
        [(None,)] * COPIES + [(doc_id,) for doc_id in range(COPIES, ROWS)]
    )
    assert max_partition_rows(mixed) < 2 * ROWS / TASKS


def test_mixing_samples_duplicates_to_target_size(spark):
    docs = make_corpus(spark).filter("doc_id IS NULL")
    assert collect_row_counts(plan_mix(docs, {"web": 1}, share=1.25), "copies") == {
        (1,): 3000,
        (2,): 1000,
    }
    assert mix(docs, {"web": 1}, share=0.25).count() == 1000


def test_near_dedup_drops_identical_rows_before_first_shuffle(spark):
    deduplicated = drop_near_duplicates(make_corpus(spark))
    assert collect_row_counts(deduplicated, "doc_id") == Counter(
        [(None,), *((doc_id,) for doc_id in range(COPIES, ROWS))]
    )
    plan_above_scan = (
        deduplicated._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Range (")[0]
    )
    assert "WindowGroupLimit" in plan_above_scan.rpartition("Exchange")[2]


def test_duplicates_do_not_skew_block_sizes(spark):
    docs = make_corpus(spark)
    empty_packets = docs.sparkSession.createDataFrame([], PACKET_SCHEMA)
    block_sizes = CorpusBlocks(docs, 30_000).conclude(
        empty_packets, lambda block, _: [[len(block)] * len(block)], "rows bigint"
    )
    row_count, max_block_size = block_sizes.agg(F.count("*"), F.max("rows")).first()
    assert row_count == ROWS and max_block_size < ROWS / TASKS


@pytest.mark.parametrize("block_bytes", [2000, 1 << 22])
def test_substring_dedup_returns_result_for_each_duplicate_row(spark, block_bytes):
    row_counts = {
        (5, "one two three four"): ROWS_PER_BATCH + 2,
        (6, "five six seven"): 2,
        (7, "tiny"): 3,
        (8, None): 400,
    }
    rows = [
        (1, "zero one two three"),
        *Counter(row_counts).elements(),
        (9, "five six seven eight"),
        (10, "all on its own"),
    ]
    docs = make_docs_df(spark, rows)
    window_dedup_counts = collect_row_counts(
        remove_repeated_windows(docs, 3, block_bytes), "doc_id", "kept_text"
    )
    assert window_dedup_counts == Counter(
        (doc_id, expected[-1]) for doc_id, expected in without_repeated_windows(rows, 3)
    )
    suffix_dedup_counts = collect_row_counts(
        remove_later_repeats(docs, 12, block_bytes).selectExpr("doc_id", "string(kept)")
    )
    assert suffix_dedup_counts == Counter(
        (doc_id, expected[-1].decode())
        for doc_id, expected in without_later_repeats(rows, 12)
    )
