"""Compare shard assignment with a greedy reference scheduler that assigns one group at a time."""

import heapq
import random
import zlib
from collections import Counter, defaultdict

import pytest

from ordermill.llm.sharding import (
    assign_shards,
    schedule_groups,
    build_shard_manifest,
    write_shards,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_row_counts,
    make_docs_df,
    random_text,
    with_conflicting_columns,
)


def expected_shard_loads(sizes, n_shards):
    loads = [0] * n_shards
    for size in sorted(sizes, reverse=True):
        heapq.heapreplace(loads, loads[0] + size)
    return sorted(loads)


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize("seed", range(20))
def test_batched_scheduling_matches_greedy_loads(seed):
    rng = random.Random(seed)
    n_shards = rng.randint(1, 9)
    size_counts = [(rng.randint(1, 3000), 1)] + [
        (rng.randint(1, 30), rng.randint(1, 200)) for _ in range(8)
    ]
    size_counts.sort(reverse=True)
    loads = [0] * n_shards
    for (size, _), allocation in zip(
        size_counts, schedule_groups(size_counts, n_shards)
    ):
        for shard, n_groups in allocation.items():
            loads[shard] += size * n_groups
    assert sorted(loads) == expected_shard_loads(
        [size for size, n_groups in size_counts for _ in range(n_groups)], n_shards
    )


def test_scheduler_does_not_iterate_over_every_group():
    _, allocation = schedule_groups([(10**12, 1), (7, 10**13)], 16)
    assert sum(allocation.values()) == 10**13 and allocation[0] < allocation[1]


def test_manifest_matches_greedy_schedule(spark):
    rng = random.Random(8)
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        *(random_text(rng, rng.randint(1, 30), 3) for _ in range(1500)),
        "y" * 20_000,
    ]
    texts += ["hot"] * 4000 + [f"{i:05}" for i in range(3000)]
    docs = make_docs_df(spark, enumerate(texts))
    manifest = build_shard_manifest(docs, 5).collect()

    encoded_texts = [(text or "").encode() for text in texts]
    expected = {
        doc_id: (len(data) + 1, zlib.crc32(data))
        for doc_id, data in enumerate(encoded_texts)
    }
    assert {row.doc_id: (row.size, row.text_crc32) for row in manifest} == expected
    assert len({(encoded_texts[row.doc_id], row.shard) for row in manifest}) == len(
        set(encoded_texts)
    )
    loads = [
        sum(row.size for row in manifest if row.shard == shard) for shard in range(5)
    ]
    assert sorted(loads) == expected_shard_loads(
        [(len(data) + 1) * n_rows for data, n_rows in Counter(encoded_texts).items()], 5
    )
    assert_contiguous_slots(manifest)
    assert Counter(manifest) == Counter(
        build_shard_manifest(docs.repartition(7), 5).collect()
    )


def test_duplicate_rows_are_written_with_distinct_slots(spark, tmp_path):
    rows = [
        (1, "a"),
        (1, "a"),
        (1, "a", "en"),
        (1, "b"),
        (None, None),
        (None, ""),
        (2, "a"),
    ]
    docs = with_conflicting_columns(
        make_docs_df(spark, rows), "identity", "size", "first_slot", "Shard"
    )
    write_shards(assign_shards(docs, 2), str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_row_counts(written_df.drop("shard", "slot")) == collect_row_counts(
        docs.drop("shard")
    )
    assert_contiguous_slots(written_df.collect())


def test_empty_table(spark):
    assert build_shard_manifest(make_docs_df(spark, [])).collect() == []
