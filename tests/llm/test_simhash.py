"""Compare SimHash grouping and the anchor-point join with a brute-force all-pairs reference."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from ordermill.llm.covering import GolayCover, find_spanning_edges
from ordermill.llm.simhash import drop_near_duplicates, group_near_duplicates
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_row_counts,
    make_docs_df,
    random_text,
    with_conflicting_columns,
    split_words,
)


def fingerprint(text):
    words = split_words((text or "").encode().lower().decode())
    starts = range(max(len(words) - 2, 1 if words else 0))
    hashes = [
        xxh64_intdigest(" ".join(words[start : start + 3]).encode(), 42)
        for start in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def connected_component_labels(nodes, edges):
    labels = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for src, dst in edges:
            changed |= labels[src] != labels[dst]
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels


def flip_random_bits(rng, value, n_bits):
    return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))


def test_groups_match_all_pairs(spark):
    rng = random.Random(9)
    texts = [
        *EDGE_CASE_TEXTS,
        "A b",
        "a\tB",
        "a b c",
        random_text(rng, 40_000),
        "same words again " * 30_000,
    ]
    for _ in range(12):
        words = random_text(rng, 300).split()
        for _ in range(12):
            words[rng.randrange(300)] = random_text(rng, 1)
            texts += [" ".join(words)] * rng.randint(1, 2)
    rng.shuffle(texts)
    fingerprints = [fingerprint(text) for text in texts]
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    labels = connected_component_labels(range(len(texts)), edges)
    result = group_near_duplicates(make_docs_df(spark, enumerate(texts))).collect()
    assert {
        row.doc_id: (row.fingerprint % 2**64, row.component_id) for row in result
    } == {doc_id: (fingerprints[doc_id], label) for doc_id, label in labels.items()}


@pytest.mark.parametrize(
    "threshold, anchor_load", [(3, 500_000), (3, 150), (1, 40), (0, 1000)]
)
def test_spanning_edges_preserve_connected_components(spark, threshold, anchor_load):
    rng = random.Random(anchor_load)
    values = [0, 2**64 - 1] + [rng.getrandbits(64) for _ in range(40)]
    values += [flip_random_bits(rng, values[2], rng.randint(1, 3)) for _ in range(300)]
    for _ in range(300):
        values.append(flip_random_bits(rng, rng.choice(values), rng.randint(1, 4)))
    nodes = sorted({value - 2**64 * (value >> 63) for value in values})
    fingerprints_df = make_docs_df(spark, [(node,) for node in nodes]).selectExpr(
        "doc_id AS fingerprint"
    )
    edges = (
        find_spanning_edges(fingerprints_df, threshold, anchor_load)
        .distinct()
        .collect()
    )
    pairs = [
        (a, b)
        for a, b in combinations(nodes, 2)
        if ((a ^ b) % 2**64).bit_count() <= threshold
    ]
    assert connected_component_labels(nodes, edges) == connected_component_labels(
        nodes, pairs
    )


@pytest.mark.parametrize("codes", [1, 2])
def test_fingerprint_has_one_primary_anchor_and_probes_neighbour_anchors(codes):
    rng = random.Random(codes)
    values = [rng.getrandbits(64) for _ in range(2000)]
    neighbours = [
        value ^ sum(1 << bit for bit in rng.sample(range(23 * codes), 3))
        for value in values
    ]
    cover = GolayCover(codes, 3)
    indices, anchors, is_primary = cover.anchors(np.array(neighbours, np.uint64))
    assert indices[is_primary].tolist() == list(range(2000))
    assert set(zip(indices[is_primary], anchors[is_primary])) <= set(
        zip(*cover.anchors(np.array(values, np.uint64))[:2])
    )


def test_keeps_one_row_per_near_duplicate_group(spark):
    rows = [
        (5, "a b c d"),
        (3, "A b c d"),
        (3, "A b c d"),
        (None, "a b c d"),
        (None, "other"),
        (None, "other"),
    ]
    rows += [(8, None), (9, " "), (3, "unrelated words")]
    docs = with_conflicting_columns(
        make_docs_df(spark, rows), "identity", "copy", "member", "fingerprint"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_row_counts(deduplicated_df, "doc_id", "text") == Counter(
        [(3, "A b c d"), (None, "other"), (8, None), (3, "unrelated words")]
    )
    groups = collect_row_counts(group_near_duplicates(docs), "doc_id", "component_id")
    assert groups == Counter(
        [
            (5, 3),
            (3, 3),
            (3, 3),
            (None, 3),
            (None, None),
            (None, None),
            (8, 8),
            (9, 8),
            (3, 3),
        ]
    )


def test_empty_table(spark):
    assert group_near_duplicates(make_docs_df(spark, [])).collect() == []
