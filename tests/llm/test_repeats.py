"""Compare word-window and byte-substring deduplication, and their kernels, with brute-force references."""

import random
from collections import Counter

import numpy as np
import pytest

from ordermill.llm.arrays import hash_pair
from ordermill.llm.deep_shallow import suffix_ranks
from ordermill.llm.recompression import parse_windows, remove_repeated_windows
from ordermill.llm.suffix_dedup import remove_later_repeats
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_row_counts,
    make_docs_df,
    span_positions,
    random_text,
    with_conflicting_columns,
    split_words,
)


def repetitive_corpus() -> list[tuple[int, str | None]]:
    rng = random.Random(1)
    passage = random_text(rng, 60)
    line = random_text(rng, 14)
    long_text = random_text(rng, 40_000)
    texts = [
        *EDGE_CASE_TEXTS,
        passage,
        passage,
        passage.replace(" ", "\n\t"),
        long_text,
        long_text[150_000:170_000],
    ]
    texts += [
        f"{random_text(rng, 9)} {' '.join(passage.split()[:size])} {random_text(rng, 9)}"
        for size in range(15, 45)
    ]
    texts += [
        f"{random_text(rng, 12, 2)}\n{line}\n{random_text(rng, 12, 2)}"
        for _ in range(150)
    ]
    texts += [random_text(rng, rng.randrange(200), 2) for _ in range(30)]
    for period in (1, 2, 3, 7, 20):
        texts += [
            " ".join((random_text(rng, period).split() * 99)[:size])
            for size in (34, 35, 36, 35 + period, 99)
        ]
        texts += [
            (random_text(rng, 9)[:period] * 300)[:size]
            for size in (99, 100, 101, 100 + period, 300)
        ]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


def without_repeated_windows(rows, window):
    tokenized_texts = [tuple(split_words(text)) for _, text in rows]
    window_counts = Counter(
        words[i : i + window]
        for words in tokenized_texts
        for i in range(len(words) - window + 1)
    )
    for (doc_id, _), words in zip(rows, tokenized_texts):
        starts = [
            i
            for i in range(len(words) - window + 1)
            if window_counts[words[i : i + window]] > 1
        ]
        removed = {i for start in starts for i in range(start, start + window)}
        yield doc_id, (
            len(words),
            removed,
            " ".join(word for i, word in enumerate(words) if i not in removed),
        )


def without_later_repeats(rows, length):
    seen = set()
    for doc_id, text in sorted(rows):
        data, removed = (text or "").encode(), set()
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removed.update(range(start, start + length))
            seen.add(data[start : start + length])
        kept_bytes = bytes(byte for i, byte in enumerate(data) if i not in removed)
        yield doc_id, (
            len(data),
            removed,
            sum(i - 1 not in removed for i in removed),
            kept_bytes,
        )


@pytest.mark.parametrize(
    "window, block_bytes", [(35, 1 << 22), (35, 9000), (8, 9000), (1, 50_000)]
)
def test_repeated_windows_match_brute_force(spark, window, block_bytes):
    rows = repetitive_corpus()
    result = remove_repeated_windows(
        make_docs_df(spark, rows), window, block_bytes
    ).collect()
    actual = {
        row.doc_id: (row.n_words, span_positions(row.removed), row.kept_text)
        for row in result
    }
    assert actual == dict(without_repeated_windows(rows, window))


@pytest.mark.parametrize(
    "length, block_bytes, pieces",
    [(100, 1 << 22, 4096), (100, 9000, 3), (41, 20_000, 8), (5, 50_000, 50)],
)
def test_later_repeats_match_brute_force(spark, length, block_bytes, pieces):
    rows = repetitive_corpus()
    result = remove_later_repeats(
        make_docs_df(spark, rows), length, block_bytes, pieces
    ).collect()
    actual = {
        row.doc_id: (
            row.n_bytes,
            span_positions(row.removed),
            len(row.removed),
            bytes(row.kept),
        )
        for row in result
    }
    assert actual == dict(without_later_repeats(rows, length))


def test_null_ids_duplicate_rows_and_conflicting_columns(spark):
    first_text = random_text(random.Random(1), 50)
    second_text = random_text(random.Random(2), 50)
    docs = make_docs_df(
        spark,
        [
            (1, first_text),
            (1, first_text),
            (None, second_text),
            (7, second_text),
            (None, None),
        ],
    )
    docs = with_conflicting_columns(docs, "block", "address", "removed", "kept")
    word_result = collect_row_counts(
        remove_repeated_windows(docs), "doc_id", "n_words", "kept_text"
    )
    assert word_result == Counter(
        [(1, 50, ""), (1, 50, ""), (None, 50, ""), (7, 50, ""), (None, 0, "")]
    )
    byte_result = collect_row_counts(
        remove_later_repeats(docs).selectExpr("doc_id", "string(kept)")
    )
    assert byte_result == Counter(
        [(1, first_text), (1, ""), (None, ""), (7, second_text), (None, "")]
    )


@pytest.mark.parametrize("remove", [remove_repeated_windows, remove_later_repeats])
def test_empty_table(spark, remove):
    assert remove(make_docs_df(spark, [])).collect() == []


@pytest.mark.parametrize("alphabet", [1, 2, 3, 50])
def test_window_parsing_is_context_independent(alphabet):
    rng = np.random.default_rng(alphabet)
    phrases = [rng.integers(alphabet, size=rng.integers(1, 30)) for _ in range(8)]
    words = np.concatenate([phrases[i] for i in rng.integers(8, size=300)]).astype(
        np.uint64
    )
    starts = np.arange(len(words) - 19)
    anchors, signatures = parse_windows(hash_pair(words, 1), starts, 20)
    windows = [words[start : start + 20].tobytes() for start in starts]
    assert (
        len(set(windows))
        == len(set(signatures))
        == len(set(zip(windows, anchors, signatures)))
    )


@pytest.mark.parametrize("length", [3, 24, 25, 61, 100])
def test_deep_shallow_order_is_lexicographic(length):
    rng = np.random.default_rng(length)
    data = np.tile(rng.integers(256, size=40, dtype=np.uint8), 60)
    data[rng.integers(len(data), size=40)] = rng.integers(256, size=40)
    starts = np.arange(len(data) - length + 1)
    buckets = starts // 1000
    keys = [
        (bucket, data[start : start + length].tobytes())
        for bucket, start in zip(buckets, starts)
    ]
    expected_ranks = {
        key: rank for rank, key in reversed(list(enumerate(sorted(keys))))
    }
    ranks = suffix_ranks(data, starts, np.full(len(starts), length), buckets)
    assert ranks.tolist() == [expected_ranks[key] for key in keys]
