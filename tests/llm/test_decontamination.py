"""Tests for benchmark decontamination and its FM-index, checked against brute-force implementations."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from ordermill.llm.decontamination import drop_contaminated, find_contamination
from ordermill.llm.fm_index import FmIndex
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_row_counts,
    make_docs_df,
    span_positions,
    random_text,
    with_conflicting_columns,
)


def make_items_df(spark, rows):
    return make_docs_df(spark, rows).selectExpr("doc_id AS item_id", "text")


def tokenize(text):
    return tuple(
        re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
    )


def brute_force_hits(text, items, window):
    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item, size = tokenize(item), min(window, len(tokenize(item)))
        ngrams = {item[pos : pos + size] for pos in range(len(item) - size + 1)} - {()}
        for start in (
            pos for pos in range(len(words)) if words[pos : pos + size] in ngrams
        ):
            hit_positions.update(range(start, start + size))
            matched_ids.add(item_id)
    return (
        len(words),
        hit_positions,
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )


@pytest.mark.parametrize("shard_bytes, part_bytes", [(1 << 21, 1 << 20), (2000, 400)])
def test_hits_match_brute_force(spark, shard_bytes, part_bytes):
    rng = random.Random(3)
    question = random_text(rng, 30)
    null_id_text = random_text(rng, 12)
    items = [
        (2, question),
        (2, question),
        (10, question[:90]),
        (3, "Àé, ONE 42"),
        (4, "one"),
        (5, None),
        (6, "?!"),
    ]
    items += [
        (None, null_id_text),
        (7, random_text(rng, 40, 2)),
        (8, "never seen anywhere"),
        (9, "end end"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "end",
        question.upper(),
        question.replace(" ", ",\n"),
        "Àé one-42",
        "àé one 42",
        null_id_text,
    ]
    texts += [
        f"{random_text(rng, 5)} {' '.join(question.split()[3 : 3 + size])}. x"
        for size in range(8, 14)
    ]
    texts += [random_text(rng, rng.randrange(120), 2) for _ in range(20)] + [
        f"{random_text(rng, 30_000)} {question}"
    ]
    result = find_contamination(
        make_docs_df(spark, enumerate(texts)),
        make_items_df(spark, items),
        10,
        shard_bytes,
        part_bytes,
    )
    actual = {
        row.doc_id: (row.n_words, span_positions(row.hit), row.item_ids)
        for row in result.collect()
    }
    assert actual == {
        doc_id: brute_force_hits(text, items, 10) for doc_id, text in enumerate(texts)
    }


def test_removes_matched_spans_from_original_text(spark):
    docs = make_docs_df(
        spark, [(1, "Keep THIS: Red, green; BLUE! And é that."), (2, None)]
    )
    result = find_contamination(
        docs, make_items_df(spark, [(1, "red green"), (2, "green blue")])
    )
    assert collect_row_counts(result, "clean_text") == Counter(
        [("Keep THIS: ! And é that.",), ("",)]
    )


def test_drop_contaminated_preserves_duplicates_nulls_and_conflicting_columns(spark):
    docs = make_docs_df(
        spark,
        [
            (1, "a b"),
            (1, "a b"),
            (None, None),
            (None, "red green"),
            (2, "so red green"),
        ],
    )
    docs = with_conflicting_columns(
        docs, "hit", "N_WORDS", "item_ids", "found_ids", "a.b"
    )
    clean_docs = drop_contaminated(docs, make_items_df(spark, [(1, "red green")]))
    assert clean_docs.columns == docs.columns
    assert collect_row_counts(clean_docs, "doc_id", "text", "hit") == Counter(
        [(1, "a b", "mine"), (1, "a b", "mine"), (None, None, "mine")]
    )


def test_empty_tables(spark):
    assert (
        drop_contaminated(
            make_docs_df(spark, [(1, "a"), (2, None)]), make_items_df(spark, [])
        ).count()
        == 2
    )
    assert (
        find_contamination(
            make_docs_df(spark, []), make_items_df(spark, [(1, "a")])
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    "size, alphabet", [(0, 2), (63, 2), (127, 3), (500, 4), (500, 700)]
)
def test_fm_index_locates_all_occurrences(size, alphabet):
    rng = np.random.default_rng(size)
    text = rng.integers(1, alphabet, size)
    symbols = np.concatenate([text[:40], rng.integers(1, alphabet, 60)])
    starts = np.arange(50)
    lengths = rng.integers(1, 8, 50)
    index = FmIndex(text, alphabet)
    for start, length, first_row, count in zip(
        starts, lengths, *index.search(symbols, starts, lengths)
    ):
        pattern = symbols[start : start + length].tolist()
        expected = [
            pos for pos in range(size) if text[pos : pos + length].tolist() == pattern
        ]
        assert sorted(index.locate(np.arange(first_row, first_row + count))) == expected
