"""Tests for quality metrics (checked against brute force) and adaptive per-group thresholds."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from ordermill.llm import quality
from ordermill.llm.quality import (
    drop_low_quality,
    fit_thresholds,
    evaluate_quality,
    measure,
)
from ordermill.llm.queries import quality_verdicts, read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_row_counts,
    make_docs_df,
    random_text,
    with_conflicting_columns,
    split_words,
)


def expected_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    window_counts = Counter(windows)
    n_repeat_words = len(
        {
            i + offset
            for i, window in enumerate(windows)
            if window_counts[window] > 1
            for offset in range(8)
        }
    )
    n_symbols, base_failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def random_markup(rng):
    return " ".join(f"<{word}>" for word in random_text(rng, 60).split())


def test_counts_match_brute_force(spark):
    rng = random.Random(4)
    passage = random_text(rng, 15)
    texts = [
        *EDGE_CASE_TEXTS,
        "a\na\r\na\n \n \na\n#*$%&|<>!",
        "w " * 8,
        "w " * 9,
        random_text(rng, 200_000, 9),
    ]
    texts += [
        f"{passage} {random_text(rng, n_filler)} {passage}" for n_filler in (69, 70, 71)
    ] + [passage, passage]
    texts += [
        "\n".join(random_text(rng, rng.randrange(4), 2) for _ in range(40))
        for _ in range(30)
    ]
    columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    actual = collect_row_counts(
        measure(make_docs_df(spark, enumerate(texts))), "doc_id", *columns
    )
    assert actual == Counter(
        (doc_id, *expected_quality_metrics(text)) for doc_id, text in enumerate(texts)
    )


@pytest.mark.parametrize("broadcast_groups", [1000, 0])
def test_thresholds_are_per_group_with_fallback_for_small_groups(
    spark, monkeypatch, broadcast_groups
):
    monkeypatch.setattr(quality, "MAX_BROADCAST_GROUPS", broadcast_groups)
    rng = random.Random(5)
    rows = [(None, random_text(rng, 60), "en", "web") for _ in range(300)]
    rows += [(None, random_markup(rng), "en", None) for _ in range(30)] + [
        (None, random_markup(rng), "xml", "a") for _ in range(30)
    ]
    rows += [
        (1, random_markup(rng), "en", "web"),
        (2, random_markup(rng), "en", "tiny"),
        (3, random_markup(rng), None, None),
    ]
    rows += [
        (4, random_markup(rng), "xml", "tiny"),
        (5, random_text(rng, 60), None, None),
        (6, None, "fr", "web"),
    ]
    evaluated_df = evaluate_quality(make_docs_df(spark, rows), min_docs=25)
    assert collect_row_counts(evaluated_df.filter("NOT kept"), "doc_id") == Counter(
        [(1,), (2,), (3,), (6,)]
    )


def test_each_quality_defect_fails_only_its_matching_rule(spark):
    rng = random.Random(8)
    bad_text_by_rule = {
        "word_length": " ".join(
            random_text(rng, 9).replace(" ", "") for _ in range(30)
        ),
        "punctuation": re.sub("[aei]", "!", random_text(rng, 40)),
        "capitals": random_text(rng, 40).upper(),
        "duplicate_lines": random_text(rng, 40) + "\nmore" * 7,
        "doubled_words": " ".join(
            word for word in random_text(rng, 9).split() for _ in range(6)
        ),
    }
    evaluated_df = evaluate_quality(
        make_docs_df(
            spark,
            enumerate(
                [
                    *bad_text_by_rule.values(),
                    *(random_text(rng, 50) for _ in range(100)),
                ]
            ),
        )
    )
    rejected = evaluated_df.filter("NOT kept").orderBy("doc_id").collect()
    assert [row.failed_rules for row in rejected] == [
        [rule] for rule in bad_text_by_rule
    ]


def make_text_with_duplicate_lines(rng, n_duplicates):
    """Return a synthetic 20-line text in which ``n_duplicates`` lines repeat an earlier short line."""
    return "\n".join(
        [
            *(random_text(rng, 12) for _ in range(19 - n_duplicates)),
            *["more"] * (n_duplicates + 1),
        ]
    )


def test_threshold_uses_distribution_tail_when_iqr_is_zero(spark):
    rng = random.Random(9)
    dup_counts = {
        "plain": [0] * 148 + [1] * 2,
        "lists": [0] * 125 + [4] * 25,
        "littered": [0] * 125 + [11] * 25,
    }
    rows = [
        (None, make_text_with_duplicate_lines(rng, n), "en", source)
        for source, counts in dup_counts.items()
        for n in counts
    ]
    rows += [
        (1, make_text_with_duplicate_lines(rng, 9), "en", source)
        for source in dup_counts
    ]
    failed_rules = {
        row.source: row.failed_rules
        for row in evaluate_quality(make_docs_df(spark, rows))
        .filter("doc_id = 1")
        .collect()
    }
    assert failed_rules == {
        "plain": ["duplicate_lines"],
        "lists": [],
        "littered": ["duplicate_lines"],
    }


def test_rejects_repeated_passage_but_not_sentence_below_base_threshold(spark):
    rng = random.Random(10)
    # Synthetic texts in which a quarter of the words are repeated.
    texts = [
        f"{part} {random_text(rng, 6 * len(part.split()))} {part}"
        for part in (random_text(rng, 50), random_text(rng, 10))
    ]
    evaluated_df = evaluate_quality(
        make_docs_df(
            spark, enumerate(texts + [random_text(rng, 80) for _ in range(100)])
        )
    )
    rejected = [
        (row.doc_id, row.base_failed, row.failed_rules)
        for row in evaluated_df.filter("NOT kept").collect()
    ]
    assert rejected == [(0, False, ["repeated_words"])]


def test_approximate_quartiles_are_within_one_percent(spark):
    rng = random.Random(6)
    texts = [
        " ".join(f"{i}{'x' * size}" for i in range(30))
        for size in (rng.randrange(50) for _ in range(201))
    ]
    limits = fit_thresholds(
        measure(make_docs_df(spark, enumerate(texts))), reach=0
    ).first()["limits"]["word_length"]
    mean_word_lengths = [len(text.replace(" ", "")) / 30 for text in texts]
    assert list(limits) == pytest.approx(
        np.quantile(mean_word_lengths, [0.25, 0.75]), rel=0.01
    )


def test_verdicts_agree_with_quality_labels(spark, data_dirs):
    verdicts_df = quality_verdicts(spark, data_dirs["medium"]).filter("NOT base_failed")
    confusion_matrix = collect_row_counts(
        verdicts_df.join(read_table(spark, data_dirs["medium"], "labels"), "doc_id"),
        "quality",
        "kept",
    )
    assert confusion_matrix[1, True] > 99 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > 19 * confusion_matrix[0, True]


def test_duplicate_rows_and_conflicting_columns(spark):
    text = random_text(random.Random(7), 50)
    docs = with_conflicting_columns(
        make_docs_df(spark, [(1, text), (1, text), (2, "")]),
        "kept",
        "n_words",
        "limits",
        "group",
    )
    assert collect_row_counts(drop_low_quality(docs)) == collect_row_counts(
        docs.filter("doc_id = 1")
    )
    assert collect_row_counts(evaluate_quality(docs), "kept", "group") == Counter(
        [(True, "mine"), (True, "mine"), (False, "mine")]
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_no_usable_rows_for_threshold_fitting(spark, rows):
    assert collect_row_counts(
        evaluate_quality(make_docs_df(spark, rows)), "kept"
    ) == Counter([(False,)] * len(rows))
