"""Compare reports with brute-force and SQL references on a generated corpus split into many slices and blocks."""

from collections import Counter, defaultdict
from hashlib import sha256

import pyarrow.parquet as pq
import pytest

from ordermill.definitions import SqlDefinitions
from ordermill.llm import queries
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_row_counts, make_docs_df
from tests.llm.test_decontamination import tokenize
from tests.llm.test_pii import brute_force_pii_spans
from tests.llm.test_quality import expected_quality_metrics
from tests.llm.test_repeats import without_later_repeats, without_repeated_windows
from tests.llm.test_simhash import fingerprint, connected_component_labels
from tests.sql_comparison import assert_same_rows, run_sql


def read_texts(data_dir, table="documents", id_col="doc_id"):
    return [
        (row[id_col], row["text"])
        for row in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    ]


def digest(content):
    return sha256(
        content if isinstance(content, bytes) else content.encode()
    ).hexdigest()


@pytest.mark.parametrize(
    "report", [queries.repeated_word_windows, queries.benchmark_overlap]
)
def test_report_matches_sql_definition(spark, data_dirs, tmp_path, report):
    passage = " ".join(f"Word{i}" for i in range(40))
    edge_case_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, passage),
        (None, passage),
        (20, f"{passage}, é"),
        (20, "ha " * 50),
    ]
    make_docs_df(spark, edge_case_rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    make_docs_df(spark, edge_case_rows[::2]).withColumnRenamed(
        "doc_id", "item_id"
    ).write.parquet(str(tmp_path / "benchmark.parquet"))
    for data_dir in (data_dirs["medium"], str(tmp_path)):
        expected = run_sql(
            SqlDefinitions()[report.__name__], data_dir, ["documents", "benchmark"]
        )
        assert_same_rows(report(spark, data_dir), expected)


def test_repeated_word_windows(spark, data_dirs):
    deduplicated = without_repeated_windows(read_texts(data_dirs["medium"]), 35)
    expected = Counter(
        (doc_id, n_words, len(removed), digest(kept_text))
        for doc_id, (n_words, removed, kept_text) in deduplicated
    )
    assert (
        collect_row_counts(queries.repeated_word_windows(spark, data_dirs["medium"]))
        == expected
    )


def test_repeated_byte_strings(spark, data_dirs):
    deduplicated = without_later_repeats(read_texts(data_dirs["medium"]), 100)
    expected = Counter(
        (doc_id, n_bytes, len(removed), n_spans, digest(kept_bytes))
        for doc_id, (n_bytes, removed, n_spans, kept_bytes) in deduplicated
    )
    assert (
        collect_row_counts(queries.repeated_byte_strings(spark, data_dirs["medium"]))
        == expected
    )


def test_benchmark_overlap(spark, data_dirs):
    items_by_ngram = defaultdict(set)
    expected = Counter()
    for item_id, text in read_texts(data_dirs["medium"], "benchmark", "item_id"):
        words = tokenize(text)
        for i in range(max(len(words) - 9, 1)):
            items_by_ngram[words[i : i + 10]].add(str(item_id))
    ngram_sizes = set(map(len, items_by_ngram)) - {0}
    for doc_id, text in read_texts(data_dirs["medium"]):
        words = tokenize(text)
        windows = (
            range(i, i + size)
            for size in ngram_sizes
            for i in range(len(words) - size + 1)
        )
        matches = [
            window
            for window in windows
            if words[window.start : window.stop] in items_by_ngram
        ]
        item_ids = sorted(
            set().union(
                *(
                    items_by_ngram[words[window.start : window.stop]]
                    for window in matches
                )
            )
        )
        expected[
            doc_id,
            len(words),
            len(set().union(*matches)),
            len(item_ids),
            digest(",".join(item_ids)),
            bool(matches),
        ] += 1
    assert (
        collect_row_counts(queries.benchmark_overlap(spark, data_dirs["medium"]))
        == expected
    )


def test_quality_counts(spark, data_dirs):
    expected = Counter(
        (doc_id, *expected_quality_metrics(text))
        for doc_id, text in read_texts(data_dirs["medium"])
    )
    assert (
        collect_row_counts(
            queries.quality_verdicts(spark, data_dirs["medium"]).drop(
                "kept", "failed_rules"
            )
        )
        == expected
    )


def test_personal_data(spark, data_dirs):
    expected = Counter()
    for doc_id, text in read_texts(data_dirs["medium"]):
        spans = brute_force_pii_spans(text or "")
        counts = (
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        )
        expected[
            (
                doc_id,
                *counts,
                digest(",".join(":".join(map(str, span)) for span in spans)),
            )
        ] += 1
    assert (
        collect_row_counts(
            queries.personal_data(spark, data_dirs["medium"]).drop("spans")
        )
        == expected
    )


def test_near_duplicates(spark, data_dirs):
    fingerprints = {
        doc_id: fingerprint(text) for doc_id, text in read_texts(data_dirs["medium"])
    }
    edges = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    labels = connected_component_labels(fingerprints, edges)
    expected = Counter(
        (doc_id, f"{fingerprints[doc_id]:016x}", label)
        for doc_id, label in labels.items()
    )
    assert (
        collect_row_counts(queries.near_duplicates(spark, data_dirs["medium"]))
        == expected
    )
