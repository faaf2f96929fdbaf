"""Tests for language identification on held-out documents and synthetic languages."""

import random
from collections import Counter

import numpy as np

from ordermill.llm.language import fit_language_model, identify_language
from ordermill.llm.queries import document_languages, read_table
from tests.llm.corpora import collect_row_counts, make_docs_df, with_conflicting_columns


def random_words(rng, alphabet, num_words=40):
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 6))) for _ in range(num_words)
    )


def make_labelled_docs(spark):
    """Create training data with a two-script language, a single-script language and uninformative rows."""
    rng = random.Random(7)
    scripts = [("aeiou", "two"), ("абвгд", "two"), ("aekst", "one")]
    rows = [
        (None, random_words(rng, alphabet), lang)
        for alphabet, lang in scripts
        for _ in range(60)
    ]
    return make_docs_df(
        spark,
        rows
        + rows[:1] * 50
        + [(1, None, "none"), (2, "123", "none"), (3, "αβγ", None)],
    )


def test_held_out_accuracy(spark, data_dirs):
    predictions = document_languages(spark, data_dirs["medium"]).join(
        read_table(spark, data_dirs["medium"]), "doc_id"
    )
    rows = predictions.filter("held_out").collect()
    assert sum(row.lang_pred == row.lang for row in rows) >= 0.97 * len(rows) > 150
    assert sum(row.language == "und" for row in rows) <= 0.03 * len(rows)
    assert all(0 <= row.score <= 1 for row in rows)


def test_fits_centroid_per_script_and_rejects_unknown_languages(spark):
    rng = random.Random(8)
    model = fit_language_model(make_labelled_docs(spark), sample_texts=80)
    texts = [
        random_words(rng, "AEIOU"),
        random_words(rng, "абвгд"),
        random_words(rng, "aekst", 200_000),
        random_words(rng, "αβγδ"),
    ]
    texts += [None, "", "12 😀 ́"]
    docs = with_conflicting_columns(
        make_docs_df(spark, [(None, text) for text in texts * 2]), "score", "rejected"
    )
    rows = identify_language(docs, model).collect()
    assert [row.language for row in rows] == [
        "two",
        "two",
        "one",
        "und",
        "und",
        "und",
        "und",
    ] * 2
    assert min(row.score for row in rows[:3]) > 0.8
    assert rows[3].rejected and rows[3].nearest_lang in ("one", "two")
    assert [(row.nearest_lang, row.score) for row in rows[4:7]] == [("und", 0.0)] * 3


def test_model_is_independent_of_partitioning(spark):
    model_a, model_b = (
        fit_language_model(
            make_labelled_docs(spark).repartition(num_partitions), sample_texts=30
        )
        for num_partitions in (1, 5)
    )
    assert model_a.languages == model_b.languages and np.array_equal(
        model_a.centroids, model_b.centroids
    )


def test_empty_training_set(spark):
    model = fit_language_model(make_docs_df(spark, []))
    predictions = identify_language(make_docs_df(spark, [(1, "word")]), model)
    assert collect_row_counts(
        predictions, "nearest_lang", "score", "rejected"
    ) == Counter([("und", 0.0, True)])
    assert identify_language(make_docs_df(spark, []), model).collect() == []
