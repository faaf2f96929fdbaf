"""Per-stage and end-to-end tests for the corpus pipeline."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from ordermill.llm import queries
from ordermill.storage import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_row_counts,
    make_docs_df,
    random_text,
    with_conflicting_columns,
)


def make_benchmark_dir(spark, tmp_path, question):
    benchmark_df = make_docs_df(spark, [(1, question)]).selectExpr(
        "doc_id AS item_id", "text"
    )
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_produces_expected_output(spark, tmp_path):
    rng = random.Random(11)
    question = random_text(rng, 15)
    data_dir = make_benchmark_dir(spark, tmp_path, question)
    clean = [
        (doc_id, random_text(rng, 50), "en", "a" if doc_id < 60 else None)
        for doc_id in range(90)
    ]
    duplicates = [
        clean[0],
        (100, clean[1][1].replace(" ", "\n"), None, "a"),
        (None, clean[2][1], "en", "a"),
    ]
    contaminated = [(101, f"{random_text(rng, 40)} {question}", "en", "a")]
    low_quality = [
        (102, text, None, None)
        for text in [*EDGE_CASE_TEXTS, random_text(rng, 50).replace(" ", " ### ")]
    ]
    docs = with_conflicting_columns(
        make_docs_df(spark, clean + duplicates + contaminated + low_quality),
        "kept",
        "identity",
        "hit",
        "copies",
        "size",
    )

    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(
            materialize(stage(spark, results[-1] if results else docs, data_dir))
        )
    assert [result.columns for result in results] == [docs.columns] * 4 + [
        [*docs.columns, "shard", "slot"]
    ]
    filtered, deduplicated, decontaminated, mixed, sharded = (
        collect_row_counts(result, *docs.columns[:4]) for result in results
    )
    assert (filtered, deduplicated, decontaminated) == (
        Counter(clean + duplicates + contaminated),
        Counter(clean + contaminated),
        Counter(clean),
    )
    assert Counter(row[3] for row in mixed.elements()) == {"a": 30, None: 60}
    assert (
        sharded == mixed and len(collect_row_counts(results[-1], "shard", "slot")) == 90
    )


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stage_handles_empty_input_and_null_rows(spark, tmp_path, stage):
    data_dir = make_benchmark_dir(spark, tmp_path, "a question")
    assert stage(spark, make_docs_df(spark, []), data_dir).collect() == []
    expected_counts = {
        "filter_quality": 0,
        "remove_near_duplicates": 1,
        "decontaminate": 2,
        "mix_sources": 0,
        "shard": 2,
    }
    assert (
        len(stage(spark, make_docs_df(spark, [(None,), (None,)]), data_dir).collect())
        == expected_counts[stage.__name__]
    )


def test_corpus_is_filtered_deduplicated_and_decontaminated(spark, data_dirs):
    data_dir = data_dirs["medium"]
    corpus_df = corpus_pipeline.run(spark, data_dir)
    ids_df = corpus_df.select("doc_id").distinct()
    assert (
        400 < ids_df.count() < corpus_df.count()
        and corpus_df.select("shard").distinct().count() == 16
    )
    assert (
        ids_df.join(queries.quality_verdicts(spark, data_dir), "doc_id")
        .filter("NOT kept")
        .isEmpty()
    )
    assert (
        ids_df.join(queries.benchmark_overlap(spark, data_dir), "doc_id")
        .filter("contaminated")
        .isEmpty()
    )
    assert corpus_df.select("text").distinct().count() == ids_df.count()
