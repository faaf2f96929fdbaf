"""Compact per-document reports that run the operators with production parameters on a folder of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.decontamination import find_contamination
from ordermill.llm.frames import total_span_length
from ordermill.llm.language import fit_language_model, identify_language
from ordermill.llm.mixing import assign_cyclic_weights, plan_mix
from ordermill.llm.pii import ENTITY_KINDS, sanitise
from ordermill.llm.quality import evaluate_quality
from ordermill.llm.recompression import remove_repeated_windows
from ordermill.llm.sharding import build_shard_manifest
from ordermill.llm.simhash import group_near_duplicates
from ordermill.llm.suffix_dedup import remove_later_repeats


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """Read the table at ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def repeated_word_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words in duplicated 35-word windows, and hash the remaining text."""
    deduped_df = remove_repeated_windows(read_table(spark, folder), window=35)
    return deduped_df.select(
        "doc_id",
        "n_words",
        total_span_length("removed").alias("n_removed"),
        F.sha2("kept_text", 256).alias("kept_sha256"),
    )


def repeated_byte_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes in previously seen 100-byte substrings, and hash the remaining bytes."""
    deduped_df = remove_later_repeats(read_table(spark, folder), length=100)
    return deduped_df.select(
        "doc_id",
        "n_bytes",
        total_span_length("removed").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words in 10-word windows shared with the benchmark, and summarise the matched items."""
    docs = read_table(spark, folder).select("doc_id", "text")
    benchmark_df = read_table(spark, folder, "benchmark")
    return find_contamination(docs, benchmark_df, window=10).select(
        "doc_id",
        "n_words",
        total_span_length("hit").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hit") > 0).alias("contaminated"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's counts and whether it passes the quality thresholds for its language and source."""
    evaluated_df = evaluate_quality(
        read_table(spark, folder).select("doc_id", "text", "lang", "source")
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    failed_rules = F.array_join("failed_rules", ",").alias("failed_rules")
    return evaluated_df.select(
        "doc_id", *count_cols, "base_failed", "kept", failed_rules
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words sampled from each document for a corpus-sized mix, cycling source weights through 1, 2, 3."""
    docs = read_table(spark, folder)
    plan_df = plan_mix(docs, assign_cyclic_weights(docs), share=1.0, max_repeats=3)
    sampled_words = F.col("size") * F.col("copies")
    return plan_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
        "copies",
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Report the PII in each document, and the terms that could leak it, as kind:start:end spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return sanitise(read_table(spark, folder).select("doc_id", "text")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in ENTITY_KINDS
        ),
        F.sha2(format_spans(filter_spans(*ENTITY_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Train on 80% of the corpus, then report each document's nearest language and whether the match is reliable."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read_table(spark, folder).select(
        "doc_id", "text", "lang", is_held_out.alias("held_out")
    )
    predictions_df = identify_language(
        docs.drop("lang"), fit_language_model(docs.filter(~F.col("held_out")))
    )
    return predictions_df.select(
        "doc_id",
        "held_out",
        F.col("nearest_lang").alias("lang_pred"),
        "score",
        "language",
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a slot in one of 16 shards balanced by bytes. Adding a shard requires a new schedule."""
    manifest_df = build_shard_manifest(read_table(spark, folder), shards=16)
    balance_metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return manifest_df.select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's SimHash (3-word shingles) and its component's smallest id (Hamming distance <= 3)."""
    groups_df = group_near_duplicates(
        read_table(spark, folder), shingle=3, max_distance=3
    )
    return groups_df.select(
        "doc_id",
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )
