"""Document quality filters with adaptive thresholds per language and source.

Each signal is summarised per language and source in a quantile sketch with logarithmic buckets (DDSketch; Masson
et al., 2019). Sketches merge by summing counts, so Spark builds them with a partially aggregated count, the result
is independent of row order, and small groups can fall back to the merged language-level or corpus-level sketch.

A document is rejected if any signal is an outlier relative to its group's interquartile range (IQR). Unlike a fixed
percentile cutoff, this drops nothing from an entirely clean group. When the IQR is near zero, as for a signal that
is 0 in most documents, the spread is estimated from the group's upper tail. Ratios are noisy for short texts, so
they get wider limits, which converge to the group's limits with the square root of the text length.
"""

import math
import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.llm.arrays import (
    Spans,
    hash_pair,
    hash_windows,
    mark_run_starts,
    find_runs,
)
from ordermill.llm.frames import (
    PassthroughColumns,
    Columns,
    digest,
    add_computed_columns,
)
from ordermill.llm.texts import (
    CHARACTER_START,
    NON_SPACE,
    Texts,
    Words,
    mark_window_starts,
)
from ordermill.operators.joins import lookup
from ordermill.operators.skew import salted_lookup
from ordermill.storage import Scratch, materialize


class QualitySignal(NamedTuple):
    """A ratio of two counts. ``chance_spread`` is its sampling noise in short texts, even in a homogeneous group."""

    name: str
    part: str
    whole: str
    chance_spread: float
    two_sided: bool = False

    def value(self) -> Column:
        """Return the ratio, or null for a document with no words."""
        return F.try_divide(self.part, self.whole)


SIGNALS = (
    QualitySignal("word_length", "word_chars", "n_words", 0.6, two_sided=True),
    QualitySignal("symbols", "n_symbols", "word_chars", 0.015),
    QualitySignal("punctuation", "n_punctuation", "word_chars", 0.025),
    QualitySignal("capitals", "n_capitals", "word_chars", 0.06),
    QualitySignal("duplicate_lines", "n_dup_lines", "n_lines", 0.125),
    QualitySignal("repeated_words", "n_repeat_words", "n_words", 0.075),
    QualitySignal("doubled_words", "n_doubled_words", "n_words", 0.075),
)
# Byte lookup table for each character count.
COUNTED_BYTES = {
    "word_chars": bytes(
        in_word & is_start for in_word, is_start in zip(NON_SPACE, CHARACTER_START)
    ),
    "n_symbols": bytes(chr(value) in "#*$%&|<>" for value in range(256)),
    "n_punctuation": bytes(chr(value) in string.punctuation for value in range(256)),
    "n_capitals": bytes(chr(value) in string.ascii_uppercase for value in range(256)),
}
NON_NEWLINE = bytes(chr(value) != "\n" for value in range(256))
COUNT_COLUMNS = (
    "n_words",
    *COUNTED_BYTES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_doubled_words",
)

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30
BUCKET_GROWTH = 1.02
MIN_SIGNAL_VALUE = 1e-4
TAIL_QUANTILE = 0.95
# Distance from the third quartile to TAIL_QUANTILE, in IQRs, for an exponential distribution.
TAIL_RANGES = math.log(0.25 / (1 - TAIL_QUANTILE), 3)
# Lower bound on a group's spread, as a fraction of chance_spread, so that tiny deviations are not outliers.
MIN_SPREAD = 0.25
# Texts at or below these counts use the full chance_spread as their minimum spread.
SHORT_TEXT_THRESHOLDS = {"n_words": 100, "word_chars": 500, "n_lines": 3}
MAX_BROADCAST_GROUPS = 200_000


def evaluate_quality(
    docs: DataFrame, reach: float = 4.0, min_docs: int = 100
) -> DataFrame:
    """Fit thresholds to ``docs`` and replace ``text`` with the columns from ``measure`` and ``apply_thresholds``.

    Null or blank texts have no words and fail the base rules; texts are never truncated. A null language or source
    forms its own group. Duplicate rows are all counted and get the same result, and thresholds are inclusive.
    Output columns overwrite existing columns of the same name. Empty input returns an empty result.
    """
    passthrough = PassthroughColumns(docs, "text", "lang", "source")
    metrics_df = materialize(measure(passthrough.docs).drop("text"))
    evaluated_df = apply_thresholds(
        metrics_df, fit_thresholds(metrics_df, reach, min_docs)
    )
    return passthrough.restore(
        evaluated_df, *COUNT_COLUMNS, "base_failed", "failed_rules", "kept"
    )


def drop_low_quality(
    docs: DataFrame, reach: float = 4.0, min_docs: int = 100
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, unchanged. Texts are scanned twice and never materialized."""
    passthrough = PassthroughColumns(docs, "text", "lang", "source")
    metrics_df = measure(passthrough.docs)
    return passthrough.restore(
        apply_thresholds(
            metrics_df, fit_thresholds(metrics_df, reach, min_docs)
        ).filter("kept")
    )


def measure(docs: DataFrame) -> DataFrame:
    """Add ``COUNT_COLUMNS`` and a ``base_failed`` flag for texts too short or too repetitive to evaluate further.

    Words are split on ASCII whitespace. Blank lines are ignored, and a duplicate line is one that equals an earlier
    line. A repeated word is part of an eight-word window that occurs at least twice in the same text, and a doubled
    word equals the preceding word.
    """
    counts_df = add_computed_columns(
        docs,
        _compute_text_counts,
        ", ".join(f"{name} bigint" for name in COUNT_COLUMNS),
    )
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return counts_df.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | too_repetitive
    )


def build_signal_sketches(metrics_df: DataFrame) -> DataFrame:
    """Count the documents that pass the base rules per ``lang``, ``source``, ``signal`` and ``bucket``."""
    values = (F.greatest(signal.value(), F.lit(MIN_SIGNAL_VALUE)) for signal in SIGNALS)
    buckets = F.array(
        *(F.ceil(F.log(value) / math.log(BUCKET_GROWTH)) for value in values)
    )
    exploded_df = metrics_df.filter(~F.col("base_failed")).select(
        "lang", "source", F.posexplode(buckets)
    )
    return (
        exploded_df.groupBy(*exploded_df.columns)
        .count()
        .toDF("lang", "source", "signal", "bucket", "docs")
    )


def fit_thresholds(
    metrics_df: DataFrame, reach: float = 4.0, min_docs: int = 100
) -> DataFrame:
    """Fit each signal's ``limits`` per ``lang`` and ``source``, at ``reach`` times its spread beyond its quartiles.

    The wider limits for short texts are included as ``short_<signal>``.
    Groups with fewer than ``min_docs`` documents fall back to language-level limits, then to corpus-level limits.
    """
    with Scratch(metrics_df.sparkSession) as scratch:
        sketches_df = scratch.store(build_signal_sketches(metrics_df))
        group_limits_df = scratch.store(
            _compute_limits(sketches_df, ["lang", "source"], reach, min_docs)
        )
        lang_limits_df = _compute_limits(
            sketches_df, ["lang"], reach, min_docs
        ).withColumnRenamed("limits", "language_limits")
        corpus_limits_json = (
            _compute_limits(sketches_df, [], reach, 0)
            .select(F.to_json("limits"))
            .first()[0]
        )
        fallback = F.from_json(
            F.lit(corpus_limits_json).cast("string"),
            group_limits_df.schema["limits"].dataType,
        )
        limits = F.coalesce("limits", "language_limits", fallback).alias("limits")
        joined_df = salted_lookup(
            group_limits_df, lang_limits_df, "lang", match_nulls=True
        )
        return materialize(joined_df.select("lang", "source", limits))


def apply_thresholds(metrics_df: DataFrame, thresholds_df: DataFrame) -> DataFrame:
    """Add ``failed_rules`` (the signals outside their group's limits) and ``kept``. Unknown groups have no limits.

    Up to ``MAX_BROADCAST_GROUPS`` fixed-width threshold rows are broadcast; above that, a salted join handles skew.
    """
    join_key = digest("lang", "source").alias("group")
    keyed_df = metrics_df.select("*", join_key)
    limits_df = thresholds_df.select(join_key, "limits")
    if limits_df.count() <= MAX_BROADCAST_GROUPS:
        joined_df = lookup(keyed_df, F.broadcast(limits_df), "group")
    else:
        joined_df = salted_lookup(materialize(keyed_df), limits_df, "group")

    def get_failed_rule(signal: QualitySignal) -> Column:
        limits = F.col("limits")[signal.name]
        short_limits = F.col("limits")[f"short_{signal.name}"]
        weight = 1 - F.sqrt(
            F.least(
                F.try_divide(F.lit(SHORT_TEXT_THRESHOLDS[signal.whole]), signal.whole),
                F.lit(1.0),
            )
        )
        low, high = (
            short_limits[bound] + weight * (limits[bound] - short_limits[bound])
            for bound in ("low", "high")
        )
        return F.when(~signal.value().between(low, high), signal.name)

    failed_rules = F.array_compact(F.array(*map(get_failed_rule, SIGNALS)))
    passes_rules = ~F.col("base_failed") & F.isnull(
        F.coalesce(*map(get_failed_rule, SIGNALS))
    )
    return joined_df.withColumns(
        {"failed_rules": failed_rules, "kept": passes_rules}
    ).drop("group", "limits")


def _compute_limits(
    sketches_df: DataFrame, group_cols: Sequence[str], reach: float, min_docs: int
) -> DataFrame:
    """Merge sketches by ``group_cols`` and compute their limits, which are null for groups below ``min_docs``."""
    merged_df = sketches_df.groupBy(*group_cols, "signal", "bucket").agg(
        F.sum("docs").alias("docs")
    )
    sketch_window = Window.partitionBy(*group_cols, "signal")
    cdf = F.sum("docs").over(sketch_window.orderBy("bucket")) / F.sum("docs").over(
        sketch_window
    )
    bucket_value = 2 * F.pow(F.lit(BUCKET_GROWTH), "bucket") / (BUCKET_GROWTH + 1)

    def quantile(q: float | Column) -> Column:
        return F.min(F.when(F.col("share") >= q, bucket_value)).over(sketch_window)

    quartiles_df = merged_df.withColumn("share", cdf).withColumns(
        {"first": quantile(0.25), "third": quantile(0.75)}
    )
    # Exclude documents that fail even the widest limits from the tail estimate.
    max_spread = F.greatest(
        F.col("third") - F.col("first"),
        F.get(F.lit([s.chance_spread for s in SIGNALS]), "signal"),
    )
    inlier_share = F.max(
        F.when(bucket_value <= F.col("third") + reach * max_spread, F.col("share"))
    ).over(sketch_window)
    stats_df = quartiles_df.withColumn("passable", inlier_share).withColumn(
        "tail", quantile(TAIL_QUANTILE * F.col("passable"))
    )

    def build_limits(index: int, signal: QualitySignal) -> Iterator[Column]:
        q1, q3, tail = (
            F.min(F.when(F.col("signal") == index, F.col(q)))
            for q in ("first", "third", "tail")
        )
        tail_spread = F.least((tail - q3) / TAIL_RANGES, F.lit(signal.chance_spread))
        for name, min_spread_factor in (
            (signal.name, MIN_SPREAD),
            (f"short_{signal.name}", 1),
        ):
            margin = reach * F.greatest(
                q3 - q1, tail_spread, F.lit(min_spread_factor * signal.chance_spread)
            )
            low = q1 - margin if signal.two_sided else F.lit(0.0)
            yield F.struct(low.alias("low"), (q3 + margin).alias("high")).alias(name)

    limits = F.struct(
        *(
            limit
            for index, signal in enumerate(SIGNALS)
            for limit in build_limits(index, signal)
        )
    )
    has_min_docs = F.sum("docs") >= min_docs * len(SIGNALS)
    return stats_df.groupBy(*group_cols).agg(
        F.when(has_min_docs, limits).alias("limits")
    )


def _compute_text_counts(batch: pa.RecordBatch) -> Columns:
    texts = Texts.of(batch["text"])
    words = texts.words()
    lines = texts.words(NON_NEWLINE)
    lines = lines.only(
        np.searchsorted(words.starts, lines.starts)
        < np.searchsorted(words.starts, lines.ends)
    )
    char_counts = (
        texts.totals(texts.marks(byte_class)) for byte_class in COUNTED_BYTES.values()
    )
    return (
        np.diff(words.bounds),
        *char_counts,
        np.diff(lines.bounds),
        _count_duplicate_lines(lines),
        *_count_word_repetitions(words),
    )


def _count_duplicate_lines(lines: Words) -> np.ndarray:
    doc_indices = lines.owners()
    line_hashes = hash_pair(doc_indices.view(np.uint64), lines.names())
    order = np.argsort(line_hashes)
    return np.bincount(
        doc_indices[order[~mark_run_starts(line_hashes[order])]],
        minlength=len(lines.bounds) - 1,
    )


def _count_word_repetitions(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Count the repeated words and the doubled words in each text."""
    doc_indices = words.owners()
    starts = np.flatnonzero(mark_window_starts(words.bounds, REPEAT_WINDOW))
    word_hashes = hash_pair(doc_indices.view(np.uint64), words.names())
    window_hashes = hash_windows(word_hashes, REPEAT_WINDOW)[starts]
    order = np.argsort(window_hashes)
    _, occurrences = find_runs(window_hashes[order])
    repeat_starts = starts[order[np.repeat(occurrences > 1, occurrences)]]
    doubled_counts = np.bincount(
        doc_indices[~mark_run_starts(word_hashes)], minlength=len(words.bounds) - 1
    )
    return (
        Spans.merged(
            repeat_starts, repeat_starts + REPEAT_WINDOW, words.bounds
        ).lengths(),
        doubled_counts,
    )
