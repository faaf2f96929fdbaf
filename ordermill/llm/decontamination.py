"""Detect benchmark contamination in training text using one FM-index per shard.

A shard is a few megabytes of documents in read order, so the corpus is never shuffled. Each task builds a word-level
index per shard, runs a backward search for all phrases, locates the matches and merges them into removal spans.
The benchmark is sent to the tasks in parts of bounded size, with one pass over the corpus per part.
"""

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.arrays import (
    SPANS_TYPE,
    Spans,
    spans_to_mask,
    slice_by_size,
    concat_ranges,
    find_runs,
    count_values,
)
from ordermill.llm.fm_index import FmIndex
from ordermill.llm.frames import (
    ROW_OVERHEAD_BYTES,
    PassthroughColumns,
    Columns,
    add_computed_columns,
)
from ordermill.llm.texts import ALPHANUMERIC, Texts, Words
from ordermill.storage import materialize

CONTAMINATION_SCHEMA = (
    f"n_words bigint, hit {SPANS_TYPE}, found_ids array<string>, clean_text string"
)
SHARD_BYTES = 2 << 20
BENCHMARK_PART_BYTES = 8 << 20
ROWS_PER_BATCH = 1 << 19
END_OF_DOCUMENT, FIRST_WORD = 1, 2


class Phrases(NamedTuple):
    """Benchmark n-grams as slices of ``words`` (indices into ``vocabulary``), each with its benchmark item index."""

    vocabulary: pa.Array
    words: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(cls, benchmark: pa.Table, window: int) -> "Phrases":
        """Extract every n-gram of ``window`` words from each item, or the whole item if it is shorter."""
        words = Texts.of(benchmark["text"]).lowered().words(ALPHANUMERIC)
        encoded = words.to_arrow().dictionary_encode()
        word_counts = np.diff(words.bounds)
        window_counts = np.maximum(word_counts - window + 1, word_counts > 0)
        item_idx = np.repeat(np.arange(len(word_counts)), window_counts)
        starts = concat_ranges(words.bounds[:-1], window_counts)
        lengths = np.minimum(word_counts, window)[item_idx]
        item_ids = benchmark["item_id"].combine_chunks()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            starts,
            lengths,
            item_idx,
            item_ids,
        )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = SHARD_BYTES,
    part_bytes: int = BENCHMARK_PART_BYTES,
) -> DataFrame:
    """Flag every document word covered by a match of ``window`` consecutive words from a benchmark item.

    ``benchmark`` has ``item_id`` and ``text``. Words are runs of ASCII letters, digits and non-ASCII characters,
    compared with A to Z lowercased. Items shorter than ``window`` are matched whole; items without words never match.
    Adds ``n_words``, ``hit`` (merged spans of word positions, end exclusive), ``item_ids`` (sorted, as strings)
    and ``clean_text`` (the text with the spans removed), replacing existing columns of the same name.

    Null text is treated as empty, and text is never truncated. Rows are processed independently, so null ids and
    duplicate rows pass through. Item ids are deduplicated, and an item with a null id still matches but is omitted
    from ``item_ids``. An empty benchmark matches nothing, and an empty corpus returns an empty result.
    """
    if window < 1:
        raise ValueError("window must be positive")
    items = benchmark.select(
        F.col("item_id").cast("string"), F.col("text").cast("string")
    ).distinct()
    item_bytes = F.octet_length(F.concat_ws("", "item_id", "text")) + ROW_OVERHEAD_BYTES
    num_parts = math.ceil((items.agg(F.sum(item_bytes)).first()[0] or 1) / part_bytes)

    passthrough = PassthroughColumns(docs, "text")
    result = passthrough.docs.withColumns(
        {"hit": F.array().cast(SPANS_TYPE), "item_ids": F.array().cast("array<string>")}
    )
    for part in range(num_parts):
        if part:
            result = materialize(result.drop("found_ids", "clean_text"))
        phrases = Phrases.of(
            items.filter(
                F.pmod(F.xxhash64("item_id", "text"), F.lit(num_parts)) == part
            ).toArrow(),
            window,
        )
        result = add_computed_columns(
            result, partial(_search_shard, phrases), CONTAMINATION_SCHEMA, shard_bytes
        )
        result = result.withColumn(
            "item_ids",
            F.array_sort(F.array_union("item_ids", F.array_compact("found_ids"))),
        )
    return passthrough.restore(result, "n_words", "hit", "item_ids", "clean_text")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return the rows in which ``find_contamination`` finds no match, with their columns unchanged."""
    passthrough = PassthroughColumns(docs, "text")
    return passthrough.restore(
        find_contamination(passthrough.docs, benchmark, window).filter(
            F.size("hit") == 0
        )
    )


def _search_shard(phrases: Phrases, shard: pa.RecordBatch) -> Columns:
    texts = Texts.of(shard["text"])
    words = texts.lowered().words(ALPHANUMERIC)
    index = _index_words(words, phrases.vocabulary)
    first_rows, counts = index.search(
        phrases.words + FIRST_WORD, phrases.starts, phrases.lengths
    )

    # Identical phrases from different items share the same index rows, so deduplicate them before locating.
    matched = np.flatnonzero(counts)
    matched = matched[np.lexsort([first_rows[matched], phrases.lengths[matched]])]
    run_starts, run_lengths = find_runs(first_rows[matched], phrases.lengths[matched])
    first_rows, counts, lengths = (
        values[matched[run_starts]] for values in (first_rows, counts, phrases.lengths)
    )

    spans = Spans.from_arrow(shard["hit"], words.bounds)
    doc_item_keys = np.zeros(0, np.int64)
    for chunk in slice_by_size(counts * run_lengths, ROWS_PER_BATCH):
        phrase_idx = np.repeat(np.arange(chunk.start, chunk.stop), counts[chunk])
        positions = index.locate(concat_ranges(first_rows[chunk], counts[chunk]))
        doc_idx = (
            np.searchsorted(
                words.bounds + np.arange(len(words.bounds)), positions, "right"
            )
            - 1
        )
        starts = positions - doc_idx
        spans = Spans.merged(
            np.append(spans.starts, starts),
            np.append(spans.ends, starts + lengths[phrase_idx]),
            words.bounds,
        )
        doc_idx, phrase_idx = np.divmod(
            count_values(doc_idx * len(run_starts) + phrase_idx)[0], len(run_starts)
        )
        item_idx = phrases.items[
            matched[concat_ranges(run_starts[phrase_idx], run_lengths[phrase_idx])]
        ]
        doc_item_keys, _ = count_values(
            np.append(
                doc_item_keys,
                np.repeat(doc_idx, run_lengths[phrase_idx]) << 32 | item_idx,
            )
        )

    item_offsets = np.searchsorted(doc_item_keys >> 32, np.arange(len(words.bounds)))
    item_ids = pa.ListArray.from_arrays(
        item_offsets, phrases.item_ids.take(doc_item_keys & 0xFFFFFFFF)
    )
    removal_mask = spans_to_mask(
        len(texts.content), words.starts[spans.starts], words.ends[spans.ends - 1]
    )
    return (
        np.diff(words.bounds),
        spans.to_arrow(),
        item_ids,
        texts.without(removal_mask),
    )


def _index_words(words: Words, vocabulary: pa.Array) -> FmIndex:
    """Build a shard's FM-index. Its alphabet starts with the benchmark vocabulary, so phrases need no re-encoding."""
    encoded = pa.concat_arrays([vocabulary, words.to_arrow()]).dictionary_encode()
    symbols = encoded.indices.to_numpy()[len(vocabulary) :] + FIRST_WORD
    return FmIndex(
        np.insert(symbols, words.bounds[1:], END_OF_DOCUMENT),
        len(encoded.dictionary) + FIRST_WORD,
    )
