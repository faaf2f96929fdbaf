"""Remove duplicate word sequences using recompression (Jeż, 2015; I, "Longest common extensions", 2017).

Rounds alternate between run compression, which replaces a run of one symbol, and pair compression, which replaces
a left symbol followed by a right symbol. Each new symbol is identified by a hash of what it replaces, so IDs are
globally consistent without shuffling a dictionary. Equal windows are parsed identically except at their
boundaries. In each round, trimming the boundary symbols that could merge with symbols outside the window yields
a short symbol sequence that encodes the window and is independent of its context.

Spark processes the corpus in three passes:

1. Find candidates. A window's anchor is its widest symbol, and adjacent windows usually share it. Only anchors
   are shuffled. A window whose anchor occurs nowhere else cannot be a duplicate.
2. Verify candidates. The remaining windows are shuffled, keyed by the hash of their full symbol sequence.
3. Remove duplicates. Words are removed from every window whose sequence occurs more than once.
"""

from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ordermill.llm.arrays import (
    GOLDEN_RATIO_64,
    SPANS_TYPE,
    Spans,
    hash_pair,
    mark_run_starts,
)
from ordermill.llm.census import (
    SHARED_RUN_DTYPE,
    WINDOW_RUN_DTYPE,
    iter_position_chunks,
    pack_run_counts,
    find_shared_runs,
    group_window_runs,
)
from ordermill.llm.frames import Columns
from ordermill.llm.parcels import BLOCK_BYTES, CorpusBlocks, unpack_records
from ordermill.llm.texts import Texts, mark_window_starts

RESULT_SCHEMA = f"doc_id bigint, n_words bigint, removed {SPANS_TYPE}, kept_text string"
MAX_RUN_WINDOWS = 255


def remove_repeated_windows(
    docs: DataFrame, window: int = 35, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs more than once, within or across documents.

    Words are split on ASCII whitespace and compared exactly. All occurrences are removed, including the first.
    Returns one row per input row, with ``doc_id``, ``n_words``, ``removed`` (spans of word positions, end
    exclusive) and ``kept_text`` (the remaining words joined by spaces).

    Null or empty text has no words and yields an empty ``kept_text``. Text is never truncated. IDs are only
    passed through, so they may be null or duplicated; a duplicate row counts as another occurrence of its text.
    Other columns are ignored, and empty input produces an empty result. Windows are compared by hash: the
    probability of a false match for a given window is about one in 10^13.
    """
    if window < 1:
        raise ValueError("window must be positive")
    blocks = CorpusBlocks(docs, block_bytes)
    anchor_counts = blocks.visit(partial(_emit_anchor_counts, window, blocks.count))
    sequence_counts = blocks.deliver(
        find_shared_runs(anchor_counts),
        partial(_emit_sequence_counts, window, blocks.count),
    )
    return blocks.conclude(
        find_shared_runs(sequence_counts),
        partial(_remove_duplicate_spans, window),
        RESULT_SCHEMA,
    )


def parse_windows(
    word_hashes: np.ndarray, starts: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Recompress hashed words and return each window's anchor and symbol sequence hash."""
    symbols = _encode_width(word_hashes, 1)
    widths = np.ones(len(word_hashes), np.uint64)
    anchors, seq_hashes = np.zeros((2, len(starts)), np.uint64)
    anchor, seq_hash = np.zeros((2, len(starts)), np.uint64)
    active, left, right = np.arange(len(starts)), starts, starts + window

    for level in count():
        is_run_round = level % 2 == 0
        if is_run_round:
            is_group_start = mark_run_starts(symbols)
        else:
            is_left_symbol = hash_pair(symbols, level) >> 63 == 1
            is_group_start = np.append(True, ~is_left_symbol[:-1] | is_left_symbol[1:])
        group_bounds = np.append(np.flatnonzero(is_group_start), len(symbols))
        parents = np.cumsum(np.append(is_group_start, True)) - 1

        if is_run_round:
            inner_left = np.minimum(group_bounds[parents[left] + 1], right)
            inner_right = np.maximum(group_bounds[parents[right - 1]], inner_left)
        else:
            inner_left = left + ~is_left_symbol[left]
            inner_right = np.maximum(right - is_left_symbol[right - 1], inner_left)
        for edge, trim_count in (
            (left, inner_left - left),
            (right - 1, right - inner_right),
        ):
            trimmed = symbols[edge] * trim_count.view(np.uint64)
            anchor, seq_hash = (
                np.maximum(anchor, trimmed),
                seq_hash * GOLDEN_RATIO_64 + trimmed,
            )

        left, right = parents[inner_left], parents[inner_right]
        done = left == right
        if done.any():
            anchors[active[done]], seq_hashes[active[done]] = (
                anchor[done],
                seq_hash[done],
            )
            remaining = np.flatnonzero(~done)
            active, left, right, anchor, seq_hash = (
                v[remaining] for v in (active, left, right, anchor, seq_hash)
            )
        if not len(active):
            return anchors, seq_hashes
        symbols, widths = _replace(symbols, widths, group_bounds)


def _replace(
    symbols: np.ndarray, widths: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Replace each run or pair delimited by ``bounds`` with one symbol, leaving single symbols unchanged."""
    first = symbols[bounds[:-1]]
    last = symbols[bounds[1:] - 1]
    sizes = np.diff(bounds).view(np.uint64)
    widths = np.add.reduceat(widths, bounds[:-1])
    return (
        np.where(
            sizes > 1,
            _encode_width(hash_pair(hash_pair(sizes, first), last), widths),
            first,
        ),
        widths,
    )


def _encode_width(hashes: np.ndarray, widths: np.ndarray | int) -> np.ndarray:
    """Store the word count in each hash's top byte so that the widest symbol has the largest value."""
    return np.minimum(widths, 255).astype(np.uint64) << 56 | hashes >> 8


def _parse_block(
    word_hashes: np.ndarray, is_start: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    parsed = [np.zeros((2, 0), np.uint64)]
    for chunk_start, offsets in iter_position_chunks(is_start):
        parsed.append(
            parse_windows(
                word_hashes[chunk_start : chunk_start + offsets[-1] + window],
                offsets,
                window,
            )
        )
    return np.concatenate(parsed, axis=1)


def _emit_anchor_counts(
    window: int, buckets: int, block: int, docs: pa.Table
) -> pa.Table:
    words = Texts.of(docs["text"]).words()
    is_start = mark_window_starts(words.bounds, window)
    anchors, seq_hashes = _parse_block(words.names(), is_start, window)
    runs, run_offsets = group_window_runs(
        np.flatnonzero(is_start), anchors, MAX_RUN_WINDOWS
    )

    # In periodic text, a window can repeat within its own run, which must then count as two occurrences.
    order = np.argsort(seq_hashes)
    duplicate_indices = order[~mark_run_starts(seq_hashes[order])]
    runs["seen"][np.searchsorted(run_offsets, duplicate_indices, "right") - 1] = 2
    return pack_run_counts(runs, runs["name"], block, buckets)


def _emit_sequence_counts(
    window: int, buckets: int, block: int, docs: pa.Table, parcels: pa.Table
) -> pa.Table:
    words = Texts.of(docs["text"]).words()
    shared_runs, _ = unpack_records(parcels, SHARED_RUN_DTYPE)
    is_candidate = Spans.merged(
        shared_runs["start"],
        shared_runs["start"] + shared_runs["windows"],
        words.bounds,
    ).mask()
    anchors, seq_hashes = _parse_block(words.names(), is_candidate, window)
    windows = np.zeros(len(seq_hashes), WINDOW_RUN_DTYPE)
    windows["name"], windows["start"] = seq_hashes, np.flatnonzero(is_candidate)
    windows["windows"] = windows["seen"] = 1
    # The partition key includes the anchor, so hashes only need to be unique per bucket, regardless of corpus size.
    return pack_run_counts(windows, hash_pair(anchors, seq_hashes), block, buckets)


def _remove_duplicate_spans(window: int, docs: pa.Table, parcels: pa.Table) -> Columns:
    words = Texts.of(docs["text"]).words()
    starts = unpack_records(parcels, SHARED_RUN_DTYPE)[0]["start"]
    removed_spans = Spans.merged(starts, starts + window, words.bounds)
    kept_text = words.only(~removed_spans.mask()).joined()
    return docs["doc_id"], np.diff(words.bounds), removed_spans.to_arrow(), kept_text
