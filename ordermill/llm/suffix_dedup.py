"""Exact substring deduplication using a partitioned suffix array.

Equal strings have the same minimizer: the smallest hash among their fixed-length substrings. Suffixes are therefore
partitioned by the minimizer of their prefix, and each partition is sorted independently. Consecutive suffixes
usually share a minimizer and are shuffled as one text segment. Spark processes the corpus in three passes:

1. Count the minimizers. A single-member partition needs no sorting, so most text is never shuffled again.
2. Shuffle the remaining segments and deep-shallow sort their suffixes. Adjacent equal entries are duplicates.
3. Remove all but the first occurrence of each duplicate.

Hashes only determine partitioning. Duplicates are identified by comparing the actual bytes.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from ordermill.llm.arrays import (
    SPANS_TYPE,
    Spans,
    read_uint64_windows,
    leading_bytes,
    hash_pair,
    hash_windows,
    slice_by_size,
    mark_run_starts,
    find_runs,
)
from ordermill.llm.census import (
    SHARED_RUN_DTYPE,
    WINDOW_RUN_DTYPE,
    iter_position_chunks,
    pack_run_counts,
    find_shared_runs,
    group_window_runs,
)
from ordermill.llm.deep_shallow import suffix_ranks
from ordermill.llm.frames import Columns
from ordermill.llm.parcels import (
    BLOCK_BYTES,
    CorpusBlocks,
    pack_records,
    apply_by_address,
    unpack_records,
)
from ordermill.llm.texts import Texts, mark_window_starts

RESULT_SCHEMA = f"doc_id bigint, n_bytes bigint, removed {SPANS_TYPE}, kept binary"
# Bit i of ``suffixes`` represents the suffix at ``start + i``.
DUPLICATE_SUFFIX_DTYPE = np.dtype([("start", "u4"), ("suffixes", "<u8")])
SEGMENTS_PER_SORT = 4096


class PartitionLayout(NamedTuple):
    """Settings for partitioning substrings of ``length`` bytes across ``buckets``."""

    length: int
    buckets: int
    partition_pieces: int

    @property
    def choices(self) -> int:
        """The number of minimizer candidates per string, which is also the maximum suffix count per segment."""
        return min(64, self.length * 2 // 3 + 1)

    @property
    def piece_bytes(self) -> int:
        """The maximum segment length in bytes."""
        return self.length + self.choices - 1

    @property
    def piece(self) -> np.dtype:
        """The dtype of a shuffled segment. ``periodic`` flags a repeated minimizer, ``later`` a known duplicate."""
        location_fields = [
            ("partition", "u8"),
            ("doc_id", "i8"),
            *DUPLICATE_SUFFIX_DTYPE.descr,
        ]
        return np.dtype(
            [
                *location_fields,
                ("periodic", "?"),
                ("later", "?"),
                ("text", "u1", self.piece_bytes),
            ]
        )


def remove_later_repeats(
    docs: DataFrame,
    length: int = 100,
    block_bytes: int = BLOCK_BYTES,
    partition_pieces: int = SEGMENTS_PER_SORT,
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that also starts earlier in the corpus.

    The corpus is ordered by document id, then byte offset; substrings never cross document boundaries.
    Returns ``doc_id``, ``n_bytes``, ``removed`` (maximal spans of UTF-8 bytes, end exclusive) and ``kept``, one row
    per input row. ``kept`` is binary because a removed span can split a character. A minimizer with more than
    ``partition_pieces`` distinct segments, such as that of a common line, is split across several partitions.

    Null texts are treated as empty, and texts are never truncated. Null ids sort last. Rows with the same id are
    separate documents in an arbitrary but deterministic order, so one copy of a duplicate row stays intact. Other
    columns are ignored, and empty input produces an empty result.
    """
    if length < 1:
        raise ValueError("length must be positive")
    blocks = CorpusBlocks(docs, block_bytes)
    layout = PartitionLayout(length, blocks.count, partition_pieces)
    minimizers = blocks.visit(partial(_emit_minimizer_counts, layout))
    segments = blocks.deliver(
        find_shared_runs(minimizers), partial(_emit_shared_segments, layout)
    )
    duplicates = apply_by_address(segments, partial(_sort_bucket, layout))
    return blocks.conclude(
        duplicates, partial(_remove_duplicate_spans, length), RESULT_SCHEMA
    )


def _hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    """Hash the substring of ``length`` bytes starting at each position."""
    read_bytes = min(length, 8)
    prefixes = leading_bytes(
        read_uint64_windows(data)[: max(len(data) - read_bytes + 1, 0)], read_bytes
    )
    return hash_windows(prefixes, length, read_bytes)


def _find_minimizer_runs(texts: Texts, layout: PartitionLayout) -> np.ndarray:
    """Return the runs of suffixes that share a minimizer, ordered by position."""
    run_chunks = [np.zeros(0, WINDOW_RUN_DTYPE)]
    for chunk_start, offsets in iter_position_chunks(
        mark_window_starts(texts.bounds, layout.length + 1)
    ):
        data = texts.data[chunk_start : chunk_start + offsets[-1] + layout.length]
        hashes = _hash_substrings(data, layout.length - layout.choices + 1)
        min_positions = _sliding_argmin(hashes, layout.choices)[offsets]
        runs, first = group_window_runs(
            chunk_start + offsets, hashes[min_positions], layout.choices
        )
        last = first + runs["windows"] - 1
        runs["seen"] += min_positions[first] != min_positions[last]
        runs["variant"] = hash_pair(
            hashes[offsets[first]], hashes[offsets[last] + layout.choices - 1]
        )
        run_chunks.append(runs)
    return np.concatenate(run_chunks)


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of each window's minimum hash, comparing the low 32 bits. Ties go to the lowest index."""
    minima = hashes << 32 | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < width:
        step = min(span, width - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step
    return (minima & 0xFFFFFFFF).view(np.int64)


def _emit_minimizer_counts(
    layout: PartitionLayout, block: int, docs: pa.Table
) -> pa.Table:
    runs = _find_minimizer_runs(Texts.of(docs["text"]), layout)
    return pack_run_counts(runs, runs["name"], block, layout.buckets)


def _emit_shared_segments(
    layout: PartitionLayout, block: int, docs: pa.Table, parcels: pa.Table
) -> pa.Table:
    """Route the block's shared segments to their partitions. In-block duplicates are flagged here and carry no text."""
    texts = Texts.of(docs["text"])
    runs = _find_minimizer_runs(texts, layout)
    shared_runs = unpack_records(parcels, SHARED_RUN_DTYPE)[0]
    shared_runs = shared_runs[np.argsort(shared_runs["start"])]
    runs = runs[np.searchsorted(runs["start"], shared_runs["start"])]
    doc_ids = pc.fill_null(docs["doc_id"], np.iinfo(np.int64).max).to_numpy()
    segments = _build_segments(texts, doc_ids, runs, layout)
    segments["later"] = _mark_duplicate_segments(segments, layout)
    segments["text"][segments["later"]] = 0

    minimizers, minimizer_idx = np.unique(segments["partition"], return_inverse=True)
    variant_counts = np.zeros(len(minimizers), np.float32)
    np.maximum.at(variant_counts, minimizer_idx, shared_runs["variants"])
    num_splits = np.ceil(variant_counts / layout.partition_pieces).astype(np.uint64)[
        minimizer_idx
    ]
    is_hot = (num_splits > 1) & ~segments["later"]
    segments = np.concatenate(
        [
            segments[~is_hot],
            *_split_segments(segments[is_hot], num_splits[is_hot], layout),
        ]
    )
    return pack_records(
        segments,
        np.where(segments["later"], block, segments["partition"] % layout.buckets),
        block,
    )


def _build_segments(
    texts: Texts, doc_ids: np.ndarray, runs: np.ndarray, layout: PartitionLayout
) -> np.ndarray:
    segments = np.zeros(len(runs), layout.piece)
    starts = runs["start"]
    suffix_counts = runs["windows"].astype(np.uint64)
    segments["partition"], segments["start"], segments["periodic"] = (
        runs["name"],
        starts,
        runs["seen"] > 1,
    )
    segments["doc_id"] = doc_ids[np.searchsorted(texts.bounds, starts, "right") - 1]
    segments["suffixes"] = ~np.uint64(0) >> (64 - suffix_counts)
    text = sliding_window_view(
        np.pad(texts.data, (0, layout.piece_bytes)), layout.piece_bytes
    )[starts]
    segments["text"] = text * (
        np.arange(layout.piece_bytes) < (suffix_counts + layout.length - 1)[:, None]
    )
    return segments


def _split_segments(
    segments: np.ndarray, num_splits: np.ndarray, layout: PartitionLayout
) -> Iterator[np.ndarray]:
    """Hash-partition each segment's suffixes ``num_splits`` ways on their full substring, co-locating duplicates."""
    for batch_start in range(0, len(segments), SEGMENTS_PER_SORT):
        batch = segments[batch_start : batch_start + SEGMENTS_PER_SORT]
        segment_idx, offsets = _find_set_bits(batch["suffixes"])
        hashes = _hash_substrings(batch["text"].ravel(), layout.length)[
            segment_idx * layout.piece_bytes + offsets
        ]
        partitions = hash_pair(
            batch["partition"][segment_idx],
            hash_pair(hashes, 0) % num_splits[batch_start + segment_idx],
        )
        order = np.lexsort([partitions, segment_idx])
        run_starts, _ = find_runs(segment_idx[order], partitions[order])
        splits = batch[segment_idx[order[run_starts]]]
        splits["partition"] = partitions[order[run_starts]]
        splits["suffixes"] = np.bitwise_or.reduceat(
            np.uint64(1) << offsets[order].astype(np.uint64), run_starts
        )
        yield splits


def _sort_bucket(layout: PartitionLayout, parcels: pa.Table) -> pa.Table:
    """Sort one bucket's partitions and route the duplicate suffixes back to their source blocks."""
    segments, blocks = unpack_records(parcels, layout.piece)
    duplicates = np.zeros(len(segments), DUPLICATE_SUFFIX_DTYPE)
    duplicates["start"], duplicates["suffixes"] = (
        segments["start"],
        segments["suffixes"],
    )
    distinct_idx = np.lexsort(
        [segments["start"], blocks, segments["doc_id"], segments["partition"]]
    )
    distinct_idx = distinct_idx[~segments["later"][distinct_idx]]
    distinct_idx = distinct_idx[
        ~_mark_duplicate_segments(segments.take(distinct_idx), layout)
    ]
    duplicates["suffixes"][distinct_idx] = 0

    _, sizes = find_runs(segments["partition"][distinct_idx])
    candidate_idx = distinct_idx[
        np.repeat(sizes > 1, sizes) | segments["periodic"][distinct_idx]
    ]
    run_starts, sizes = find_runs(segments["partition"][candidate_idx])
    for partition_slice in slice_by_size(sizes, SEGMENTS_PER_SORT):
        batch_idx = candidate_idx[run_starts[partition_slice.start] :][
            : sizes[partition_slice].sum()
        ]
        duplicates["suffixes"][batch_idx] = _mark_duplicate_suffixes(
            segments.take(batch_idx), layout
        )
    has_duplicates = duplicates["suffixes"] != 0
    return pack_records(duplicates[has_duplicates], blocks[has_duplicates])


def _mark_duplicate_segments(
    segments: np.ndarray, layout: PartitionLayout
) -> np.ndarray:
    """Sort segments by their full text and mark those that duplicate an earlier segment.

    Every suffix of such a segment is a duplicate, so only one copy of a repeated passage needs a per-suffix sort.
    """
    order = np.lexsort([segments["suffixes"], segments["partition"]])
    group_ids = np.cumsum(
        mark_run_starts(segments["partition"][order], segments["suffixes"][order])
    )
    lengths = np.full(len(order), layout.piece_bytes)
    is_duplicate = np.empty(len(order), bool)
    is_duplicate[order] = _mark_repeated_ranks(
        suffix_ranks(
            segments["text"].ravel(), order * layout.piece_bytes, lengths, group_ids
        )
    )
    return is_duplicate


def _mark_duplicate_suffixes(
    segments: np.ndarray, layout: PartitionLayout
) -> np.ndarray:
    """Sort all suffixes and mark those that duplicate an earlier one. Expects complete partitions in corpus order."""
    segment_idx, offsets = _find_set_bits(segments["suffixes"])
    starts = segment_idx * layout.piece_bytes + offsets
    lengths = np.full(len(segment_idx), layout.length)
    is_duplicate = np.zeros((len(segments), 64), bool)
    ranks = suffix_ranks(
        segments["text"].ravel(), starts, lengths, segments["partition"][segment_idx]
    )
    is_duplicate[segment_idx, offsets] = _mark_repeated_ranks(ranks)
    return np.packbits(is_duplicate, bitorder="little").view("<u8")


def _mark_repeated_ranks(ranks: np.ndarray) -> np.ndarray:
    positions = np.arange(len(ranks))
    first_positions = np.full(len(ranks), len(ranks))
    np.minimum.at(first_positions, ranks, positions)
    return positions > first_positions[ranks]


def _find_set_bits(masks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the mask index and bit offset of every set bit."""
    bit_positions = np.flatnonzero(
        np.unpackbits(masks.astype("<u8").view(np.uint8), bitorder="little").view(bool)
    )
    return bit_positions >> 6, bit_positions & 63


def _remove_duplicate_spans(length: int, docs: pa.Table, parcels: pa.Table) -> Columns:
    texts = Texts.of(docs["text"])
    duplicates, _ = unpack_records(parcels, DUPLICATE_SUFFIX_DTYPE)
    masks = duplicates["suffixes"]
    segment_idx, first = _find_set_bits(masks & ~(masks << 1))
    _, last = _find_set_bits(masks & ~(masks >> 1))
    removed = Spans.merged(
        duplicates["start"][segment_idx] + first,
        duplicates["start"][segment_idx] + last + length,
        texts.bounds,
    )
    deduplicated = texts.without(removed.mask())
    return docs["doc_id"], np.diff(texts.bounds) - 1, removed.to_arrow(), deduplicated
