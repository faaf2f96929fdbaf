"""NumPy utilities for content hashes, runs of equal values, and spans."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def hash_pair(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    """Return a 64-bit hash of each ordered pair of unsigned values. The hash is deterministic across tasks."""
    hashes = left * GOLDEN_RATIO_64
    hashes += right
    hashes ^= hashes >> 30
    hashes *= MIX_MULTIPLIER_1
    hashes ^= hashes >> 27
    hashes *= MIX_MULTIPLIER_2
    hashes ^= hashes >> 31
    return hashes


def hash_windows(hashes: np.ndarray, width: int, hashed_width: int = 1) -> np.ndarray:
    """Hash each sliding window of ``width`` items by prefix doubling, given hashes of ``hashed_width`` items each."""
    while hashed_width < width:
        step = min(hashed_width, width - hashed_width)
        hashes = hash_pair(hashes[:-step], hashes[step:])
        hashed_width += step
    return hashes


def read_uint64_windows(data: np.ndarray) -> np.ndarray:
    """Read a big-endian uint64 at every offset of a byte array, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, ">u8", padded, strides=(1,))


def leading_bytes(values: np.ndarray, num_bytes: np.ndarray | int) -> np.ndarray:
    """Return the first ``num_bytes`` bytes (at most eight) of each value from ``read_uint64_windows``."""
    return values >> (64 - 8 * np.minimum(num_bytes, 8)).astype(np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one in any column."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = columns[0][1:] != columns[0][:-1]
    for column in columns[1:]:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal rows."""
    run_starts = np.flatnonzero(mark_run_starts(*columns))
    return run_starts, np.diff(run_starts, append=len(columns[0]))


def count_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    values = np.sort(values)
    run_starts, counts = find_runs(values)
    return values[run_starts], counts


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size, excluding each slice's last item, is less than ``limit``."""
    for start, length in zip(*find_runs(lengths_to_offsets(sizes)[:-1] // limit)):
        yield slice(int(start), int(start + length))


def spans_to_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the positions covered by sorted, non-overlapping spans."""
    boundaries = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(boundaries) - 1) % 2 == 1, np.diff(boundaries))


class Spans(NamedTuple):
    """Sorted, disjoint spans over concatenated documents, with the document offsets in ``bounds``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def merged(
        cls, starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray
    ) -> "Spans":
        """Merge overlapping or adjacent spans within each document."""
        order = np.argsort(starts)
        starts = starts[order].astype(np.int64)
        max_ends = np.maximum.accumulate(ends[order]).astype(np.int64)
        is_span_start = mark_run_starts(np.searchsorted(bounds, starts, "right"))
        is_span_start[1:] |= starts[1:] > max_ends[:-1]
        return cls(starts[is_span_start], max_ends[np.roll(is_span_start, -1)], bounds)

    @classmethod
    def from_arrow(cls, span_lists: pa.Array, bounds: np.ndarray) -> "Spans":
        """Deserialize spans from the output of ``to_arrow``."""
        spans = span_lists.flatten()
        doc_starts = np.repeat(bounds[:-1], span_lists.value_lengths().to_numpy())
        return cls(
            spans.field("start").to_numpy() + doc_starts,
            spans.field("end").to_numpy() + doc_starts,
            bounds,
        )

    def mask(self) -> np.ndarray:
        """Return a boolean mask of the positions covered by the spans."""
        return spans_to_mask(self.bounds[-1], self.starts, self.ends)

    def lengths(self) -> np.ndarray:
        """Return the number of positions covered in each document."""
        return np.diff(
            lengths_to_offsets(self.ends - self.starts)[
                np.searchsorted(self.starts, self.bounds)
            ]
        )

    def to_arrow(self) -> pa.Array:
        """Serialize to one Arrow list of spans per document, with offsets relative to the document's start."""
        list_offsets = np.searchsorted(self.starts, self.bounds)
        doc_starts = np.repeat(self.bounds[:-1], np.diff(list_offsets))
        spans = pa.StructArray.from_arrays(
            [self.starts - doc_starts, self.ends - doc_starts], ["start", "end"]
        )
        return pa.ListArray.from_arrays(list_offsets, spans)
