"""Vectorized text batches: one byte array with words stored as offsets, avoiding per-word Python overhead."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ordermill.llm.arrays import (
    lengths_to_offsets,
    spans_to_mask,
    read_uint64_windows,
    leading_bytes,
    hash_pair,
    concat_ranges,
)

# Lookup tables of word bytes: either everything except ASCII whitespace, or letters, digits and non-ASCII bytes.
NON_SPACE = bytes(not bytes([value]).isspace() for value in range(256))
ALPHANUMERIC = bytes(bytes([value]).isalnum() or value > 0x7F for value in range(256))
# Lookup table of the bytes that can start a UTF-8 character.
CHARACTER_START = bytes(value & 0xC0 != 0x80 for value in range(256))


def build_binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split a byte array into consecutive Arrow binary values of the given lengths."""
    buffers = [None, pa.py_buffer(lengths_to_offsets(lengths)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers)


class Texts(NamedTuple):
    """Concatenated UTF-8 texts, each terminated by a newline. Nulls are treated as empty texts."""

    content: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Build a batch from a string column."""
        values = [value or b"" for value in column.cast(pa.large_binary()).to_pylist()]
        return cls(
            b"\n".join([*values, b""]),
            lengths_to_offsets(
                np.array([len(value) + 1 for value in values], np.int64)
            ),
        )

    @property
    def data(self) -> np.ndarray:
        """The content as a byte array."""
        return np.frombuffer(self.content, np.uint8)

    def lowered(self) -> "Texts":
        """Return the texts with ASCII letters lowercased."""
        return Texts(self.content.lower(), self.bounds)

    def marks(self, byte_class: bytes) -> np.ndarray:
        """Return a mask of the bytes in ``byte_class``, a lookup table of 256 zeros and ones."""
        return np.frombuffer(self.content.translate(byte_class), bool)

    def totals(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        return np.add.reduceat(mask, self.bounds[:-1], dtype=np.int64)

    def without(self, drop_mask: np.ndarray) -> pa.Array:
        """Return each text with the bytes selected by ``drop_mask`` removed."""
        keep_mask = ~drop_mask
        keep_mask[self.bounds[1:] - 1] = False
        return build_binary_array(self.data[keep_mask], self.totals(keep_mask))

    def words(self, byte_class: bytes = NON_SPACE) -> "Words":
        """Tokenize the texts into maximal runs of bytes in ``byte_class``."""
        boundaries = np.flatnonzero(np.diff(self.marks(byte_class), prepend=False))
        starts, ends = boundaries.reshape(-1, 2).T.copy()
        return Words(self.data, starts, ends, np.searchsorted(starts, self.bounds))


class Words(NamedTuple):
    """Words as byte ranges of ``data``. Text i contains the words from ``bounds[i]`` up to ``bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def only(self, mask: np.ndarray) -> "Words":
        """Return the words selected by ``mask``."""
        return Words(
            self.data,
            self.starts[mask],
            self.ends[mask],
            lengths_to_offsets(mask)[self.bounds],
        )

    def names(self) -> np.ndarray:
        """Return a 64-bit hash of each word's bytes."""
        chunk_counts = (self.ends - self.starts + 7) // 8
        chunk_starts = np.repeat(self.starts, chunk_counts) + 8 * concat_ranges(
            0, chunk_counts
        )
        remaining = np.repeat(self.ends, chunk_counts) - chunk_starts
        hashes = hash_pair(
            remaining.view(np.uint64),
            leading_bytes(read_uint64_windows(self.data)[chunk_starts], remaining),
        )
        return np.add.reduceat(hashes, lengths_to_offsets(chunk_counts)[:-1])

    def to_arrow(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        return build_binary_array(
            self.data[spans_to_mask(len(self.data), self.starts, self.ends)],
            self.ends - self.starts,
        )

    def joined(self) -> pa.Array:
        """Join the words of each text with single spaces."""
        word_lists = pa.LargeListArray.from_arrays(self.bounds, self.to_arrow())
        return pc.binary_join(word_lists, pa.scalar(b" ", pa.large_binary()))


def mark_window_starts(bounds: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of the start positions where a window of ``width`` items fits within one document."""
    return spans_to_mask(
        bounds[-1], bounds[:-1], np.maximum(bounds[:-1], bounds[1:] - width + 1)
    )
