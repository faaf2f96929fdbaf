"""An FM-index (Ferragina and Manzini, 2000) over integer symbols, with vectorised batch queries."""

import numpy as np

from ordermill.llm.arrays import lengths_to_offsets, find_runs

SAMPLE_RATE = 8


class RankBitVector:
    """A bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._before = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._before[-1]

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return self._words[positions >> 6] >> (positions & 63).view(np.uint64) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        low_mask = (np.uint64(1) << (positions & 63).view(np.uint64)) - 1
        return self._before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & low_mask
        )


class WaveletTree:
    """A symbol sequence stored as one bit vector per bit of its symbols.

    Each level's nodes are stored contiguously, all left children before all right ones (the wavelet-matrix layout),
    so descending a level takes a single rank query regardless of alphabet size.
    """

    def __init__(self, symbols: np.ndarray, alphabet_size: int):
        self._levels = {}
        for shift in reversed(range((alphabet_size - 1).bit_length())):
            goes_right = symbols & (1 << shift) != 0
            self._levels[shift] = RankBitVector(goes_right)
            symbols = np.concatenate(
                [symbols.compress(~goes_right), symbols.compress(goes_right)]
            )
        run_starts, _ = find_runs(symbols)
        self._leaf_starts = np.zeros(alphabet_size, np.int64)
        self._leaf_starts[symbols[run_starts]] = run_starts

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before the given position. Every symbol must occur in the sequence."""
        for shift, level in self._levels.items():
            positions = _step_down(level, positions, symbols >> shift & 1)
        return positions - self._leaf_starts[symbols]

    def symbol_and_rank(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its number of earlier occurrences."""
        symbols = np.zeros(len(positions), np.int64)
        for level in self._levels.values():
            goes_right = level[positions]
            symbols = 2 * symbols + goes_right
            positions = _step_down(level, positions, goes_right)
        return symbols, positions - self._leaf_starts[symbols]


def _step_down(
    level: RankBitVector, positions: np.ndarray, goes_right: np.ndarray
) -> np.ndarray:
    ones = level.rank(positions)
    return np.where(goes_right, level.zeros + ones, positions - ones)


class FmIndex:
    """A text's Burrows-Wheeler transform in a wavelet tree, plus a suffix array sampled every ``SAMPLE_RATE`` symbols.

    Symbols must be between 1 and ``alphabet_size - 1``; 0 is the end-of-text sentinel.
    """

    def __init__(self, text: np.ndarray, alphabet_size: int):
        text = np.append(text, 0).astype(np.int32)
        suffix_array = build_suffix_array(text)
        self._transform = WaveletTree(text[suffix_array - 1], alphabet_size)
        self._first_row = lengths_to_offsets(np.bincount(text, minlength=alphabet_size))
        is_sampled = suffix_array % SAMPLE_RATE == 0
        self._sampled = RankBitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first row and match count of each phrase (a slice of ``symbols``) using backward search."""
        cursors = starts + lengths - 1
        low = self._first_row[symbols[cursors]]
        high = self._first_row[symbols[cursors] + 1]
        active = np.arange(len(starts))
        while len(
            active := active[
                (low[active] < high[active]) & (cursors[active] > starts[active])
            ]
        ):
            cursors[active] -= 1
            previous = symbols[cursors[active]]
            occurs = self._first_row[previous] < self._first_row[previous + 1]
            for bound in (low, high):
                bound[active] = self._first_row[
                    previous
                ] + occurs * self._transform.rank(previous, bound[active])
        return low, high - low

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's text position by following the LF mapping to a sampled row."""
        positions = np.zeros(len(rows), np.int64)
        active = np.arange(len(rows))
        for steps in range(SAMPLE_RATE):
            is_sampled = self._sampled[rows]
            positions[active[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            symbols, ranks = self._transform.symbol_and_rank(rows[~is_sampled])
            rows = self._first_row[symbols] + ranks
            active = active[~is_sampled]
        return positions


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling on tied suffixes. The text must end with a unique 0 sentinel."""
    size = len(text)
    symbol_bits = max(int(text.max()).bit_length(), 8)
    depth = 63 // symbol_bits
    keys = np.zeros(size, np.int64)
    padded = np.pad(text, (0, depth))
    for offset in range(depth):
        keys = keys << symbol_bits | padded[offset : offset + size]

    suffix_array = np.arange(size)
    ranks = np.zeros(size, np.int64)
    rows = np.arange(size)
    while len(rows):
        sort_order = np.argsort(keys)
        suffix_array[rows] = suffixes = suffix_array[rows][sort_order]
        run_starts, run_lengths = find_runs(keys[sort_order])
        ranks[suffixes] = np.repeat(rows[run_starts], run_lengths)
        is_tied = np.repeat(run_lengths > 1, run_lengths)
        rows, suffixes = rows[is_tied], suffixes[is_tied]
        keys = ranks[suffixes] * size + ranks[suffixes + depth]
        depth = 2 * depth
    return suffix_array
