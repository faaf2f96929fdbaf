"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), vectorised across all groups with NumPy.

Multikey quicksort orders the suffixes by their leading bytes. Groups that are still tied at the shallow depth have
long common prefixes, which quicksort would rescan repeatedly. Each of these groups is sorted with a blind trie,
which inspects only the bits where its suffixes branch.
"""

from typing import NamedTuple

import numpy as np

from ordermill.llm.arrays import read_uint64_windows, leading_bytes, find_runs

SHALLOW_BYTES = 24
NO_DIFFERENCE = np.iinfo(np.int64).max


class Suffixes(NamedTuple):
    """Suffixes of one byte array, each truncated to its own length."""

    numbers: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    def key(self, indices: np.ndarray, depth: np.ndarray | int) -> np.ndarray:
        """Return each suffix's sort key: up to eight bytes starting at ``depth``."""
        return leading_bytes(
            self.numbers[self.starts[indices] + depth], self.lengths[indices] - depth
        )

    def bit(self, indices: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the bit at the given position of each suffix."""
        byte = (self.numbers[self.starts[indices] + (positions >> 3)] >> 56).astype(
            np.int64
        )
        return byte >> (7 - (positions & 7)) & 1

    def first_difference(
        self, indices: np.ndarray, other_indices: np.ndarray, depth: int
    ) -> np.ndarray:
        """Return the position of the first differing bit of each suffix pair, comparing from byte ``depth``."""
        positions = np.full(len(indices), NO_DIFFERENCE)
        pairs = np.arange(len(indices))
        while len(pairs):
            remaining = self.lengths[indices[pairs]] - depth
            xor = self.key(indices[pairs], depth) ^ self.key(
                other_indices[pairs], depth
            )
            differs = xor != 0
            positions[pairs[differs]] = 8 * (
                depth + np.minimum(remaining[differs], 8)
            ) - _bit_length(xor[differs])
            pairs = pairs[~differs & (remaining > 8)]
            depth = depth + 8
        return positions


def suffix_ranks(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, buckets: np.ndarray
) -> np.ndarray:
    """Return each suffix's rank, ordered by bucket and then by bytes. Equal suffixes share the minimum rank.

    The suffixes in a bucket must be contiguous and truncated to the same length.
    """
    suffixes = Suffixes(read_uint64_windows(data), starts, lengths)
    ranks = np.repeat(*find_runs(buckets))
    tied_indices = _multikey_quicksort(suffixes, ranks)
    if len(tied_indices):
        tries = BlindTries(
            Suffixes(suffixes.numbers, starts[tied_indices], lengths[tied_indices]),
            ranks[tied_indices],
        )
        ranks[tied_indices] += tries.smaller_in_group()
    return ranks


def _multikey_quicksort(suffixes: Suffixes, ranks: np.ndarray) -> np.ndarray:
    """Refine ``ranks`` in place by three-way partitioning and return the indices still tied, grouped by rank."""
    indices = np.arange(len(ranks))
    depths = np.zeros(len(ranks), np.int64)
    deep_indices = [indices[:0]]
    while len(indices):
        run_starts, run_lengths = find_runs(ranks[indices])
        keys = suffixes.key(indices, depths)
        low = keys[run_starts]
        middle = keys[run_starts + run_lengths // 2]
        high = keys[run_starts + run_lengths - 1]
        pivots = np.repeat(
            np.clip(middle, np.minimum(low, high), np.maximum(low, high)), run_lengths
        )
        sides = (keys >= pivots).view(np.uint8) + (keys > pivots)
        partition_ids = np.repeat(3 * np.arange(len(run_starts)), run_lengths) + sides
        counts = np.bincount(partition_ids, minlength=3 * len(run_starts))
        ranks[indices] += (np.cumsum(counts) - counts - np.repeat(run_starts, 3))[
            partition_ids
        ]

        depths += 8 * (sides == 1)
        is_tied = (counts[partition_ids] > 1) & (depths < suffixes.lengths[indices])
        deep_indices.append(indices[is_tied & (depths >= SHALLOW_BYTES)])
        active = np.flatnonzero(is_tied & (depths < SHALLOW_BYTES))
        active = active[np.argsort(sides[active], kind="stable")]
        indices, depths = indices[active], depths[active]
    return np.concatenate(deep_indices)


class BlindTries:
    """A binary blind trie for each group of suffixes: a node stores only the position of the bit it branches on.

    Inserting suffix i creates node i, whose children are ``links[2 * i]`` and ``links[2 * i + 1]``. Root links are
    stored after the child links. A link to the leaf of suffix i is encoded as ``~i``.
    """

    def __init__(self, suffixes: Suffixes, groups: np.ndarray):
        size = len(groups)
        run_starts, run_lengths = find_runs(groups)
        self._suffixes = suffixes
        self._roots = np.repeat(2 * size + np.arange(len(run_starts)), run_lengths)
        self._links = np.concatenate([np.zeros(2 * size, np.int64), ~run_starts])
        self._branch_bits = np.zeros(size, np.int64)
        pending = np.delete(np.arange(size), run_starts)
        while len(pending):
            pending = self._insert(pending)

    def smaller_in_group(self) -> np.ndarray:
        """Return each suffix's rank within its group: the number of strictly smaller suffixes."""
        ranks, left_counts = np.zeros((2, len(self._roots)), np.int64)
        indices = np.arange(len(self._roots))
        nodes = self._links[self._roots]
        while (is_internal := nodes >= 0).any():
            indices = indices[is_internal]
            nodes = nodes[is_internal]
            sides = self._suffixes.bit(indices, self._branch_bits[nodes])
            np.add.at(left_counts, nodes, 1 - sides)
            ranks[indices] += sides * left_counts[nodes]
            nodes = self._links[2 * nodes + sides]
        return ranks

    def _insert(self, indices: np.ndarray) -> np.ndarray:
        """Compare each suffix with its candidate leaf, insert at most one per edge, and return those still pending."""
        leaves = ~self._links[
            self._descend(indices, np.full(len(indices), NO_DIFFERENCE))
        ]
        diff_bits = self._suffixes.first_difference(indices, leaves, SHALLOW_BYTES)
        indices = indices[diff_bits != NO_DIFFERENCE]
        diff_bits = diff_bits[diff_bits != NO_DIFFERENCE]
        edges, selected = np.unique(
            self._descend(indices, diff_bits), return_index=True
        )
        new_nodes = indices[selected]
        sides = self._suffixes.bit(indices[selected], diff_bits[selected])
        self._branch_bits[new_nodes] = diff_bits[selected]
        self._links[2 * new_nodes + sides], self._links[2 * new_nodes + 1 - sides] = (
            ~new_nodes,
            self._links[edges],
        )
        self._links[edges] = new_nodes
        return np.delete(indices, selected)

    def _descend(self, indices: np.ndarray, bit_limits: np.ndarray) -> np.ndarray:
        """Return the first edge on each suffix's path to a leaf or to a node branching at or after its bit limit."""
        edges = self._roots[indices]
        active = np.arange(len(indices))
        while len(active):
            nodes = self._links[edges[active]]
            can_descend = (nodes >= 0) & (self._branch_bits[nodes] < bit_limits[active])
            active = active[can_descend]
            nodes = nodes[can_descend]
            edges[active] = 2 * nodes + self._suffixes.bit(
                indices[active], self._branch_bits[nodes]
            )
        return edges


def _bit_length(values: np.ndarray) -> np.ndarray:
    for shift in (1, 2, 4, 8, 16, 32):
        values = values | values >> shift
    return np.bitwise_count(values)
