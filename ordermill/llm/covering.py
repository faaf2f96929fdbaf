"""Hamming-distance self-join of 64-bit fingerprints using anchor points (Afrati et al., "Fuzzy joins", 2012).

The anchors are the 4096 codewords of the binary Golay code, applied to the lowest 23 bits. The code is perfect:
every fingerprint is within 3 bits of exactly one anchor, its primary anchor. Each fingerprint is replicated to all
anchors within that covering radius plus the threshold (about 71 for a threshold of 3), which include the primary
anchor of each of its neighbors. Each anchor then probes its primary fingerprints with all the replicas it receives.

If 4096 anchors would be overloaded, the code is also applied to the next 23 bits, giving 16 million anchors. Any
anchor that is still skewed is split into a grid of tiles. Neither step changes which matches are found.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.arrays import hash_pair, slice_by_size, concat_ranges, count_values
from ordermill.llm.parcels import (
    PACKET_SCHEMA,
    compute_bucket_count,
    pack_records,
    apply_by_address,
    unpack_records,
)

# The [23, 12] Golay code: generator polynomial, length, dimension and covering radius.
GENERATOR = 0b110001110101
CODE_BITS = 23
MESSAGE_BITS = 12
RADIUS = 3
CHECK_BITS = CODE_BITS - MESSAGE_BITS

REPLICA_DTYPE = np.dtype([("fingerprint", "u8"), ("tile", "u8"), ("at_home", "?")])
ANCHOR_LOAD = 500_000
PAIR_BATCH_SIZE = 1 << 20
# A full anchor allows one primary per this many replicas. With more (e.g. near-duplicates), it is split at a lower load.
PROBES_PER_PRIMARY = 64


class GolayCover:
    """Anchors for matching within Hamming distance ``threshold``, from the direct sum of ``num_codes`` Golay codes."""

    def __init__(self, num_codes: int, threshold: int):
        self.codes, self.threshold = num_codes, threshold
        messages = np.arange(1 << MESSAGE_BITS, dtype=np.uint32) << CHECK_BITS
        self._checks = messages.copy()
        for shift in reversed(range(MESSAGE_BITS)):
            self._checks ^= (self._checks >> (CHECK_BITS + shift)) * (
                GENERATOR << shift
            )

        # Lookup tables by syndrome: messages of in-range codewords, nearest first, and their distance beyond the radius.
        distances = np.bitwise_count(
            np.arange(1 << CHECK_BITS, dtype=np.uint32)[:, None]
            ^ (messages | self._checks)
        )
        self._within = np.stack(
            [
                (distances <= RADIUS + slack).sum(axis=1)
                for slack in range(threshold + 1)
            ],
            axis=1,
        )
        self._nearest = np.argsort(distances, axis=1, kind="stable")[
            :, : self._within.max()
        ].astype(np.uint16)
        self._excess = (
            np.maximum(np.take_along_axis(distances, self._nearest, axis=1), RADIUS)
            - RADIUS
        )

    def replication(self) -> float:
        """Estimate the replication factor: the mean number of anchors per fingerprint."""
        return len(self.anchors(hash_pair(np.arange(256, dtype=np.uint64), 1))[0]) / 256

    def anchors(
        self, fingerprints: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (fingerprint index, anchor, is-primary flag) for every anchor that could be a neighbor's primary."""
        source_indices = np.arange(len(fingerprints))
        anchors = np.zeros(len(source_indices), np.int64)
        slack = np.full(len(source_indices), self.threshold)
        for code_index in range(self.codes):
            words = (fingerprints[source_indices] >> (CODE_BITS * code_index)).view(
                np.int64
            ) % (1 << CODE_BITS)
            messages, check_bits = np.divmod(words, 1 << CHECK_BITS)
            syndromes = check_bits ^ self._checks[messages]
            counts = self._within[syndromes, slack]
            lookup_indices = np.repeat(syndromes, counts), concat_ranges(0, counts)
            anchors = (
                np.repeat(anchors << MESSAGE_BITS | messages, counts)
                ^ self._nearest[lookup_indices]
            )
            source_indices = np.repeat(source_indices, counts)
            slack = np.repeat(slack, counts) - self._excess[lookup_indices]
        return source_indices, anchors, slack == self.threshold


def find_spanning_edges(
    fingerprints: DataFrame, threshold: int, anchor_load: int = ANCHOR_LOAD
) -> DataFrame:
    """Return (``node``, ``root``) edges spanning the connected components of the near-duplicate fingerprint graph.

    ``fingerprints`` must be materialized, with distinct values in the bigint column ``fingerprint``. Each bucket of
    anchors returns a spanning forest of its matches, which avoids emitting every pair of a large component. A task
    compares about ``anchor_load`` replicas at a time.
    """
    num_fingerprints = fingerprints.count()
    cover = GolayCover(1, threshold)
    if num_fingerprints * cover.replication() > anchor_load << MESSAGE_BITS:
        cover = GolayCover(2, threshold)
    buckets = compute_bucket_count(
        fingerprints.sparkSession,
        math.ceil(num_fingerprints * cover.replication()),
        anchor_load,
    )
    repartitioned = fingerprints.select("fingerprint").repartition(
        buckets, "fingerprint"
    )
    may_be_skewed = num_fingerprints * math.sqrt(PROBES_PER_PRIMARY) > anchor_load
    tilings = (
        _plan_skew_grids(repartitioned, cover, anchor_load)
        if may_be_skewed
        else np.zeros((2, 0), np.int64)
    )
    replicas = repartitioned.mapInArrow(
        partial(_replicate, cover, tilings, buckets), PACKET_SCHEMA
    )
    return apply_by_address(
        replicas, partial(_find_bucket_edges, threshold), "node bigint, root bigint"
    )


def _iter_anchor_replicas(
    cover: GolayCover, batches: Iterator[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    chunk_size = math.ceil(PAIR_BATCH_SIZE / cover.replication())
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            fingerprints = (
                batch["fingerprint"][start : start + chunk_size]
                .to_numpy()
                .view(np.uint64)
            )
            source_indices, anchors, is_primary = cover.anchors(fingerprints)
            yield np.rec.fromarrays(
                [fingerprints[source_indices], anchors, is_primary], REPLICA_DTYPE
            ).view(np.ndarray)


def _plan_skew_grids(
    fingerprints: DataFrame, cover: GolayCover, anchor_load: int
) -> np.ndarray:
    """Return the sorted skewed anchors and their grid side lengths. The result size is bounded by the anchor count."""

    def count_replicas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for replicas in _iter_anchor_replicas(cover, batches):
            packed_keys, counts = count_values(
                2 * replicas["tile"].astype(np.int64) + replicas["at_home"]
            )
            yield pa.record_batch(
                [packed_keys // 2, counts, packed_keys % 2 * counts],
                ["anchor", "visits", "homes"],
            )

    replica_counts = fingerprints.mapInArrow(
        count_replicas, "anchor bigint, visits bigint, homes bigint"
    )
    load = F.greatest(
        F.sum("visits"),
        F.sqrt(F.sum("visits")) * F.sqrt(PROBES_PER_PRIMARY * F.sum("homes")),
    )
    grid_sides = replica_counts.groupBy("anchor").agg(
        F.ceil(load / anchor_load).alias("side")
    )
    skewed_anchors = grid_sides.filter(F.col("side") > 1).toArrow().sort_by("anchor")
    return np.stack([column.to_numpy() for column in skewed_anchors.columns])


def _replicate(
    cover: GolayCover,
    tilings: np.ndarray,
    buckets: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield bucketed replicas. In a skew grid, copy each primary across one row and every replica down one column."""
    skewed_anchors, grid_sides = tilings
    for replicas in _iter_anchor_replicas(cover, batches):
        is_skewed = np.isin(replicas["tile"].astype(np.int64), skewed_anchors)
        skewed_replicas = replicas[is_skewed]
        yield from _partition_replicas(replicas[~is_skewed], buckets)
        sides = grid_sides[
            np.searchsorted(skewed_anchors, skewed_replicas["tile"].astype(np.int64))
        ]
        for chunk in slice_by_size(sides, PAIR_BATCH_SIZE):
            side = np.repeat(sides[chunk], sides[chunk]).view(np.uint64)
            copy_index = concat_ranges(0, sides[chunk]).view(np.uint64)
            column_replicas = np.repeat(skewed_replicas[chunk], sides[chunk])
            row_replicas = np.repeat(skewed_replicas[chunk], sides[chunk])
            salt = hash_pair(column_replicas["fingerprint"], 0) % side
            column_replicas["tile"] |= (copy_index * side + salt) << (2 * MESSAGE_BITS)
            row_replicas["tile"] |= (salt * side + copy_index) << (2 * MESSAGE_BITS)
            column_replicas["at_home"] = False
            yield from _partition_replicas(
                np.concatenate(
                    [column_replicas, row_replicas[row_replicas["at_home"]]]
                ),
                buckets,
            )


def _partition_replicas(replicas: np.ndarray, buckets: int) -> list[pa.RecordBatch]:
    return pack_records(replicas, hash_pair(replicas["tile"], 0) % buckets).to_batches()


def _find_bucket_edges(threshold: int, parcels: pa.Table) -> pa.Table:
    """Return spanning edges. Per anchor, only pairs equal on one of ``threshold + 1`` interleaved bit bands can match."""
    replicas, _ = unpack_records(parcels, REPLICA_DTYPE)
    fingerprints = replicas["fingerprint"].copy()
    primary_indices = np.flatnonzero(replicas["at_home"])
    nodes, node_indices = np.unique(fingerprints.view(np.int64), return_inverse=True)
    roots = np.arange(len(nodes))
    for band in range(threshold + 1):
        band_keys = hash_pair(
            replicas["tile"],
            fingerprints & sum(1 << bit for bit in range(band, 64, threshold + 1)),
        )
        order = np.argsort(band_keys)
        low, high = (
            np.searchsorted(band_keys[order], band_keys[primary_indices], side)
            for side in ("left", "right")
        )
        for chunk in slice_by_size(high - low, PAIR_BATCH_SIZE):
            counts = high[chunk] - low[chunk]
            primaries = np.repeat(primary_indices[chunk], counts)
            probes = order[concat_ranges(low[chunk], counts)]
            is_match = (
                np.bitwise_count(fingerprints[primaries] ^ fingerprints[probes])
                <= threshold
            )
            _union_trees(
                roots, node_indices[primaries[is_match]], node_indices[probes[is_match]]
            )
    is_non_root = roots != np.arange(len(nodes))
    return pa.table({"node": nodes[is_non_root], "root": nodes[roots[is_non_root]]})


def _union_trees(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's trees in place, compressing paths so every node points to the smallest node in its tree."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
