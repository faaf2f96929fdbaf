"""Find window runs whose hash occurs more than once in a corpus.

A run is a short sequence of consecutive windows in a block. Each block pre-aggregates its counts by hash, so even
a hot key covering a third of the corpus sends only one record per block to its bucket.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ordermill.llm.arrays import concat_ranges, mark_run_starts, find_runs
from ordermill.llm.parcels import pack_records, apply_by_address, unpack_records

# ``name`` is the hash and ``seen`` its occurrence count; ``variant`` distinguishes different texts with the same hash.
WINDOW_RUN_DTYPE = np.dtype(
    [
        ("name", "u8"),
        ("start", "u4"),
        ("windows", "u1"),
        ("seen", "u4"),
        ("variant", "u4"),
    ]
)
# ``variants`` estimates the number of distinct texts with the hash. It is set on only one run per hash and block.
SHARED_RUN_DTYPE = np.dtype([("start", "u4"), ("windows", "u1"), ("variants", "f4")])

CHUNK_SIZE = 1 << 15


def iter_position_chunks(is_start: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the mask's true positions as (chunk start, relative offsets), in chunks that fit the CPU cache."""
    for chunk_start in range(0, len(is_start), CHUNK_SIZE):
        offsets = np.flatnonzero(is_start[chunk_start : chunk_start + CHUNK_SIZE])
        if len(offsets):
            yield chunk_start, offsets


def group_window_runs(
    starts: np.ndarray, hashes: np.ndarray, max_run_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return runs of up to ``max_run_length`` consecutive windows with the same hash, and each run's first index."""
    first_indices, lengths = find_runs(hashes, starts - np.arange(len(starts)))
    split_counts = -(-lengths // max_run_length)
    first_indices = np.repeat(
        first_indices, split_counts
    ) + max_run_length * concat_ranges(0, split_counts)
    runs = np.zeros(len(first_indices), WINDOW_RUN_DTYPE)
    runs["name"], runs["start"], runs["seen"] = (
        hashes[first_indices],
        starts[first_indices],
        1,
    )
    runs["windows"] = np.diff(first_indices, append=len(starts))
    return runs, first_indices


def pack_run_counts(
    runs: np.ndarray, partition_keys: np.ndarray, block_id: int, num_buckets: int
) -> pa.Table:
    """Pack runs for the shuffle, routing one run per hash to its partition key's bucket with the block-level count.

    The remaining runs are known duplicates. They go to bucket ``block_id``, which passes them through.
    """
    order = np.argsort(runs["name"])
    group_starts, _ = find_runs(runs["name"][order])
    counted_runs = runs.copy()
    counted_runs["seen"] = 0
    counted_runs["seen"][order[group_starts]] = np.add.reduceat(
        runs["seen"][order], group_starts
    )
    return pack_records(
        counted_runs,
        np.where(counted_runs["seen"] > 0, partition_keys % num_buckets, block_id),
        block_id,
    )


def find_shared_runs(run_counts: DataFrame) -> DataFrame:
    """Return runs whose hash occurs more than once, as ``SHARED_RUN_DTYPE`` packets addressed to their source blocks."""
    return apply_by_address(run_counts, _find_shared_in_bucket)


def _find_shared_in_bucket(parcels: pa.Table) -> pa.Table:
    runs, block_ids = unpack_records(parcels, WINDOW_RUN_DTYPE)
    counted_indices = np.flatnonzero(runs["seen"])
    counted_indices = counted_indices[
        np.lexsort([runs["variant"][counted_indices], runs["name"][counted_indices]])
    ]
    hashes = runs["name"][counted_indices]
    group_starts, block_counts = find_runs(hashes)
    total_counts = np.add.reduceat(
        runs["seen"][counted_indices], group_starts, dtype=np.int64
    )
    variant_counts = np.add.reduceat(
        mark_run_starts(hashes, runs["variant"][counted_indices]),
        group_starts,
        dtype=np.int64,
    )

    results = np.zeros(len(runs), SHARED_RUN_DTYPE)
    results["start"], results["windows"] = runs["start"], runs["windows"]
    results["variants"][counted_indices] = np.repeat(
        total_counts * (variant_counts / block_counts), block_counts
    )
    is_shared = np.ones(len(runs), bool)
    is_shared[counted_indices] = np.repeat(total_counts > 1, block_counts)
    return pack_records(results[is_shared], block_ids[is_shared])
