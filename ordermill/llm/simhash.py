"""Near-duplicate detection using SimHash (Charikar, 2002).

Fingerprints are deduplicated first, so exact copies add no matching cost. Edges between distinct fingerprints are
found using anchor points, and groups are then computed with distributed connected components.
"""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ordermill.llm.arrays import concat_ranges, find_runs
from ordermill.llm.covering import ANCHOR_LOAD, find_spanning_edges
from ordermill.llm.frames import (
    PassthroughColumns,
    Columns,
    digest,
    add_computed_columns,
)
from ordermill.llm.texts import Texts
from ordermill.operators.components import connected_components
from ordermill.operators.joins import lookup
from ordermill.operators.skew import salted_lookup
from ordermill.operators.versions import top_n_per_key
from ordermill.storage import Scratch, materialize

HASH_SEED = 42
SHINGLE_BATCH_SIZE = 1 << 15


def group_near_duplicates(
    docs: DataFrame,
    shingle: int = 3,
    max_distance: int = 3,
    anchor_load: int = ANCHOR_LOAD,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` (a bigint) and ``component_id`` (the smallest id in its group).

    Texts are ASCII-lowercased and split on ASCII whitespace. A fingerprint bit is set if it is set in the XXH64 hash
    of more than half the shingles; a text shorter than ``shingle`` words is a single shingle. Fingerprints within
    Hamming distance ``max_distance`` are connected, and each connected component forms a group.

    Null or blank texts have fingerprint 0, which is matched like any other, and texts are never truncated.
    Duplicate rows are preserved. Null ids are skipped when choosing ``component_id``, so it is null only if every
    id in the group is null. Other columns are ignored, and empty input returns an empty result.
    """
    members_df = _fingerprint_docs(docs, F.col("doc_id"), shingle)
    fingerprints_df = _group_fingerprints(members_df, max_distance, anchor_load)
    component_ids_df = fingerprints_df.groupBy("root").agg(
        F.min("member").alias("component_id")
    )
    labels_df = salted_lookup(fingerprints_df, component_ids_df, "root").select(
        "fingerprint", "component_id"
    )
    return salted_lookup(
        members_df.withColumnRenamed("member", "doc_id"), labels_df, "fingerprint"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per ``group_near_duplicates`` group, with its columns unchanged.

    The row with the smallest id is kept (nulls last). Ties are broken by a hash of the text, then by the other
    columns. Rows with the same id and text are deduplicated map-side, so exact copies cannot skew the shuffle.
    """
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    dedup_key = digest("doc_id", "text").alias("identity")
    members_df = _fingerprint_docs(
        passthrough.docs,
        F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", dedup_key),
        shingle,
    )
    groups = _group_fingerprints(members_df, max_distance, ANCHOR_LOAD).groupBy("root")
    canonical_keys_df = groups.agg(F.min("member")["identity"].alias("identity"))
    deduped_df = top_n_per_key(
        passthrough.docs.select("*", dedup_key),
        "identity",
        [passthrough.tie_order()],
        1,
    )
    # Use an inner join: Spark would push a semi join below the deduplication, where it would process every duplicate.
    return passthrough.restore(deduped_df.join(canonical_keys_df, "identity"))


def _fingerprint_docs(docs: DataFrame, member_key: Column, shingle: int) -> DataFrame:
    if shingle < 1:
        raise ValueError("shingle must be positive")
    texts_df = docs.select(member_key.alias("member"), "text")
    return materialize(
        add_computed_columns(
            texts_df, partial(_compute_fingerprints, shingle), "fingerprint bigint"
        ).drop("text")
    )


def _group_fingerprints(
    members_df: DataFrame, max_distance: int, anchor_load: int
) -> DataFrame:
    """Return each distinct ``fingerprint`` with its smallest ``member`` and its component's ``root`` fingerprint."""
    with Scratch(members_df.sparkSession) as scratch:
        distinct_df = scratch.store(
            members_df.groupBy("fingerprint").agg(F.min("member").alias("member"))
        )
        roots_df = connected_components(
            find_spanning_edges(distinct_df, max_distance, anchor_load), scratch
        )
        joined_df = lookup(
            distinct_df,
            roots_df.withColumnRenamed("node", "fingerprint"),
            "fingerprint",
        )
        return materialize(
            joined_df.withColumn("root", F.coalesce("root", "fingerprint"))
        )


def _compute_fingerprints(shingle: int, batch: pa.RecordBatch) -> Columns:
    texts = Texts.of(Texts.of(batch["text"]).lowered().words().joined())
    words = texts.words()
    word_counts = np.diff(words.bounds)
    shingle_counts = np.maximum(word_counts - shingle + 1, word_counts > 0)
    doc_indices = np.repeat(np.arange(len(word_counts)), shingle_counts)
    first_words = concat_ranges(words.bounds[:-1], shingle_counts)
    starts = words.starts[first_words]
    ends = words.ends[first_words + np.minimum(word_counts, shingle)[doc_indices] - 1]

    bit_counts = np.zeros((len(word_counts), 64), np.int64)
    for offset in range(0, len(doc_indices), SHINGLE_BATCH_SIZE):
        chunk = slice(offset, offset + SHINGLE_BATCH_SIZE)
        shingle_bytes = map(
            texts.content.__getitem__,
            map(slice, starts[chunk].tolist(), ends[chunk].tolist()),
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, shingle_bytes, repeat(HASH_SEED)), "<u8"
        )
        bits = (
            np.unpackbits(hashes.view(np.uint8), bitorder="little")
            .astype(np.uint16)
            .reshape(-1, 64)
        )
        run_starts, _ = find_runs(doc_indices[chunk])
        # Sum four 16-bit counters at a time by viewing them as one 64-bit integer.
        bit_counts[doc_indices[chunk][run_starts]] += np.add.reduceat(
            bits.view(np.uint64), run_starts
        ).view(np.uint16)
    return [
        np.packbits(2 * bit_counts > shingle_counts[:, None], bitorder="little").view(
            "<i8"
        )
    ]
