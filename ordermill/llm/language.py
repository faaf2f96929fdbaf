"""Language identification by nearest centroid.

Each text is a unit vector of TF-IDF weights over its hashed character 1-, 2- and 3-grams. Spherical k-means fits
several centroids per language to cover different scripts, registers and text lengths. A text is assigned the
language of the centroid with the highest cosine similarity, and is rejected as an outlier if it is much further
from that centroid than the language's training texts are.
"""

import unicodedata
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.llm.arrays import lengths_to_offsets, find_runs, count_values
from ordermill.llm.frames import (
    PassthroughColumns,
    Columns,
    ddl_to_arrow_schema,
    build_arrow_table,
    create_local_dataframe,
    iter_text_slices,
    add_computed_columns,
)

UNDETERMINED = "und"
FEATURE_BITS = 15
NUM_FEATURES = 1 << FEATURE_BITS
# The 32-bit multiplier for Fibonacci hashing.
HASH_MULTIPLIER = np.uint32(0x9E3779B1)
SPACE = ord(" ")

MAX_CENTROIDS = 1024
TEXTS_PER_CENTROID = 10
CLUSTERING_ITERATIONS = 8
# The rejection threshold is OUTLIER_MARGIN times the OUTLIER_SHARE quantile of a language's training similarities.
OUTLIER_SHARE, OUTLIER_MARGIN = 0.01, 0.75

CENTROID_SCHEMA = "lang string, centroid array<float>, least_cosine double"
PREDICTION_SCHEMA = (
    "nearest_lang string, score double, rejected boolean, language string"
)


class LanguageModel(NamedTuple):
    """IDF weights and centroids, with each centroid's language and minimum accepted cosine similarity."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    least_cosines: np.ndarray


class SparseVectors(NamedTuple):
    """Sparse vectors in COO format: ``weights[i]`` is the value of feature ``features[i]`` in text ``owners[i]``."""

    count: int
    owners: np.ndarray
    features: np.ndarray
    weights: np.ndarray

    def cosines(self, centroids: np.ndarray) -> np.ndarray:
        """Return the dot product of every vector with every centroid (cosine similarity for unit vectors)."""
        products, (run_starts, _) = np.zeros((self.count, len(centroids))), find_runs(
            self.owners
        )
        for idx, centroid in enumerate(centroids):
            products[self.owners[run_starts], idx] = np.add.reduceat(
                centroid[self.features] * self.weights, run_starts
            )
        return products


def fit_language_model(
    docs: DataFrame, num_centroids: int = 4, sample_texts: int = 1000, seed: int = 0
) -> LanguageModel:
    """Fit a model on the rows with a non-null ``lang`` and a letter in ``text``; no other column is read.

    Document frequencies are counted over all those rows. Up to ``num_centroids`` centroids per language are then
    fitted independently, on a deduplicated, hash-based sample of at most ``sample_texts`` untruncated texts. The
    model takes 128 KB per centroid, and fitting fails if it would need more than ``MAX_CENTROIDS``. If there are no
    usable rows, the model contains no languages.
    """
    labelled = (
        docs.select("text", F.col("lang").cast("string"))
        .dropna()
        .filter(F.col("text").rlike(r"\p{L}"))
    )
    hashed = labelled.withColumn(
        "draw", F.shiftrightunsigned(F.xxhash64("text", F.lit(seed)), 11) / 2.0**53
    )
    lang_counts = (
        hashed.groupBy("lang")
        .agg(F.count("*"), F.count_distinct("draw"))
        .take(MAX_CENTROIDS + 1)
    )
    if len(lang_counts) * num_centroids > MAX_CENTROIDS:
        raise ValueError(
            f"These languages would need more than {MAX_CENTROIDS} centroids"
        )
    idf = _compute_idf(labelled, sum(num_rows for _, num_rows, _ in lang_counts))

    rates = (
        (lang, 2 * sample_texts / num_distinct) for lang, _, num_distinct in lang_counts
    )
    with_rates = hashed.join(
        F.broadcast(
            create_local_dataframe(docs.sparkSession, rates, "lang string, rate double")
        ),
        "lang",
    )
    candidates = (
        with_rates.filter(F.col("draw") < F.col("rate"))
        .select("lang", "draw", "text")
        .distinct()
    )
    ranked = candidates.withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy("draw", "text"))
    )
    fit = partial(
        _fit_language, idf, num_centroids, seed, ddl_to_arrow_schema(CENTROID_SCHEMA)
    )
    fitted = (
        ranked.filter(F.col("rank") <= sample_texts)
        .groupBy("lang")
        .applyInArrow(lambda group: fit(group), CENTROID_SCHEMA)
    )

    table = fitted.toArrow().sort_by("lang")
    centroid_matrix = (
        pc.list_flatten(table["centroid"]).to_numpy().reshape(-1, NUM_FEATURES)
    )
    return LanguageModel(
        idf,
        centroid_matrix,
        table["lang"].to_pylist(),
        table["least_cosine"].to_numpy(),
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``nearest_lang``, ``score`` (its cosine similarity), ``rejected`` and ``language`` (``und`` if rejected).

    Only ``text`` is read, untruncated and row by row, so other nulls and duplicate rows pass through. If the text is
    null or has no letters, or the model has no languages, the row is rejected as ``und`` with score 0. Ties go to
    the language that sorts first. The new columns replace any of the same name; empty input returns an empty result.
    """
    passthrough = PassthroughColumns(docs, "text")
    predictions = add_computed_columns(
        passthrough.docs, partial(_predict, model), PREDICTION_SCHEMA
    )
    return passthrough.restore(
        predictions, "nearest_lang", "score", "rejected", "language"
    )


def _count_ngrams(texts: pa.Array) -> SparseVectors:
    """Count each text's hashed character n-grams within word boundaries. Texts without letters have none."""
    padded = [f" {text or ''} " for text in pc.utf8_lower(texts).to_pylist()]
    lengths = np.array([len(text) for text in padded])
    codepoints = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4").astype(
        np.intp
    )
    unique_codepoints = np.flatnonzero(np.bincount(codepoints))
    categories = np.zeros(unique_codepoints[-1] + 1, "U1")
    categories[unique_codepoints] = [
        unicodedata.category(chr(codepoint))[0] for codepoint in unique_codepoints
    ]
    has_letter = np.logical_or.reduceat(
        (categories == "L")[codepoints], lengths_to_offsets(lengths)[:-1]
    )
    letters = np.where(
        np.isin(categories, ["L", "M"]), np.arange(len(categories)), SPACE
    ).astype(np.uint32)[codepoints]

    in_word = (letters != SPACE) & np.repeat(has_letter, lengths)
    doc_prefixes = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << FEATURE_BITS, lengths
    )
    keys = []
    hashes = np.zeros(len(letters) + 1, np.uint32)
    for offset, ngram_mask in enumerate(
        (in_word, in_word[:-1] | in_word[1:], in_word[1:-1])
    ):
        hashes = ((hashes ^ hashes >> 15)[:-1] + letters[offset:]) * HASH_MULTIPLIER
        keys.append(
            (doc_prefixes[offset:] | hashes >> (32 - FEATURE_BITS)).compress(ngram_mask)
        )
    unique_keys, counts = count_values(np.concatenate(keys))
    return SparseVectors(
        len(texts),
        *np.divmod(unique_keys.astype(np.intp), NUM_FEATURES),
        counts.astype(np.float32),
    )


def _compute_tf_idf(texts: pa.Array, idf: np.ndarray) -> SparseVectors:
    counts = _count_ngrams(texts)
    weights = (1 + np.log(counts.weights)) * idf[counts.features]
    run_starts, run_lengths = find_runs(counts.owners)
    return counts._replace(
        weights=weights
        / np.repeat(np.sqrt(np.add.reduceat(weights**2, run_starts)), run_lengths)
    )


def _compute_idf(docs: DataFrame, num_docs: int) -> np.ndarray:
    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(NUM_FEATURES, np.int64)
        for batch in iter_text_slices(batches):
            doc_freqs += np.bincount(
                _count_ngrams(batch["text"]).features, minlength=NUM_FEATURES
            )
        yield pa.record_batch(
            [np.flatnonzero(doc_freqs), doc_freqs[doc_freqs > 0]], ["feature", "docs"]
        )

    totals = (
        docs.select("text")
        .mapInArrow(count_doc_freqs, "feature bigint, docs bigint")
        .groupBy("feature")
        .sum("docs")
    )
    features, doc_freqs = (column.to_numpy() for column in totals.toArrow().columns)
    return (
        1
        + np.log((1 + num_docs) / (1 + np.bincount(features, doc_freqs, NUM_FEATURES)))
    ).astype(np.float32)


def _fit_language(
    idf: np.ndarray, clusters: int, seed: int, schema: pa.Schema, sample: pa.Table
) -> pa.Table:
    chunks = [
        _compute_tf_idf(batch["text"], idf)
        for batch in iter_text_slices(sample.sort_by("rank").to_batches())
    ]
    offsets = lengths_to_offsets(np.array([chunk.count for chunk in chunks]))
    shifted = (
        (chunk.owners + offset, chunk.features, chunk.weights)
        for chunk, offset in zip(chunks, offsets)
    )
    vectors = SparseVectors(len(sample), *map(np.concatenate, zip(*shifted)))

    centroids = _fit_spherical_kmeans(
        vectors, min(clusters, 1 + len(sample) // TEXTS_PER_CENTROID), seed
    )
    threshold = OUTLIER_MARGIN * np.quantile(
        vectors.cosines(centroids).max(axis=1), OUTLIER_SHARE
    )
    return build_arrow_table(
        [
            sample["lang"][: len(centroids)],
            list(centroids),
            np.full(len(centroids), threshold),
        ],
        schema,
    )


def _fit_spherical_kmeans(
    vectors: SparseVectors, clusters: int, seed: int
) -> np.ndarray:
    """Cluster by cosine similarity from a random initial assignment. Empty clusters are dropped."""
    labels = np.random.default_rng(seed).permutation(vectors.count) % clusters
    for _ in range(CLUSTERING_ITERATIONS):
        sums = np.bincount(
            labels[vectors.owners] * NUM_FEATURES + vectors.features,
            vectors.weights,
            clusters * NUM_FEATURES,
        )
        sums = sums.reshape(clusters, NUM_FEATURES)[np.unique(labels)]
        centroids = (
            sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
        ).astype(np.float32)
        labels = vectors.cosines(centroids).argmax(axis=1)
    return centroids


def _predict(model: LanguageModel, batch: pa.RecordBatch) -> Columns:
    vectors = _compute_tf_idf(batch["text"], model.idf)
    # Column 0 is the "undetermined" fallback. Any centroid outscores it as long as the text contains a letter.
    cosines = np.pad(vectors.cosines(model.centroids), ((0, 0), (1, 0)))
    cosines[vectors.owners, 0] = -1
    nearest = cosines.argmax(axis=1)
    scores = np.clip(cosines.max(axis=1), 0, 1)
    rejected = scores < np.append(np.inf, model.least_cosines)[nearest]
    languages = pa.array([UNDETERMINED, *model.languages])
    return (
        languages.take(nearest),
        scores,
        rejected,
        languages.take(nearest * ~rejected),
    )
