"""Nearest-centroid language identification with multiple centroids per language.

Each text is an L2-normalized TF-IDF vector of hashed byte n-grams. Spherical k-means (Dhillon and Modha, "Concept
Decompositions for Large Sparse Text Data Using Clustering", 2001) fits a few centroids per language, so different
registers and scripts can be modelled separately. Texts too far from the nearest centroid are rejected.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from statustide.functions.columns import let
from statustide.llm.rows import quoted_column, with_struct_fields
from statustide.llm.texts import iter_chunks, flatten_bytes, map_texts, to_struct_array

UNDETERMINED = "und"
SAMPLE_PER_LANGUAGE = 1000
MOST_LANGUAGES = 256

_FEATURE_BITS = 16
_NUM_FEATURES = 2**_FEATURE_BITS
_MAX_NGRAM_LENGTH = 3
_KMEANS_ITERATIONS = 8
_SAMPLING_BUCKETS = 2**40
# A chunk has at most as many texts as bytes, so a text index and a feature index can be packed into 32 bits.
_CHUNK_BYTES = 2**16 - 1
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 0x20 for byte in range(256)
)

Vector = tuple[np.ndarray, np.ndarray]


class LanguageCentroids(NamedTuple):
    """Unit-length ``centroids`` stored as columns, each with a language and a radius (maximum cosine distance)."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    radii: np.ndarray


def _count_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count hashed n-grams per text, in CSR format: row offsets, feature indices and counts."""
    lowercased = pc.utf8_lower(texts).cast(pa.large_binary())
    space = pa.scalar(b" ", lowercased.type)
    separator = pa.scalar(b"", lowercased.type)
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise(*[space] * 2, lowercased, *[space] * 2, separator)
    )
    letters = np.frombuffer(data.tobytes().translate(_LETTERS_ONLY), np.uint8).astype(
        np.uint32
    )
    row_keys = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << _FEATURE_BITS, np.diff(offsets)
    )
    ngrams = np.zeros(len(letters) + 1, np.uint32)
    blank_ngram = 0
    keys = []
    for shift in range(_MAX_NGRAM_LENGTH):
        ngrams = ngrams[:-1] << 8 | letters[shift:]
        blank_ngram = blank_ngram << 8 | 0x20
        # Map whitespace-only n-grams to feature 0, which is filtered out below.
        keys.append(
            row_keys[: len(ngrams)]
            | (ngrams * np.uint32(0x9E3779B1) >> 32 - _FEATURE_BITS)
            * (ngrams != blank_ngram)
        )
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    valid_mask = keys % _NUM_FEATURES > 0
    keys = keys[valid_mask].astype(np.int64)
    return (
        np.searchsorted(keys, np.arange(len(texts) + 1) * _NUM_FEATURES),
        keys & (_NUM_FEATURES - 1),
        counts[valid_mask],
    )


def _tfidf_vectors(texts: pa.Array, idf: np.ndarray) -> list[Vector]:
    offsets, features, counts = _count_ngrams(texts)
    weights = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    rows = [
        (features[start:end], weights[start:end]) for start, end in pairwise(offsets)
    ]
    return [
        (indices, values / (np.sqrt(values @ values) or 1)) for indices, values in rows
    ]


def _cosine_similarities(vectors: list[Vector], centroids: np.ndarray) -> np.ndarray:
    return np.array(
        [weights @ centroids.take(features, axis=0) for features, weights in vectors]
    )


def _compute_idf(texts_df: DataFrame, total: int) -> np.ndarray:
    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(_NUM_FEATURES, np.int64)
        for batch in batches:
            for chunk in iter_chunks(batch["text"], _CHUNK_BYTES):
                np.add.at(doc_freqs, _count_ngrams(chunk)[1], 1)
        yield pa.record_batch(
            {"feature": np.flatnonzero(doc_freqs), "holders": doc_freqs[doc_freqs > 0]}
        )

    freq_table = (
        texts_df.mapInArrow(count_doc_freqs, "feature long, holders long")
        .groupBy("feature")
        .sum("holders")
        .toArrow()
    )
    doc_freqs = np.zeros(_NUM_FEATURES)
    doc_freqs[freq_table[0].to_numpy()] = freq_table[1].to_numpy()
    return (1 + np.log((1 + total) / (1 + doc_freqs))).astype(np.float32)


def _stratified_sample(
    labelled_df: DataFrame, languages: list[Row], max_rows: int
) -> DataFrame:
    """Sample 1 to ``max_rows`` rows per language by hash, pre-filtering to reduce the shuffle size."""
    thresholds = [
        max(row.least_draw, 3 * max_rows * _SAMPLING_BUCKETS // (2 * row.size))
        for row in languages
    ]
    threshold_by_language = F.map_from_arrays(
        F.lit([row.language for row in languages]), F.lit(thresholds)
    )
    candidates_df = labelled_df.where(
        F.col("draw") <= threshold_by_language[F.col("language")]
    )
    row_number = F.row_number().over(Window.partitionBy("language").orderBy("draw"))
    return candidates_df.withColumn("place", row_number).where(
        F.col("place") <= max_rows
    )


def _initialize_clusters(vectors: list[Vector], clusters: int) -> np.ndarray:
    """Choose well-separated seeds, as in k-means++, and assign each vector to the nearest one."""
    rng = np.random.default_rng(0)
    seeds = np.zeros((_NUM_FEATURES, clusters), np.float32)
    for cluster in range(clusters):
        squared_distances = (
            1 - _cosine_similarities(vectors, seeds).max(axis=1).astype(np.float64)
        ) ** 2 + 1e-9
        features, weights = vectors[
            rng.choice(len(vectors), p=squared_distances / squared_distances.sum())
        ]
        seeds[features, cluster] = weights
    return _cosine_similarities(vectors, seeds).argmax(axis=1)


def _fit_spherical_kmeans(
    vectors: list[Vector], clusters: int, rejection_rate: float
) -> tuple[np.ndarray, float]:
    """Fit spherical k-means and return the centroids of non-empty clusters and the language's radius.

    The radius is the ``1 - rejection_rate`` quantile of the leave-one-out distances to the nearest centroid.
    """
    assignments = _initialize_clusters(vectors, clusters)
    for _ in range(_KMEANS_ITERATIONS):
        cluster_ids = np.unique(assignments, return_inverse=True)[1]
        sums = np.zeros((_NUM_FEATURES, cluster_ids.max() + 1), np.float32)
        for (features, weights), cluster in zip(vectors, cluster_ids):
            sums[features, cluster] += weights
        norms = np.sqrt(np.einsum("ij,ij->j", sums, sums, dtype=np.float64))
        dot_products = _cosine_similarities(vectors, sums)
        is_member = np.arange(len(norms)) == cluster_ids[:, None]
        # Use leave-one-out similarity so that a text's unique n-grams don't bias it towards its current cluster.
        similarities = (dot_products - is_member) / np.sqrt(
            np.maximum(norms**2 - is_member * (2 * dot_products - 1), 0.5)
        )
        assignments = similarities.argmax(axis=1)
        if (assignments == cluster_ids).all():
            break
    return (sums / norms).astype(np.float32), float(
        1 - np.quantile(similarities.max(axis=1), rejection_rate)
    )


def train_language_centroids(
    documents: DataFrame,
    text: str = "text",
    label: str = "lang",
    clusters: int = 4,
    rejection_rate: float = 0.01,
    sample_per_language: int = SAMPLE_PER_LANGUAGE,
) -> LanguageCentroids:
    """Train centroids on labelled rows whose text contains a letter. Rows are not deduplicated.

    Document frequencies are computed over all such rows. Each language's ``clusters`` centroids are fitted on at most
    ``sample_per_language`` rows, and its radius is calibrated to reject a ``rejection_rate`` fraction of such texts.
    """
    valid_df = documents.where(F.isnotnull(label) & F.col(text).rlike(r"\p{L}"))
    # The other columns only salt the hash, so that duplicate texts are not all sampled or all skipped together.
    row_hash = F.xxhash64(
        text,
        F.to_json(
            F.struct(
                *(quoted_column(name) for name in documents.columns if name != text)
            )
        ),
    )
    labelled_df = valid_df.select(
        F.make_valid_utf8(text),
        F.col(label).cast("string"),
        F.pmod(row_hash, _SAMPLING_BUCKETS),
    )
    labelled_df = labelled_df.toDF("text", "language", "draw")
    stats_df = labelled_df.groupBy("language").agg(
        F.count("*").alias("size"), F.min("draw").alias("least_draw")
    )
    languages = stats_df.take(MOST_LANGUAGES + 1)
    if len(languages) > MOST_LANGUAGES:
        raise ValueError(f"{label} holds more than {MOST_LANGUAGES} languages")
    idf = _compute_idf(labelled_df.select("text"), sum(row.size for row in languages))
    if not languages:
        return LanguageCentroids(
            idf, np.zeros((_NUM_FEATURES, 1), np.float32), [UNDETERMINED], np.zeros(1)
        )

    def fit_language(group: pa.Table) -> pa.Table:
        texts = group.sort_by("place")["text"].combine_chunks()
        vectors = [
            vector
            for chunk in iter_chunks(texts, _CHUNK_BYTES)
            for vector in _tfidf_vectors(chunk, idf)
        ]
        centroids, radius = _fit_spherical_kmeans(vectors, clusters, rejection_rate)
        shared_fields = {"language": group["language"][0].as_py(), "radius": radius}
        return pa.Table.from_pylist(
            [
                shared_fields | {"centroid": centroid.tobytes()}
                for centroid in centroids.T
            ]
        )

    grouped_sample = _stratified_sample(
        labelled_df, languages, sample_per_language
    ).groupBy("language")
    rows = sorted(
        grouped_sample.applyInArrow(
            fit_language, "language string, radius double, centroid binary"
        ).collect()
    )
    centroids = np.column_stack(
        [np.frombuffer(row.centroid, np.float32) for row in rows]
    )
    return LanguageCentroids(
        idf,
        centroids,
        [row.language for row in rows],
        np.array([row.radius for row in rows]),
    )


def identify_languages(
    documents: DataFrame, model: LanguageCentroids, text: str = "text"
) -> DataFrame:
    """Add ``nearest_language``, the ``cosine`` similarity to that centroid, and the predicted ``language``.

    ``language`` is ``und`` for texts outside the centroid's radius. If a text is null or has no letters, or the model
    had no training data, ``nearest_language`` is also ``und`` and ``cosine`` is 0. Ties are broken by language sort
    order. Only the text column is read, and existing columns with the output names are replaced.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(tuple(model))

    def classify(texts: pa.Array) -> pa.Array:
        idf, centroids, languages, radii = broadcast_model.value
        similarities = _cosine_similarities(_tfidf_vectors(texts, idf), centroids)
        nearest = similarities.argmax(axis=1)
        cosine = np.clip(similarities.max(axis=1).astype(np.float64), 0, 1)
        return to_struct_array(
            nearest=pa.array(languages).take(nearest),
            cosine=cosine,
            near=1 - cosine <= radii[nearest],
        )

    def build_output(prediction: Column) -> Column:
        return F.struct(
            F.coalesce(prediction["nearest"], F.lit(UNDETERMINED)).alias(
                "nearest_language"
            ),
            F.coalesce(prediction["cosine"], F.lit(0.0)).alias("cosine"),
            F.when(prediction["near"], prediction["nearest"])
            .otherwise(UNDETERMINED)
            .alias("language"),
        )

    predictions = map_texts(
        text, classify, "nearest string, cosine double, near boolean", _CHUNK_BYTES
    )
    return with_struct_fields(
        documents, let(F.when(F.col(text).rlike(r"\p{L}"), predictions), build_output)
    )
