"""Dense embeddings for words and hashtags.

Each term is represented by its positive pointwise mutual information (PPMI) with its context words (Levy and Goldberg,
NIPS 2014). The sparse PPMI matrix is reduced to its leading singular directions with a randomized range finder (Halko,
Martinsson and Tropp, SIAM Review 2011). For multiplication, the matrix is partitioned into tiles and each vector is
replicated once per tile that needs it. Neither the term nor the context vocabulary is capped.
"""

from collections.abc import Iterator
from math import ceil, sqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statustide.files import new_work_path
from statustide.functions.text import english_stop_words, topical_terms
from statustide.operators.joins import lookup_join
from statustide.operators.neighbours import find_nearest_neighbours
from statustide.operators.stored import Stored, materialize, temporary_tables
from statustide.sources.archive import read_unique_statuses

CONTEXT_WINDOW = 5
# Context distribution smoothing keeps rare words from dominating (Levy, Goldberg and Dagan, TACL 2015).
CONTEXT_SMOOTHING = 0.75
CELLS_PER_TILE = 2**21
VECTORS_PER_BAND = 2**16
_SELF_WEIGHT = 0.01


class _TiledMatrix(NamedTuple):
    """A tiled sparse matrix: ``cells`` has (tile, term, words, weights) rows, ``bands`` the band count per axis."""

    cells: Stored
    bands: dict[str, int]


def _extract_context_pairs(posts: DataFrame) -> DataFrame:
    """Return (``term``, ``word``) context pairs, using a sliding window for words and the whole status for hashtags."""
    left_context = f"slice(words, greatest(1, at + 1 - {CONTEXT_WINDOW}), least(at, {CONTEXT_WINDOW}))"
    right_context = f"slice(words, at + 2, {CONTEXT_WINDOW})"
    tokens = posts.selectExpr("words", "posexplode(words) AS (at, term)")
    word_contexts = tokens.selectExpr(
        "term", f"concat({left_context}, {right_context}) AS near"
    )
    tag_contexts = posts.selectExpr("explode(tags) AS term", "words AS near")
    return word_contexts.unionByName(tag_contexts).selectExpr(
        "term", "explode(near) AS word"
    )


def _build_association_matrix(
    posts: DataFrame, min_count: int
) -> tuple[Stored, _TiledMatrix]:
    """Return the terms with at least ``min_count`` occurrences and their tiled term-by-word PPMI matrix."""
    pairs = materialize(
        _extract_context_pairs(posts).groupBy("term", "word").count(),
        count=F.count("*"),
    )
    occurrences = posts.selectExpr(
        "explode(concat(words, tags)) AS term", "1L AS occurrences", "0L AS contexts"
    )
    term_totals = (
        occurrences.union(pairs.rows.selectExpr("term", "0L", "count"))
        .groupBy("term")
        .sum("occurrences", "contexts")
    )
    smoothed_count = F.when(
        ~F.col("term").startswith("#"), F.col("occurrences") ** CONTEXT_SMOOTHING
    )
    meets_min_count = F.col("occurrences") >= min_count
    metrics = {
        "mass": F.sum(smoothed_count),
        "terms": F.count_if(meets_min_count),
        "words": F.count("*"),
    }
    counts = materialize(term_totals.toDF("term", "occurrences", "contexts"), **metrics)

    terms = counts.where(meets_min_count)
    context_probability = (smoothed_count / counts.metrics["mass"]).alias("by_chance")
    words = counts.select(
        F.col("term").alias("word"),
        F.col("contexts").alias("cells"),
        context_probability,
    )
    pair_stats = lookup_join(
        lookup_join(pairs.rows, terms, ["term"], size="contexts"),
        words,
        ["word"],
        size="cells",
    )
    cells = pair_stats.selectExpr(
        "term", "word", "ln(count / contexts / by_chance) AS weight"
    ).where("weight > 0")
    # A small diagonal weight ensures that terms with no context words still get a vector.
    cells = cells.union(terms.rows.select("term", "term", F.lit(_SELF_WEIGHT)))
    tiles = _tile(
        cells,
        _compute_band_counts(
            pairs.metrics["count"], counts.metrics["terms"], counts.metrics["words"]
        ),
    )
    pairs.release()
    return terms, tiles


def _compute_band_counts(
    num_cells: int, num_terms: int, num_words: int
) -> dict[str, int]:
    """Compute the number of bands per axis so that tiles are bounded in size and roughly square."""
    tile_size = min(
        VECTORS_PER_BAND,
        sqrt(max(num_terms * num_words, 1) * CELLS_PER_TILE / max(num_cells, 1)),
    )
    return {
        "term": max(ceil(num_terms / tile_size), 1),
        "word": max(ceil(num_words / tile_size), 1),
    }


def _band(axis: str, bands: dict[str, int]) -> Column:
    return F.pmod(F.xxhash64(axis), bands[axis]).cast("int")


def _tile(cells: DataFrame, bands: dict[str, int]) -> _TiledMatrix:
    tile_id = _band("term", bands) * bands["word"] + _band("word", bands)
    rows = cells.groupBy(tile_id.alias("tile"), "term").agg(
        F.collect_list(F.struct("word", "weight")).alias("cells")
    )
    return _TiledMatrix(
        materialize(
            rows.selectExpr(
                "tile", "term", "cells.word AS words", "cells.weight AS weights"
            )
        ),
        bands,
    )


def _multiply_tiles(
    tiles: _TiledMatrix,
    vectors: Stored,
    input_axis: str,
    output_axis: str,
    dimensions: int,
) -> Stored:
    """Multiply the matrix by ``vectors``, summing over ``input_axis`` to give one vector per ``output_axis`` key."""

    def to_matrix(table: pa.Table) -> np.ndarray:
        return (
            pc.list_flatten(table["vector"]).to_numpy().reshape(-1, dimensions).T.copy()
        )

    def to_table(keys: pa.Array, sums: list[np.ndarray]) -> pa.Table:
        offsets = dimensions * np.arange(len(keys) + 1, dtype=np.int32)
        values = pa.array(np.column_stack(sums).ravel(), pa.float64())
        return pa.table(
            {output_axis: keys, "vector": pa.ListArray.from_arrays(offsets, values)}
        )

    def multiply_tile(cells: pa.Table, tile_vectors: pa.Table) -> pa.Table:
        words = cells["words"].combine_chunks()
        axis_keys = {
            "term": cells["term"].combine_chunks().take(pc.list_parent_indices(words)),
            "word": words.flatten(),
        }
        input_indices = (
            pc.index_in(
                axis_keys[input_axis], tile_vectors[input_axis].combine_chunks()
            )
            .to_numpy()
            .astype(np.intp)
        )
        keys = axis_keys[output_axis].dictionary_encode()
        weights = pc.list_flatten(cells["weights"]).to_numpy()
        output_indices = keys.indices.to_numpy().astype(np.intp)
        return to_table(
            keys.dictionary,
            [
                np.bincount(output_indices, weights * row.take(input_indices))
                for row in to_matrix(tile_vectors)
            ],
        )

    def sum_partials(partials: pa.Table) -> pa.Table:
        keys = partials[output_axis].combine_chunks().dictionary_encode()
        return to_table(
            keys.dictionary,
            [np.bincount(keys.indices.to_numpy(), row) for row in to_matrix(partials)],
        )

    bands = tiles.bands
    schema = f"{output_axis} string, vector array<double>"
    num_tiles = bands["term"] * bands["word"]
    band_ids = {input_axis: _band(input_axis, bands), output_axis: F.col("band")}
    replicated = vectors.rows.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(bands[output_axis] - 1)))
    )
    replicated = replicated.select(
        (band_ids["term"] * bands["word"] + band_ids["word"]).alias("tile"),
        input_axis,
        "vector",
    )
    cells, tile_vectors = (
        df.repartitionById(num_tiles, "tile").groupBy("tile")
        for df in (tiles.cells.rows, replicated)
    )
    partials = (
        cells.cogroup(tile_vectors)
        .applyInArrow(multiply_tile, schema)
        .withColumn("share", F.pmod(F.hash(output_axis), 4 * num_tiles))
    )
    return materialize(
        partials.groupBy("share").applyInArrow(sum_partials, schema), replacing=vectors
    )


def _compute_whitening_matrix(vectors: DataFrame, dimensions: int) -> np.ndarray:
    """Compute the matrix that orthonormalizes the columns of ``vectors``. Only the Gram matrix is collected."""

    def compute_partial_grams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = batch["vector"].flatten().to_numpy().reshape(-1, dimensions)
            yield pa.record_batch(
                [np.arange(dimensions**2), (matrix.T @ matrix).ravel()],
                names=["cell", "product"],
            )

    gram_entries = (
        vectors.mapInArrow(compute_partial_grams, "cell long, product double")
        .groupBy("cell")
        .sum("product")
        .toArrow()
    )
    gram = np.zeros((dimensions, dimensions))
    gram.flat[gram_entries[0].to_numpy()] = gram_entries[1].to_numpy()
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    return eigenvectors / np.sqrt(
        np.where(eigenvalues > 1e-14 * eigenvalues.max(), eigenvalues, np.inf)
    )


def embed_terms(
    statuses: DataFrame, dimensions: int = 64, min_count: int = 5, seed: int = 1
) -> DataFrame:
    """Compute a unit ``vector`` for each word and lower-cased ``#hashtag`` with at least ``min_count`` occurrences."""
    words, tags = topical_terms("text", "hashtags", english_stop_words())
    terms, tiles = _build_association_matrix(
        materialize(statuses.select(words.alias("words"), tags.alias("tags"))).rows,
        min_count,
    )

    random_vector = f"transform(sequence(1, {dimensions:d}), place -> xxhash64(term, place, {seed:d}) / {2**63}D) AS vector"
    term_vectors = materialize(terms.rows.selectExpr("term", random_vector))
    term_vectors = _multiply_tiles(
        tiles,
        _multiply_tiles(tiles, term_vectors, "term", "word", dimensions),
        "word",
        "term",
        dimensions,
    )
    word_vectors = _multiply_tiles(tiles, term_vectors, "term", "word", dimensions)
    whitening = _compute_whitening_matrix(
        word_vectors.rows.select("vector"), dimensions
    )
    term_vectors = _multiply_tiles(tiles, word_vectors, "word", "term", dimensions)

    def whiten_and_normalize(raw_vectors: pa.Array) -> pa.Array:
        vectors = raw_vectors.flatten().to_numpy().reshape(-1, dimensions) @ whitening
        vectors /= np.maximum(
            np.linalg.norm(vectors, axis=1, keepdims=True), np.finfo(float).tiny
        )
        return pa.array(list(vectors.astype(np.float32)), pa.list_(pa.float32()))

    vector = F.arrow_udf(whiten_and_normalize, "array<float>")("vector").alias("vector")
    return term_vectors.rows.join(terms.rows, "term").select(
        "term", "occurrences", vector
    )


def with_related_terms(embeddings: DataFrame, k: int = 5) -> DataFrame:
    """Add each term's ``related`` terms, nearest first, and their cosine ``similarities``."""
    entries = embeddings.selectExpr(
        "term AS item", "posexplode(vector) AS (feature, weight)"
    ).where("weight != 0")
    neighbours = (
        find_nearest_neighbours(entries, k)
        .groupBy(F.col("item").alias("term"))
        .agg(
            F.sort_array(F.collect_list(F.struct("rank", "neighbour", "cosine"))).alias(
                "closest"
            )
        )
    )
    return embeddings.join(neighbours, "term", "left").selectExpr(
        *embeddings.columns,
        "coalesce(closest.neighbour, array()) AS related",
        "coalesce(closest.cosine, array()) AS similarities",
    )


def word_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save embeddings for the archive's words and hashtags, and list related terms to track."""
    with temporary_tables():
        embeddings = materialize(
            embed_terms(read_unique_statuses(spark, data_dir)),
            new_work_path(spark, "embeddings"),
        )
    return with_related_terms(embeddings.rows)
