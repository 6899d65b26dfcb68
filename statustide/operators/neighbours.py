"""Nearest-neighbour search by cosine similarity, for sparse or dense vectors.

Vectors are sorted by a locality-sensitive signature, so that similar ones are close together, and are compared within
buckets of consecutive rows (runs). Independent orderings recover neighbours split by a bucket boundary, as in an LSH
forest (Bawa et al., WWW 2005). The number of orderings doubles until recall reaches ``MIN_RECALL`` on ``NUM_PROBES``
sampled items, whose exact neighbours are computed as ground truth. If that would cost half as much as a brute-force
search, the exact brute-force search is used instead. It writes the vectors once in blocks, which tasks read in pairs:
computation is quadratic in the number of items, but vectors are not reshuffled for each pair of blocks.

Signatures and similarities use all features. Buckets are assigned by exact rank, so they are the same on any cluster
and stay balanced even with many identical vectors. The functions that run inside tasks are nested, so this package
does not need to be installed on the executors.
"""

from collections.abc import Iterator
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statustide.operators.cosines import PAIRS_SCHEMA, make_slice_comparer
from statustide.operators.ordered import sum_before, with_running_aggregates
from statustide.operators.ranking import top_k
from statustide.operators.stored import Stored, materialize, temporary_tables

INITIAL_ORDERINGS = 6
MIN_RECALL = 0.99
NUM_PROBES = 256
SIGNATURE_LENGTH = 5
RUN_LENGTH = 256
ENTRIES_PER_SLICE = 2**16
ENTRIES_PER_BLOCK = 2**20
ITEMS_PER_BLOCK = 2**14
# Approximate cost of processing one item in one ordering, measured in brute-force pair comparisons.
PAIRS_PER_ORDERING = 2**16

_VECTOR_COLUMNS = ["item", "features", "weights", "norm"]
_MIN_BLOCKS = 4


def _build_vectors(weights: DataFrame, min_weight: float) -> Stored:
    """Materialize one vector per item, with the item ``count`` and total number of ``entries`` as metrics."""
    entries = weights.selectExpr("item", "feature", "DOUBLE(weight) AS weight")
    grouped = entries.groupBy("item").agg(
        F.expr("collect_list(struct(feature, weight)) AS entries"),
        F.expr("sum(abs(weight)) AS total"),
        F.expr("sqrt(sum(weight * weight)) AS norm"),
    )
    vectors = grouped.where(F.col("total") >= min_weight).select(
        "item", "entries.feature", "entries.weight", "norm"
    )
    return materialize(
        vectors.toDF(*_VECTOR_COLUMNS),
        count=F.greatest(F.count("*"), F.lit(1)),
        entries=F.sum(F.size("weights")),
    )


def _compute_signatures(vectors: DataFrame, orderings: range) -> DataFrame:
    """Compute a weighted MinHash signature per item and ordering, sampling features by cubed absolute weight."""

    def minhash_sql(position: int) -> str:
        uniform = f"(shiftrightunsigned(xxhash64(signed, `order`, {position}), 11) + 0.5D) / {2**53}D"
        return f"min_by(signed, -ln({uniform}) / rate)"

    entries = vectors.selectExpr(
        "item", "inline(arrays_zip(features, weights)) AS (feature, weight)"
    )
    rates = entries.selectExpr(
        "item", "xxhash64(feature, weight > 0) AS signed", "pow(abs(weight), 3) AS rate"
    )
    signature = F.expr(
        f"array({', '.join(map(minhash_sql, range(SIGNATURE_LENGTH)))})"
    ).alias("signature")
    exploded = rates.withColumn("order", F.explode(F.lit(list(orderings))))
    return exploded.groupBy("item", "order").agg(
        signature, F.count("*").alias("length")
    )


def _assign_tiles(vectors: Stored, orderings: range, num_buckets: int) -> DataFrame:
    """Bucket the vectors per ordering. Buckets of long vectors are sliced, with one ``tile`` per pair of slices."""
    signatures = _compute_signatures(vectors.rows, orderings)
    ranked = with_running_aggregates(
        signatures,
        ["order"],
        ["signature", F.xxhash64("item", "order")],
        rank=sum_before(F.lit(1)),
    )
    bucket_sql = f"`order` * {num_buckets}L + CAST(rank AS DECIMAL(19)) * {num_buckets} DIV {vectors.metrics['count']} AS run"
    bucketed = materialize(
        ranked.selectExpr(
            "item", "rank", f"least(length, {ENTRIES_PER_SLICE}) AS length", bucket_sql
        )
    ).rows
    slice_counts = bucketed.groupBy("run").agg(
        F.ceil(F.sum("length") / ENTRIES_PER_SLICE).alias("slices")
    )
    replicated = bucketed.join(slice_counts, "run").selectExpr(
        "*", "rank % slices slice", "explode(sequence(0, slices - 1)) other"
    )
    tiles = replicated.selectExpr(
        "item",
        "array(run, least(slice, other), greatest(slice, other)) AS tile",
        "slice",
    )
    return vectors.rows.join(tiles, "item").withColumn("floor", F.lit(0.0))


def _assign_blocks(vectors: DataFrame, blocks: int) -> DataFrame:
    return vectors.withColumn("slice", F.pmod(F.xxhash64("item"), blocks).cast("int"))


def _assign_probe_tiles(vectors: DataFrame, blocks: int) -> DataFrame:
    """Assign one ``tile`` per block and replicate the probes to every tile. Only probes get neighbours."""
    probe_ids = F.broadcast(
        vectors.select("item").orderBy(F.xxhash64("item"), "item").limit(NUM_PROBES)
    )
    all_tiles_sql = f"explode(sequence(0, {blocks - 1})) AS tile"
    probes = vectors.join(probe_ids, "item", "semi").selectExpr(
        "*", "-1 AS slice", all_tiles_sql, "0D AS floor"
    )
    return (
        _assign_blocks(vectors, blocks)
        .selectExpr("*", "slice AS tile", "2D AS floor")
        .unionByName(probes)
    )


def _seat_all_pairs(vectors: DataFrame, blocks: int) -> DataFrame:
    """Return one row per pair of serialized blocks and one per single block, covering all pairs of items."""

    def serialize_block(block: pa.Table) -> pa.Table:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(
            sink, block.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
        ) as writer:
            writer.write_table(block)
        return pa.table(
            {"block": block["slice"][:1], "vectors": [sink.getvalue().to_pybytes()]}
        )

    partitioned = _assign_blocks(vectors, blocks).repartitionById(blocks, "slice")
    serialized = materialize(
        partitioned.groupBy("slice").applyInArrow(
            serialize_block, "block int, vectors binary"
        )
    ).rows
    pairs = serialized.join(
        serialized.toDF("other", "others").hint("shuffle_replicate_nl"),
        F.expr("block <= other"),
    )
    return pairs.selectExpr("vectors", "IF(block < other, others, NULL) AS others")


def _top_k_per_tile(tiled_vectors: DataFrame, k: int) -> DataFrame:
    """Return each item's ``k`` nearest neighbours within each of its tiles."""
    return tiled_vectors.groupBy("tile").applyInArrow(
        make_slice_comparer(k), PAIRS_SCHEMA
    )


def _top_k_per_block(
    vectors: DataFrame, neighbours: Stored | None, blocks: int, k: int
) -> DataFrame:
    """Return each item's top ``k`` per block, pruning candidates below its k-th best cosine in ``neighbours``."""
    compare = make_slice_comparer(k)

    def compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in zip(*batch.columns):
                tables = [
                    pa.ipc.open_stream(block.as_buffer()).read_all()
                    for block in pair
                    if block.is_valid
                ]
                yield from compare(pa.concat_tables(tables)).to_batches()

    if neighbours:
        thresholds = neighbours.rows.where(F.col("rank") == k).selectExpr(
            "item", "cosine AS floor"
        )
        vectors = vectors.join(thresholds, "item", "left").fillna({"floor": 0})
    else:
        vectors = vectors.withColumn("floor", F.lit(0.0))
    return _seat_all_pairs(vectors, blocks).mapInArrow(compare_blocks, PAIRS_SCHEMA)


def _top_k_neighbours(pairs: DataFrame, k: int) -> DataFrame:
    return top_k(pairs, ["item"], [F.desc("cosine"), "neighbour"], k)


def _compute_probe_ground_truth(vectors: DataFrame, blocks: int, k: int) -> Stored:
    """Compute each probe's number of exact neighbours (``wanted``) and their minimum cosine (``least``)."""
    exact_neighbours = _top_k_neighbours(
        _top_k_per_tile(_assign_probe_tiles(vectors, blocks), k), k
    )
    bounds = exact_neighbours.groupBy("item").agg(
        F.count("*").alias("wanted"), F.min("cosine").alias("least")
    )
    return materialize(bounds, wanted=F.sum("wanted"))


def _estimate_recall(neighbours: DataFrame, ground_truth: Stored) -> float:
    """Estimate recall against the probes' exact neighbours. Ties in similarity count as hits."""
    hits = (
        neighbours.join(F.broadcast(ground_truth.rows), "item")
        .where("cosine >= least - 1e-12")
        .count()
    )
    # Report zero recall if no probe has a neighbour, since that is no evidence about the other items.
    return hits / (ground_truth.metrics["wanted"] or 1)


def _search_neighbours(vectors: Stored, k: int) -> Stored:
    num_items = vectors.metrics["count"]
    num_entries = vectors.metrics["entries"] or 0
    num_buckets = ceil(num_items / RUN_LENGTH)
    max_orderings = num_items / (2 * PAIRS_PER_ORDERING)
    blocks = max(
        ceil(num_entries / ENTRIES_PER_BLOCK),
        ceil(num_items / ITEMS_PER_BLOCK),
        min(num_buckets, _MIN_BLOCKS),
    )
    orderings = range(INITIAL_ORDERINGS)
    ground_truth = None
    neighbours = None
    while 2 * orderings.stop < num_buckets:
        ground_truth = ground_truth or _compute_probe_ground_truth(
            vectors.rows, blocks, k
        )
        pairs = _top_k_per_tile(_assign_tiles(vectors, orderings, num_buckets), k)
        pairs = pairs.unionByName(neighbours.rows.drop("rank")) if neighbours else pairs
        unique_pairs = (
            pairs.repartition("item")
            .groupBy("item", "neighbour")
            .agg(F.max("cosine").alias("cosine"))
        )
        neighbours = materialize(
            _top_k_neighbours(unique_pairs, k), replacing=neighbours
        )
        recall = _estimate_recall(neighbours.rows, ground_truth)
        if recall >= MIN_RECALL:
            return neighbours
        # At best, each additional ordering finds the same fraction of the remaining neighbours.
        if (
            max_orderings < 2 * orderings.stop
            or (1 - recall) ** (max_orderings / orderings.stop) > 1 - MIN_RECALL
        ):
            break
        orderings = range(orderings.stop, 2 * orderings.stop)
    return materialize(
        _top_k_neighbours(_top_k_per_block(vectors.rows, neighbours, blocks, k), k),
        replacing=neighbours,
    )


def find_nearest_neighbours(
    weights: DataFrame, k: int, min_weight: float = 0
) -> DataFrame:
    """Return up to ``k`` rows per vector with ``item``, ``neighbour``, exact positive ``cosine`` and ``rank``.

    ``weights`` must have distinct rows of a string ``item``, a ``feature`` and a non-zero ``weight``. Items whose
    absolute weights sum to less than ``min_weight`` are excluded. Each vector must fit in a single task's memory.
    """
    with temporary_tables() as tables:
        return tables.keep(
            _search_neighbours(_build_vectors(weights, min_weight), k)
        ).rows
