"""Near-duplicate detection using SimHash fingerprints and sharded BK-trees.

Fingerprints within the Hamming radius match under at least one of a few bit masks (Manku, Jain and Das Sarma,
"Detecting Near-Duplicates for Web Crawling", WWW 2007). Matching fingerprints hash to the same bucket (``cell``),
and each cell is split into shards with one BK-tree each, so a fingerprint is only queried against the trees of its
own cells. No pair within the radius is missed.
"""

from collections.abc import Iterator
from itertools import combinations, count, repeat
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statustide.functions.columns import ColumnOrName
from statustide.llm.bk_tree import BKTree
from statustide.llm.rows import deduplicate_documents, document_key, unique_column_name
from statustide.llm.texts import (
    expand_ranges,
    map_texts,
    lengths_to_offsets,
    split_words,
)
from statustide.operators.graph.contraction import connected_components
from statustide.operators.joins import fits_broadcast, lookup_join, salted_join
from statustide.operators.stored import Stored, materialize
from statustide.session import get_shuffle_partitions

SEED = 42
NODES_PER_TREE = 1024
_CHUNK_BYTES = 2**20
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = split_words(texts)
    word_counts = np.diff(words.offsets)
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - shingle_words + 1, 1), 0
    )
    text_indices, starts = expand_ranges(
        words.offsets[:-1], words.offsets[:-1] + shingle_counts
    )
    lengths = np.minimum(word_counts, shingle_words)[text_indices]
    tokens = words.values.cast(pa.large_binary()).take(
        expand_ranges(starts, starts + lengths)[1]
    )
    shingles = pc.binary_join(
        pa.LargeListArray.from_arrays(lengths_to_offsets(lengths), tokens),
        pa.scalar(b" ", tokens.type),
    )
    hashes = np.fromiter(
        map(
            xxhash.xxh64_intdigest,
            shingles.to_numpy(zero_copy_only=False),
            repeat(SEED),
        ),
        "<u8",
    )

    # A histogram of each byte's values gives the counts for eight bits at once.
    bit_counts = [
        np.bincount(256 * text_indices + byte, minlength=256 * len(texts)).reshape(
            -1, 256
        )
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return pa.array(
        np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    )


def simhash(text: ColumnOrName, shingle_words: int = 3) -> Column:
    """Compute a text's SimHash as a signed long: the bits set in over half of its word shingles' XXH64 hashes.

    ASCII letters are lowercased. Text with fewer than ``shingle_words`` words is one shingle; null or blank gives 0.
    """
    return map_texts(
        text,
        lambda texts: _compute_fingerprints(texts, shingle_words),
        "long",
        _CHUNK_BYTES,
    )


def _build_bit_masks(radius: int, num_cells: int) -> list[int]:
    """Build the fewest masks wide enough to address ``num_cells``, such that any ``radius`` bits avoid some mask."""
    for num_blocks in count(radius + 1):
        if 2 ** (64 * (num_blocks - radius) // num_blocks) >= num_cells:
            break
    bits = np.uint64(1) << np.arange(64, dtype=np.uint64)
    block_masks = [
        int(bits[block::num_blocks].sum().view(np.int64)) for block in range(num_blocks)
    ]
    return [sum(subset) for subset in combinations(block_masks, num_blocks - radius)]


def _build_bk_tree(shard: pa.Table) -> pa.Table:
    tree = BKTree.build(np.sort(shard["fingerprint"].to_numpy()))
    shard_key = shard.select(["cell", "shard"])[:1]
    return shard_key.append_column("nodes", pa.array([tree.nodes])).append_column(
        "edges", pa.array([tree.edges])
    )


def _build_shard_trees(fingerprints: Stored, radius: int, tree_nodes: int) -> Stored:
    """Build the BK-trees, one per row. Large cells are sharded to keep each tree at about ``tree_nodes`` nodes."""
    num_cells = max(1, ceil(2 * fingerprints.metrics["count"] / tree_nodes))
    cell_ids = [
        F.pmod(F.xxhash64(F.col("fingerprint").bitwiseAND(mask)), num_cells)
        + mask_index * num_cells
        for mask_index, mask in enumerate(_build_bit_masks(radius, num_cells))
    ]
    assignments = fingerprints.rows.select(
        "fingerprint", F.explode(F.array(*cell_ids)).alias("cell")
    )
    with_counts = lookup_join(
        assignments,
        materialize(assignments.groupBy("cell").count()),
        ["cell"],
        size="count",
    )
    shard = F.pmod(F.hash("fingerprint"), F.ceil(F.col("count") / tree_nodes)).alias(
        "shard"
    )
    shards = with_counts.select("cell", shard, "fingerprint").groupBy("cell", "shard")
    return materialize(
        shards.applyInArrow(
            _build_bk_tree,
            "cell long, shard long, nodes array<long>, edges array<long>",
        )
    )


def _to_star_edges(pairs: np.ndarray) -> np.ndarray:
    """Reduce the edges to one from each fingerprint to its component's minimum, preserving connectivity."""
    vertices, endpoints = np.unique(pairs, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(vertices))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return np.vstack([vertices, vertices[roots]])[:, vertices != vertices[roots]]


def _find_near_duplicate_edges(trees: Stored, radius: int) -> DataFrame:
    """Return edges with the same connected components as the graph of all fingerprint pairs within ``radius``."""

    def search_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(batch["queries"], batch["nodes"], batch["edges"]):
                queries, nodes, edges = (scalar.values.to_numpy() for scalar in row)
                yield pa.record_batch(
                    list(_to_star_edges(BKTree(nodes, edges).within(queries, radius))),
                    ["source", "target"],
                )

    # Distance is symmetric, so a shard only queries its own tree and those of lower-numbered shards in its cell.
    probes = trees.rows.select(
        "cell",
        F.explode(F.sequence(F.lit(0), "shard")).alias("shard"),
        F.expr("nodes queries"),
    )
    repartitioned = probes.repartition(
        get_shuffle_partitions(probes.sparkSession), "cell", "shard"
    )
    joined = repartitioned.join(
        F.broadcast(trees.rows) if fits_broadcast(trees) else trees.rows,
        ["cell", "shard"],
    )
    return materialize(joined.mapInArrow(search_trees, "source long, target long")).rows


def _cluster_documents(
    documents: DataFrame,
    identifier: str,
    text: str,
    shingle_words: int,
    radius: int,
    tree_nodes: int,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each row's ``key`` and ``fingerprint``, each fingerprint's ``group``, and each group's ``first`` key."""
    fingerprinted = documents.select(
        document_key(identifier, text), simhash(text, shingle_words)
    ).toDF("key", "fingerprint")
    fingerprinted = materialize(fingerprinted).rows
    fingerprint_counts = fingerprinted.groupBy("fingerprint").agg(
        F.min("key").alias("first"), F.count("*").alias("copies")
    )
    distinct = materialize(fingerprint_counts, count=F.count("*"))

    components = connected_components(
        _find_near_duplicate_edges(
            _build_shard_trees(distinct, radius, tree_nodes), radius
        )
    )
    with_groups = distinct.rows.join(
        components.selectExpr("vertex AS fingerprint", "group"), "fingerprint", "left"
    )
    members = materialize(
        with_groups.withColumn("group", F.coalesce("group", "fingerprint"))
    ).rows
    groups = members.groupBy("group").agg(
        F.min("first").alias("first"), F.sum("copies").alias("size")
    )
    return fingerprinted, members.drop("first"), materialize(groups).rows


def near_duplicate_groups(
    documents: DataFrame,
    identifier: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    radius: int = 3,
    tree_nodes: int = NODES_PER_TREE,
) -> DataFrame:
    """Return each row's id with its ``fingerprint``, ``component_id`` and ``component_size``.

    Documents are connected if their fingerprints differ in at most ``radius`` bits, and each connected component is
    labeled with its minimum id. Null and blank texts have fingerprint 0 and are matched like any other. Null ids sort
    last, so a label is null only if all ids in the component are. Duplicate rows are all returned and counted; other
    columns are ignored.
    """
    fingerprinted, members, groups = _cluster_documents(
        documents, identifier, text, shingle_words, radius, tree_nodes
    )
    with_groups = salted_join(fingerprinted, members, ["fingerprint"], size="copies")
    labeled = salted_join(with_groups, groups, ["group"], size="size")
    result = labeled.select("key.id", "fingerprint", "first.id", "size")
    return result.toDF(identifier, "fingerprint", "component_id", "component_size")


def drop_near_duplicates(
    documents: DataFrame,
    identifier: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    radius: int = 3,
    tree_nodes: int = NODES_PER_TREE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per component of ``near_duplicate_groups``.

    The row with the minimum id is kept, and ties are broken deterministically.
    """
    *_, groups = _cluster_documents(
        documents, identifier, text, shingle_words, radius, tree_nodes
    )
    key_col = unique_column_name()
    keys_to_keep = groups.select(F.col("first").alias(key_col))
    return (
        deduplicate_documents(documents, identifier, text, key_col)
        .join(keys_to_keep, key_col, "left_semi")
        .drop(key_col)
    )
