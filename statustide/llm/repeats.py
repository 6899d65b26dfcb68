"""Exact substring deduplication using sharded suffix arrays.

A *window* is a byte string of the minimum length that counts as a duplicate. Its *anchor* (minimizer) is the minimum
hash of its shorter substrings, so equal windows have equal anchors (Roberts et al., "Reducing Storage Requirements for
Biological Sequence Comparison", 2004). Consecutive windows with the same anchor form a *fragment*, and fragments are
sharded by anchor. This keeps strings short, as column-wise construction requires, and puts duplicates in one shard.

Hashes are only used to partition fragments and prune those with a unique anchor; equality is checked on the bytes.
Identical fragments are reduced to their first occurrence before the shuffle, so heavy duplication does not cause skew.
The suffix array then identifies the first occurrence of each window among the fragments of each anchor.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statustide import files
from statustide.functions.columns import let
from statustide.llm import spans
from statustide.llm.collection_bwt import (
    MAX_PREFIX_LENGTH,
    SortedSuffixes,
    sort_suffixes,
)
from statustide.llm.rows import unique_column_name, with_struct_fields
from statustide.llm.task_files import make_shared_directory
from statustide.llm.texts import (
    iter_chunks,
    expand_ranges,
    flatten_bytes,
    to_struct_array,
)
from statustide.operators.joins import lookup_join, salted_join
from statustide.operators.stored import Stored, materialize
from statustide.session import session_settings, get_shuffle_partitions

FRAGMENTS_PER_COLLECTION = 1024
COLLECTIONS_PER_SHARD = 32
MOST_FRAGMENTS_PER_ANCHOR = 4096

_CHUNK_BYTES = 2**17
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_DOCUMENT_KEY_COLUMNS = ["document", "variant"]
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def _compute_anchors(data: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor of the window at each byte offset, and whether the window's last substring has that hash."""
    padded = np.concatenate([data, np.zeros(window, np.uint8)])
    hashes = np.ndarray(len(padded) - 7, "<u8", padded, strides=1) * _HASH_MULTIPLIER
    width = 8
    while 6 * width <= window:
        hashes ^= hashes >> np.uint64(29)
        hashes = (
            hashes[:-width] * _HASH_MULTIPLIER + hashes[width:]
        ) * _HASH_MULTIPLIER
        width = 2 * width
    min_hashes = hashes
    covered = 1
    num_substrings = window - width + 1
    while covered < num_substrings:
        step = min(covered, num_substrings - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step
    return min_hashes, min_hashes == hashes[num_substrings - 1 :]


def _split_into_fragments(
    texts: pa.Array, window: int
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Split texts into fragments, returning each fragment's text index and its remaining columns."""
    data, offsets = flatten_bytes(texts)
    anchors, ends_with_anchor = _compute_anchors(data, window)
    boundaries = np.union1d(np.flatnonzero(anchors[1:] != anchors[:-1]) + 1, offsets)
    text_indices = np.searchsorted(offsets, boundaries[:-1], side="right") - 1
    run_ends = np.minimum(boundaries[1:], offsets[text_indices + 1] - window + 1)
    # Periodic text keeps the same anchor indefinitely, so split long runs to bound the fragment length.
    run, part = expand_ranges(
        np.zeros_like(text_indices),
        np.maximum(-((boundaries[:-1] - run_ends) // window), 0),
    )
    starts = boundaries[run] + part * window
    ends = np.minimum(starts + window, run_ends[run])
    # A fragment can contain duplicate windows only if its anchor recurs, in which case it counts as two uses.
    anchor_hits = np.flatnonzero(ends_with_anchor)
    anchor_recurs = np.searchsorted(anchor_hits, ends) > np.searchsorted(
        anchor_hits, starts, side="right"
    )
    return text_indices[run], {
        "start": (starts - offsets[text_indices[run]]).astype(np.int32),
        "windows": (ends - starts).astype(np.int32),
        "anchor": anchors[starts].view(np.int64),
        "uses": 1 + anchor_recurs.astype(np.int32),
    }


def _find_candidate_fragments(texts: DataFrame, window: int) -> Stored:
    """Return each document's ``fragments`` whose anchor is not unique in the corpus, omitting documents with none."""

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_offset = 0
            for chunk in iter_chunks(batch["data"], _CHUNK_BYTES):
                text_indices, columns = _split_into_fragments(chunk, window)
                yield pa.record_batch(
                    {
                        name: batch[name].take(row_offset + text_indices)
                        for name in _DOCUMENT_KEY_COLUMNS
                    }
                    | columns
                )
                row_offset += len(chunk)

    all_fragments = materialize(
        texts.mapInArrow(
            split_batches,
            "document long, variant long, start int, windows int, anchor long, uses int",
        )
    )
    shared_anchors = materialize(
        all_fragments.rows.groupBy("anchor")
        .agg(F.sum("uses").alias("uses"))
        .where("uses > 1")
    )
    candidates = salted_join(
        all_fragments.rows.drop("uses"),
        shared_anchors.rows,
        ["anchor"],
        "left_semi",
        size="uses",
    )
    # Duplicate rows emit duplicate fragments. Collecting a set of packed longs bounds each list by its text's length.
    packed_fragments = F.collect_set(
        F.col("start").cast("long") * 256 + F.col("windows")
    )
    by_document = materialize(
        candidates.groupBy(*_DOCUMENT_KEY_COLUMNS).agg(
            packed_fragments.alias("fragments")
        ),
        replacing=all_fragments,
    )
    shared_anchors.release()
    fragment_spans = F.transform(
        "fragments",
        lambda x: spans.span(F.shiftright(x, 8), F.shiftright(x, 8) + x % 256),
    )
    return by_document.select(*_DOCUMENT_KEY_COLUMNS, fragment_spans.alias("fragments"))


def _slice_bytes(data: Column, start: Column, length: Column) -> Column:
    return F.substring(data, (start + 1).cast("int"), length.cast("int"))


def _keep_first_occurrences(strings: DataFrame) -> DataFrame:
    """Keep the first occurrence of each ``string``. Partial aggregation removes duplicates before the shuffle."""
    return (
        strings.groupBy("string")
        .agg(F.min(F.struct(*_DOCUMENT_KEY_COLUMNS, "start")).alias("at"))
        .select("string", "at.*")
    )


def _deduplicate_fragments(texts: DataFrame, candidates: Stored, window: int) -> Stored:
    def compute_anchor_fields(strings: pa.Array) -> pa.Array:
        chunk_columns = (
            _split_into_fragments(chunk, window)[1]
            for chunk in iter_chunks(strings, _CHUNK_BYTES)
        )
        return pa.concat_arrays(
            [
                to_struct_array(anchor=columns["anchor"], uses=columns["uses"])
                for columns in chunk_columns
            ]
        )

    def extract_fragments(data: Column) -> Column:
        def slice_fragment(fragment: Column) -> Column:
            string = _slice_bytes(
                data,
                fragment["start"],
                fragment["end"] - fragment["start"] + (window - 1),
            )
            return F.struct(fragment["start"].alias("start"), string.alias("string"))

        return F.transform("fragments", slice_fragment)

    strings = texts.join(candidates.rows, _DOCUMENT_KEY_COLUMNS).select(
        *_DOCUMENT_KEY_COLUMNS, F.inline(let("data", extract_fragments))
    )
    with_anchors = with_struct_fields(
        _keep_first_occurrences(strings),
        F.arrow_udf(compute_anchor_fields, "anchor long, uses int")("string"),
    )
    return materialize(with_anchors, count=F.count("*"))


def _first_occurrence_runs(
    fragments: pa.Table, suffixes: SortedSuffixes, window: int
) -> pa.Table:
    """Return runs of first-occurrence windows, found by grouping adjacent suffixes that share a full window prefix."""
    lengths = pc.binary_length(fragments["string"]).to_numpy()
    fragment_indices, offsets = expand_ranges(
        np.zeros_like(lengths), lengths - window + 1
    )
    group_ids = np.cumsum(suffixes.common < window)[
        suffixes.places[offsets, fragment_indices]
    ]
    document_keys = np.vstack(
        [fragments[name].to_numpy() for name in _DOCUMENT_KEY_COLUMNS]
    )
    starts = fragments["start"].to_numpy()[fragment_indices] + offsets
    sort_keys = (
        np.unique(document_keys, axis=1, return_inverse=True)[1].ravel()[
            fragment_indices
        ]
        << 32
        | starts
    )
    min_sort_keys = np.full(group_ids.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_sort_keys, group_ids, sort_keys)

    first_indices = np.flatnonzero(sort_keys == min_sort_keys[group_ids])
    is_run_start = np.diff(sort_keys[first_indices], prepend=-2) != 1
    runs = fragments.select(_DOCUMENT_KEY_COLUMNS).take(
        fragment_indices[first_indices[is_run_start]]
    )
    runs = runs.append_column("start", pa.array(starts[first_indices[is_run_start]]))
    return runs.append_column(
        "end", pa.array(starts[first_indices[np.roll(is_run_start, -1)]] + 1)
    )


def _sort_shard(shard: pa.Table, window: int, folder: str) -> pa.Table:
    """Return a shard's first-occurrence runs. Fragments whose anchor is used only once skip the suffix sort."""
    anchor_ids = np.unique(shard["anchor"].to_numpy(), return_inverse=True)[1]
    needs_sort = np.bincount(anchor_ids, shard["uses"].to_numpy())[anchor_ids] > 1
    singletons = shard.filter(~needs_sort)
    ends = (
        singletons["start"].to_numpy()
        + pc.binary_length(singletons["string"]).to_numpy()
        - window
        + 1
    )
    runs = [
        singletons.select([*_DOCUMENT_KEY_COLUMNS, "start"]).append_column(
            "end", pa.array(ends)
        )
    ]

    collection_ids = shard["collection"].to_numpy()
    if collections := [
        shard.filter(needs_sort & (collection_ids == collection_id))
        for collection_id in np.unique(collection_ids[needs_sort])
    ]:
        sorted_suffixes = sort_suffixes(
            [collection["string"].combine_chunks() for collection in collections],
            folder,
        )
        runs += (
            _first_occurrence_runs(*pair, window)
            for pair in zip(collections, sorted_suffixes, strict=True)
        )
    return pa.concat_tables(runs)


def _first_occurrence_windows(fragments: Stored, window: int, folder: str) -> DataFrame:
    """Return the ``[start, end)`` ranges of offsets at which the fragments' windows first occur."""

    def sort_shard(shard: pa.Table) -> pa.Table:
        return _sort_shard(shard, window, folder)

    skewed_anchors = materialize(
        fragments.rows.groupBy("anchor")
        .count()
        .where(F.col("count") > MOST_FRAGMENTS_PER_ANCHOR)
    )
    num_collections = max(
        1, ceil(fragments.metrics["count"] / FRAGMENTS_PER_COLLECTION)
    )
    num_partitions = min(
        num_collections, get_shuffle_partitions(fragments.rows.sparkSession)
    )
    num_shards = num_partitions * ceil(
        num_collections / COLLECTIONS_PER_SHARD / num_partitions
    )
    shard_runs = (
        lookup_join(
            fragments.rows, skewed_anchors, ["anchor"], "left_anti", size="count"
        )
        .withColumn("collection", F.pmod(F.xxhash64("anchor"), num_collections))
        .withColumn("shard", (F.col("collection") % num_shards).cast("int"))
        .repartitionById(num_partitions, "shard")
        .groupBy("shard")
        .applyInArrow(sort_shard, "document long, variant long, start long, end long")
    )

    # A common phrase can give one anchor too many distinct fragments for a shard. Explode those into individual
    # windows to spread the load; once the windows are deduplicated, no suffix sort is needed.
    skewed_fragments = lookup_join(
        fragments.rows, skewed_anchors, ["anchor"], "left_semi", size="count"
    )
    exploded_windows = skewed_fragments.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), F.length("string") - window))
    ).select(
        *_DOCUMENT_KEY_COLUMNS,
        (F.col("start") + F.col("offset")).alias("start"),
        _slice_bytes(F.col("string"), F.col("offset"), F.lit(window)).alias("string"),
    )
    return shard_runs.union(
        _keep_first_occurrences(exploded_windows).select(
            *_DOCUMENT_KEY_COLUMNS, "start", F.col("start") + 1
        )
    )


def _find_duplicate_spans(texts: DataFrame, window: int) -> Stored:
    """Return the duplicate byte spans, as ``removed``, of each document that has candidate fragments."""
    spark = texts.sparkSession
    candidates = _find_candidate_fragments(texts, window)
    fragments = _deduplicate_fragments(texts, candidates, window)
    scratch_dir = files.ManagedDirectory(
        spark, files.get_checkpoint_root(spark), "transforms"
    )
    try:
        first_runs = _first_occurrence_windows(
            fragments, window, make_shared_directory(spark, scratch_dir.path)
        )
        runs_by_document = first_runs.groupBy(*_DOCUMENT_KEY_COLUMNS).agg(
            F.collect_list(spans.span("start", "end")).alias("firsts")
        )
        upper_bound = F.array_max("fragments.end") + window
        first_occurrences = F.concat(
            spans.gaps("fragments", upper_bound), F.coalesce("firsts", F.array())
        )
        duplicate_spans = F.transform(
            spans.gaps(first_occurrences, upper_bound),
            lambda run: spans.span(run["start"], run["end"] + window - 1),
        )
        joined = candidates.rows.join(runs_by_document, _DOCUMENT_KEY_COLUMNS, "left")
        return materialize(
            joined.select(
                *_DOCUMENT_KEY_COLUMNS,
                spans.merge_spans(duplicate_spans, upper_bound).alias("removed"),
            ),
            replacing=fragments,
        )
    finally:
        scratch_dir.remove()


def remove_repeats(
    documents: DataFrame,
    identifier: str = "doc_id",
    text: str = "text",
    window: int = 100,
) -> DataFrame:
    """Remove every UTF-8 byte covered by a ``window``-byte substring that also starts earlier in the corpus.

    Earlier means in a document with a smaller integer id, or at a lower offset in the same document. Substrings are
    matched against the original input, may overlap, and never span documents. Adds ``n_bytes``, ``removed_spans``
    (maximal runs, as byte offsets) and ``kept_bytes``, which is binary because a removal may split a character.

    Null text is treated as empty, and a null id as the largest. Different texts with the same id are ordered by hash,
    while duplicate rows count as one document and get the same result. Existing output columns are overwritten.
    """
    if not 8 <= window <= MAX_PREFIX_LENGTH:
        raise ValueError(f"the window must span 8 to {MAX_PREFIX_LENGTH} bytes")
    data = F.coalesce(F.col(text), F.lit("")).cast("binary")
    document_id = F.coalesce(F.col(identifier).cast("long"), F.lit(2**63 - 1))
    text_hash = F.xxhash64(data)
    with session_settings(documents.sparkSession, _SHUFFLE_CLEANUP_CONF):
        duplicate_spans = _find_duplicate_spans(
            documents.select(document_id, text_hash, data).toDF(
                *_DOCUMENT_KEY_COLUMNS, "data"
            ),
            window,
        )

    id_col, hash_col, removed_col = temp_cols = [unique_column_name() for _ in range(3)]
    join_condition = (document_id == F.col(id_col)) & (text_hash == F.col(hash_col))
    joined = documents.join(
        duplicate_spans.rows.toDF(*temp_cols), join_condition, "left"
    )

    def build_result(text_bytes: Column) -> Column:
        gaps = spans.gaps(removed_col, F.length(text_bytes))
        kept_segments = F.transform(
            gaps,
            lambda gap: _slice_bytes(
                text_bytes, gap["start"], gap["end"] - gap["start"]
            ).cast("string"),
        )
        return F.struct(
            F.length(text_bytes).cast("long").alias("n_bytes"),
            F.coalesce(removed_col, F.array()).alias("removed_spans"),
            F.array_join(kept_segments, "").cast("binary").alias("kept_bytes"),
        )

    return with_struct_fields(joined, let(data, build_result)).drop(*temp_cols)
