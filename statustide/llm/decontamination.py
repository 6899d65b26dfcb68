"""Find and remove benchmark passages using an FM-index for each shard of the training texts.

The texts are not shuffled. Each task indexes a few megabytes of them at a time and searches the index
for every n-gram window of the benchmark, which is broadcast in blocks of bounded size.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statustide.functions.columns import let
from statustide.llm import spans
from statustide.llm.fm_index import FMIndex
from statustide.llm.rows import unique_column_name, with_struct_fields
from statustide.llm.texts import (
    TokenizedTexts,
    expand_ranges,
    group_by_parent_index,
    map_texts,
    lengths_to_offsets,
    split_words,
    to_struct_array,
)
from statustide.operators.ordered import sum_before, with_running_aggregates
from statustide.operators.stored import materialize

SHARD_BYTES = 2 * 2**20
BENCHMARK_BLOCK_BYTES = 16 * 2**20

# Every non-alphanumeric ASCII character is a word separator.
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_SEPARATOR_CLASS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_WORD_WITH_SEPARATORS_PATTERN = (
    rf"\G[{_SEPARATOR_CLASS}]*+[^{_SEPARATOR_CLASS}]++[{_SEPARATOR_CLASS}]*+"
)
_BOUNDARY, _FIRST_WORD = 1, 2
_MATCH_SCHEMA = f"n_words bigint, hits {spans.SPANS_SCHEMA}, item_ids array<string>, rejoins boolean"


def _split_benchmark(items_df: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Yield the benchmark items in one or more blocks, each no larger than ``block_bytes`` plus one item."""
    item_bytes = F.octet_length(F.concat_ws(" ", "item", "text"))
    total_bytes = items_df.agg(F.sum(item_bytes)).first()[0] or 0
    if total_bytes <= block_bytes:
        yield items_df.toArrow()
        return
    offsets_df = materialize(
        with_running_aggregates(
            items_df.distinct(), [], ["item", "text"], offset=sum_before(item_bytes)
        )
    ).rows
    for start in range(0, total_bytes, block_bytes):
        yield offsets_df.where(
            F.col("offset").between(start, start + block_bytes - 1)
        ).toArrow()


def _build_ngram_windows(items: pa.Table, window_size: int) -> dict:
    """Dictionary-encode the items' words and compute the start, length and item index of each window."""
    words = split_words(items["text"].combine_chunks(), _SEPARATORS)
    encoded = words.values.dictionary_encode()
    word_counts = np.diff(words.offsets)
    window_counts = np.where(
        word_counts > 0, np.maximum(word_counts - window_size + 1, 1), 0
    )
    item_indices, starts = expand_ranges(
        words.offsets[:-1], words.offsets[:-1] + window_counts
    )
    return {
        "vocabulary": encoded.dictionary,
        "words": encoded.indices.to_numpy(),
        "starts": starts,
        "lengths": np.minimum(word_counts, window_size)[item_indices],
        "owners": item_indices,
        "item_ids": items["item"].combine_chunks(),
    }


def _search_shard(words: TokenizedTexts, windows: dict) -> tuple[pa.Array, pa.Array]:
    """Return the spans of the matching windows and their benchmark item ids for each text."""
    n_texts = len(words.offsets) - 1
    encoded = words.values.dictionary_encode()
    index = FMIndex(
        np.insert(
            encoded.indices.to_numpy() + _FIRST_WORD, words.offsets[1:], _BOUNDARY
        )
    )
    text_starts = words.offsets[:-1] + np.arange(n_texts)

    symbols = (
        pc.add(pc.index_in(windows["vocabulary"], encoded.dictionary), _FIRST_WORD)
        .fill_null(-1)
        .to_numpy()
    )
    intervals = index.search(
        symbols[windows["words"]], windows["starts"], windows["lengths"]
    )
    has_match = intervals[0] < intervals[1]
    # Deduplicate identical windows so that each phrase is located only once.
    phrases, window_to_phrase = np.unique(
        np.vstack([intervals, windows["lengths"]])[:, has_match],
        axis=1,
        return_inverse=True,
    )
    phrase_indices, occurrences = expand_ranges(phrases[0], phrases[1])
    positions = index.locate(occurrences)
    order = np.argsort(positions)
    phrase_indices = phrase_indices[order]
    positions = positions[order]
    text_indices = np.searchsorted(text_starts, positions, side="right") - 1
    hit_starts = positions - text_starts[text_indices]

    phrase_items = np.unique(
        np.vstack([window_to_phrase.ravel(), windows["owners"][has_match]]), axis=1
    )
    hit_texts, hit_phrases = np.unique(
        np.vstack([text_indices, phrase_indices]), axis=1
    )
    hit_indices, pair_indices = expand_ranges(
        np.searchsorted(phrase_items[0], hit_phrases),
        np.searchsorted(phrase_items[0], hit_phrases, "right"),
    )
    hit_texts, hit_items = np.unique(
        np.vstack([hit_texts[hit_indices], phrase_items[1, pair_indices]]), axis=1
    )
    hits = to_struct_array(
        start=hit_starts, end=hit_starts + phrases[2, phrase_indices]
    )
    return group_by_parent_index(hits, text_indices, n_texts), group_by_parent_index(
        windows["item_ids"].take(hit_items), hit_texts, n_texts
    )


def _unmatched_words(words: TokenizedTexts, hits: pa.Array) -> TokenizedTexts:
    """Return the words outside the hit spans. Texts without hits are returned empty."""
    text_starts = words.offsets[hits.value_parent_indices().to_numpy()]
    starts, ends = (
        text_starts + hits.values.field(bound).to_numpy() for bound in ("start", "end")
    )
    keep_mask = np.repeat(hits.value_lengths().to_numpy() > 0, np.diff(words.offsets))
    keep_mask[expand_ranges(starts, ends)[1]] = False
    return TokenizedTexts(
        words.values.filter(keep_mask), lengths_to_offsets(keep_mask)[words.offsets]
    )


def _search_block(text: str, windows: Broadcast, shard_bytes: int) -> Column:
    """Match a text against one block. ``rejoins`` is true if removing the hits creates a new match in that block."""

    def find_matches(texts: pa.Array) -> pa.Array:
        words = split_words(texts, _SEPARATORS)
        hits, item_ids = _search_shard(words, windows.value)
        has_new_match = (
            _search_shard(_unmatched_words(words, hits), windows.value)[0]
            .value_lengths()
            .to_numpy()
            > 0
        )
        return to_struct_array(
            n_words=np.diff(words.offsets),
            hits=hits,
            item_ids=item_ids,
            rejoins=has_new_match,
        )

    return map_texts(text, find_matches, _MATCH_SCHEMA, shard_bytes)


def _remove_word_spans(text: str, removal_spans: Column, n_words: Column) -> Column:
    """Remove the words in ``removal_spans`` from the text, along with their trailing separators."""

    def concat_remaining(words: Column) -> Column:
        return F.array_join(
            F.transform(
                spans.gaps(removal_spans, n_words),
                lambda gap: spans.concat_slice(words, gap),
            ),
            "",
        )

    words = F.regexp_extract_all(text, F.lit(_WORD_WITH_SEPARATORS_PATTERN), 0)
    return F.when(F.size(removal_spans) == 0, F.col(text)).otherwise(
        let(words, concat_remaining)
    )


def _merge_matches(matches: Column, text: str) -> Column:
    n_words = matches[0]["n_words"]

    def build_result(removal_spans: Column) -> Column:
        return F.struct(
            n_words.alias("n_words"),
            spans.total_length(removal_spans).alias("n_hit"),
            removal_spans.alias("removal_spans"),
            F.sort_array(
                F.array_distinct(F.array_compact(F.flatten(matches["item_ids"])))
            ).alias("item_ids"),
            _remove_word_spans(text, removal_spans, n_words).alias("cleaned_text"),
        )

    return let(spans.merge_spans(F.flatten(matches["hits"]), n_words), build_result)


def _search_blocks(
    documents: DataFrame,
    benchmark: DataFrame,
    text: str,
    window: int,
    shard_bytes: int,
    block_bytes: int,
) -> tuple[DataFrame, str, int]:
    """Return the documents with an array column of per-block matches, that column's name, and the block count."""
    items_df = benchmark.select(
        F.col("item_id").cast("string").alias("item"), "text"
    ).where(F.isnotnull("text"))
    matches_col = unique_column_name()
    matches_df = documents.withColumn(
        matches_col, F.array().cast(f"array<struct<{_MATCH_SCHEMA}>>")
    )
    checkpoint = None
    for block_index, block in enumerate(_split_benchmark(items_df, block_bytes)):
        if block_index:
            checkpoint = materialize(matches_df, replacing=checkpoint)
            matches_df = checkpoint.rows
        windows = documents.sparkSession.sparkContext.broadcast(
            _build_ngram_windows(block, window)
        )
        # Every shard is searched for every window, so use larger shards for large blocks.
        block_matches = _search_block(
            text, windows, max(shard_bytes, block.nbytes // 2)
        )
        matches_df = matches_df.withColumn(
            matches_col, F.array_append(matches_col, block_matches)
        )
    return matches_df, matches_col, block_index + 1


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    window: int = 10,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Flag and remove every occurrence of ``window`` consecutive words from a ``benchmark`` (item_id, text) item.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. An item shorter than
    ``window`` forms a single window, and an item without words forms none. Matches never span texts. The added columns
    are ``n_words``, ``removal_spans`` (maximal runs of matched words, by word position), ``n_hit`` (matched word
    count), ``item_ids`` (matched item ids, as sorted strings) and ``cleaned_text``.

    Texts without a match, including null and empty ones, are returned unchanged. Rows that share an ``item_id`` count
    as one item; an item with a null id is removed but not listed. Each row is processed independently, and existing
    columns with an output column's name are overwritten. A benchmark larger than ``block_bytes`` requires one pass
    over the documents per block.
    """
    matches_df, matches_col, _ = _search_blocks(
        documents, benchmark, text, window, shard_bytes, block_bytes
    )
    return with_struct_fields(
        matches_df, _merge_matches(F.col(matches_col), text)
    ).drop(matches_col)


def keep_decontaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    window: int = 10,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Return the rows of ``decontaminate`` whose ``cleaned_text`` is safe to train on.

    A modified text is searched again, and is dropped if no words remain or if the words on either side of a removed
    span form a new match. All texts without a match are kept, including null and empty ones.
    """
    matches_df, matches_col, n_blocks = _search_blocks(
        documents, benchmark, text, window, shard_bytes, block_bytes
    )
    cleaned_df = with_struct_fields(
        matches_df, _merge_matches(F.col(matches_col), text)
    ).where("n_hit = 0 OR n_hit < n_words")
    if n_blocks == 1:
        return cleaned_df.where(~F.col(matches_col)[0]["rejoins"]).drop(matches_col)
    # Removing one block's hits can create a match for another block, so search again after all removals.
    recheck_df = cleaned_df.drop(matches_col).select(
        F.struct("*"), F.when(F.col("n_hit") > 0, F.col("cleaned_text"))
    )
    second_pass_df = decontaminate(
        recheck_df.toDF("row", "text"),
        benchmark,
        "text",
        window,
        shard_bytes,
        block_bytes,
    )
    return second_pass_df.where("n_hit = 0").select("row.*")
