"""Mix sources according to target weights using a low-discrepancy schedule.

The mix is a sequence of *slots*, each holding a fixed-size block of words from one source. Slot ``i`` is assigned to
the source whose cumulative weight interval contains the ``i``-th van der Corput point. Any contiguous range of slots
therefore approximates the target proportions, and each source receives exactly its allocated number of blocks overall.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statustide.functions.columns import let
from statustide.llm import spans
from statustide.llm.rows import (
    deduplicate_documents,
    document_key,
    unique_column_name,
    with_struct_fields,
)
from statustide.llm.texts import WORD_PATTERN
from statustide.operators.joins import HotKeys, lookup_join
from statustide.operators.ordered import sum_before, with_running_aggregates
from statustide.operators.stored import Stored, materialize
from statustide.session import get_shuffle_partitions

_WORD_WITH_SEPARATORS_PATTERN = (
    r"\G[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++[\x20\x09-\x0D]*+"
)


@dataclass(frozen=True)
class MixConfig:
    """Mix settings: ``share`` is the word budget as a fraction of the corpus; ``most_epochs`` caps epochs per source."""

    share: float = 1.0
    most_epochs: int = 3
    block_words: int = 2048
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """The assignment of document spans to slots in a mix.

    ``documents`` has a ``row`` number, ``key``, ``source`` and ``size`` for each input row. ``sources`` has the
    ``source_size`` and ``target`` of each source. Each row of ``pieces`` maps the span ``words`` of a ``row``, for a
    given ``epoch``, to a ``position`` in a ``slot``.
    """

    documents: DataFrame
    sources: Stored
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return ``id``, ``source``, ``size``, ``source_size``, ``target`` and words ``taken`` for each input row."""
        words_taken_df = self.pieces.groupBy("row").agg(
            F.sum(F.expr("words.end - words.start")).alias("taken")
        )
        usage_df = lookup_join(
            self.documents.join(words_taken_df, "row", "left"),
            self.sources,
            ["source"],
            size="documents",
        )
        return usage_df.selectExpr(
            "key.id",
            "source",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
        )


def assign_cyclic_weights(
    documents: DataFrame, weights: Sequence[float], source_col: str = "source"
) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""
    sources_df = documents.select(F.col(source_col).alias("source")).distinct()
    ranked_df = with_running_aggregates(
        sources_df, [], [F.isnull("source"), "source"], place=sum_before(F.lit(1))
    )
    return ranked_df.select(
        "source",
        F.lit(list(weights))[(F.col("place") % len(weights)).cast("int")].alias(
            "weight"
        ),
    )


def _allocate_targets(sources: Stored, config: MixConfig) -> DataFrame:
    """Allocate targets by water-filling: raise words per unit weight until uncapped sources use the remaining budget."""
    cap = (config.most_epochs * F.col("source_size")).cast("double")
    budget = config.share * (sources.metrics["words"] or 0)
    words_per_weight = 0.0
    while True:
        is_capped = F.col("weight") * words_per_weight >= cap
        capped_words, uncapped_weight = sources.rows.agg(
            F.sum(F.when(is_capped, cap)), F.sum(F.when(~is_capped, F.col("weight")))
        ).first()
        next_words_per_weight = (
            (budget - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if next_words_per_weight <= words_per_weight:
            return sources.rows.withColumn(
                "target", F.least(cap, F.col("weight") * words_per_weight)
            )
        words_per_weight = next_words_per_weight


def _van_der_corput(index: Column, num_bits: int) -> Column:
    """Return the van der Corput point scaled by ``2**num_bits``, which is the bit-reversed index."""
    return F.conv(F.reverse(F.lpad(F.bin(index), num_bits, "0")), 2, 10).cast("long")


def _schedule_slots(sources: Stored) -> DataFrame:
    """Assign each ``slot`` a ``source`` and a ``block``, its rank among that source's slots."""
    spark = sources.rows.sparkSession
    num_blocks = sources.metrics["blocks"] or 0
    intervals_df = with_running_aggregates(
        sources.rows.where("blocks > 0"), [], ["source"], low=sum_before("blocks")
    )
    # Bin points and intervals so the range join becomes an equi-join, using at least as many bins as sources.
    bin_width = max(
        1,
        num_blocks // max(sources.metrics["count"], 4 * get_shuffle_partitions(spark)),
    )
    bins = F.explode(
        F.sequence(
            F.expr(f"low DIV {bin_width}"),
            F.expr(f"(low + blocks - 1) DIV {bin_width}"),
        )
    )
    binned_intervals_df = intervals_df.select(
        "source", "low", "blocks", bins.alias("cell")
    )

    num_bits = max(1, (num_blocks - 1).bit_length())
    points_df = spark.range(2**num_bits).select(
        F.col("id").alias("slot"), _van_der_corput(F.col("id"), num_bits).alias("point")
    )
    joined_df = (
        points_df.where(F.col("point") < num_blocks)
        .withColumn("cell", F.expr(f"point DIV {bin_width}"))
        .join(binned_intervals_df, "cell")
    )
    slots_df = joined_df.where("point >= low AND point < low + blocks").select(
        "source", "slot"
    )
    return with_running_aggregates(
        slots_df, ["source"], ["slot"], block=sum_before(F.lit(1))
    )


def _pack_blocks(documents: DataFrame, sources: Stored, config: MixConfig) -> DataFrame:
    """Concatenate each source's documents, reshuffled per epoch, and split them into blocks up to its quota."""
    eligible_df = lookup_join(
        documents.where("size > 0"), sources, ["source"], size="documents"
    ).where("quota > 0")
    epochs_df = eligible_df.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.expr("(quota - 1) DIV source_size")))
    )
    sort_key = F.xxhash64("key", "epoch", F.lit(config.seed)).alias("draw")
    shuffled_df = epochs_df.select("source", "epoch", sort_key, "row", "size", "quota")
    offsets_df = with_running_aggregates(
        shuffled_df, ["source"], ["epoch", "draw", "row"], offset=sum_before("size")
    )

    block_size = config.block_words
    end_sql = "least(offset + size, quota)"
    block_ids = F.expr(
        f"sequence(offset DIV {block_size}, ({end_sql} - 1) DIV {block_size})"
    )
    pieces_df = offsets_df.where("offset < quota").withColumn(
        "block", F.explode(block_ids)
    )
    piece_start = F.expr(f"greatest(offset, block * {block_size})")
    piece_end = F.expr(f"least({end_sql}, (block + 1) * {block_size})")
    word_span = spans.span(piece_start - F.col("offset"), piece_end - F.col("offset"))
    return pieces_df.select(
        "source",
        "block",
        (piece_start % block_size).alias("position"),
        "row",
        "epoch",
        word_span.alias("words"),
    )


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    config: MixConfig = MixConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> MixPlan:
    """Plan a mix of ``documents`` according to ``weights`` (source, weight), without shuffling any text.

    A source's target is its weighted share of the word budget; any excess over its cap is redistributed to the others.
    Each source contributes exactly its target, rounded to a whole word, so its last block may be partial. Slot numbers
    are ordered but not consecutive.

    Null is treated as a regular source, and a source without a weight contributes nothing. Null and blank texts have
    size 0 and are not scheduled. Duplicate rows count as separate documents. Other columns are ignored, and the result
    is deterministic.
    """
    word_count = F.coalesce(
        F.regexp_count(text_col, F.lit(WORD_PATTERN)), F.lit(0)
    ).cast("long")
    doc_sizes_df = documents.select(
        F.monotonically_increasing_id(),
        document_key(id_col, text_col),
        source_col,
        word_count,
    )
    doc_sizes_df = materialize(doc_sizes_df.toDF("row", "key", "source", "size")).rows

    counts_df = doc_sizes_df.selectExpr(
        "source", "size AS source_size", "1 AS documents", "0D AS weight"
    )
    combined_df = counts_df.union(
        weights.selectExpr("source", "0L", "0", "CAST(weight AS DOUBLE)")
    )
    source_totals_df = combined_df.groupBy("source").agg(
        *(F.sum(name).alias(name) for name in counts_df.columns[1:])
    )
    targets_df = _allocate_targets(
        materialize(source_totals_df, words=F.sum("source_size")), config
    )
    quotas_df = targets_df.withColumn("quota", F.round("target").cast("long"))
    block_counts_df = quotas_df.withColumn(
        "blocks", F.expr(f"(quota + {config.block_words - 1}) DIV {config.block_words}")
    )
    sources = materialize(block_counts_df, blocks=F.sum("blocks"), count=F.count("*"))

    # A struct join key makes the join null-safe for the null source.
    join_key = F.struct("source", "block").alias("place")
    schedule_df = _schedule_slots(sources).select(join_key, "slot")
    pieces_df = (
        _pack_blocks(doc_sizes_df, sources, config)
        .select(join_key, "position", "row", "epoch", "words")
        .join(schedule_df, "place")
    )
    return MixPlan(
        doc_sizes_df,
        sources,
        pieces_df.select("slot", "position", "place.source", "row", "epoch", "words"),
    )


def materialize_mix(
    documents: DataFrame,
    plan: MixPlan,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Return one row per planned piece, with its document's columns and ``text_col`` sliced to that piece.

    ``slot`` and ``position`` give the read order, ``epoch`` the repetition, and ``first_word`` and ``n_words`` the
    span within the document. Existing columns with these names are overwritten. Concatenating consecutive pieces
    reconstructs the original text.
    """
    key_col, pieces_col, piece_col, salt_col = temp_cols = [
        unique_column_name() for _ in range(4)
    ]
    placement = F.struct("source", "slot", "position", "epoch", "words")
    pieces_by_row_df = plan.pieces.groupBy("row").agg(
        F.sort_array(F.collect_list(placement)).alias(pieces_col)
    )
    keyed_pieces_df = plan.documents.join(pieces_by_row_df, "row").select(
        F.col("key").alias(key_col), pieces_col
    )

    def slice_pieces(words: Column) -> Column:
        def build_piece(piece: Column) -> Column:
            return F.struct(
                spans.concat_slice(words, piece["words"]).alias(text_col),
                piece["source"].alias(source_col),
                *(piece[name].alias(name) for name in ("slot", "position", "epoch")),
                piece["words"]["start"].alias("first_word"),
                (piece["words"]["end"] - piece["words"]["start"]).alias("n_words"),
            )

        return F.transform(pieces_col, build_piece)

    exploded_pieces = F.explode(
        let(
            F.regexp_extract_all(text_col, F.lit(_WORD_WITH_SEPARATORS_PATTERN), 0),
            slice_pieces,
        )
    )
    # All duplicates of a row join to one copy of its text, so salt hot keys to spread the work across tasks.
    hot_keys = HotKeys.find(
        plan.documents.groupBy(F.col("key").alias(key_col)).count(),
        [key_col],
        "count",
        salt_col,
    )
    texts_df = hot_keys.replicate(
        deduplicate_documents(documents, id_col, text_col, key_col)
    )
    joined_df = texts_df.join(hot_keys.scatter(keyed_pieces_df), hot_keys.join_keys)
    return with_struct_fields(
        joined_df.withColumn(piece_col, exploded_pieces), F.col(piece_col)
    ).drop(*temp_cols)
