"""Document scoring with a recurrent language model trained on the full training corpus.

Each partition trains a model replica on its own texts, and the weights are averaged after each phase (McDonald, Hall
and Mann, "Distributed Training Strategies for the Structured Perceptron", 2010). The network reads and predicts every
word in bounded memory: the most frequent words (the head) each get an output, and the rest (the tail) are hashed into
buckets. Colliding words split their bucket's probability by their exact counts and still have distinct embeddings.
Out-of-vocabulary (OOV) words have no output and get a smoothed share of the total tail probability.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat
from math import isqrt, log, log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statustide.llm import gru
from statustide.llm.rows import with_struct_fields
from statustide.llm.texts import (
    iter_chunks,
    group_by_parent_index,
    map_texts,
    offsets_to_parent_indices,
    split_words,
    to_struct_array,
)
from statustide.operators.joins import salted_join
from statustide.operators.stored import Stored, materialize

SMOOTHING = 0.5
MAX_COMMON_TOKENS = 2**18
MAX_COMMON_TOKEN_LENGTH = 64
# Each replica shuffles all its weights regardless of input size, so small partitions are coalesced beyond this count.
BASE_REPLICAS = 8
MIN_TOKENS_PER_REPLICA = 2**19

# Words are never empty, so the empty string is a safe end-of-text token.
_END_TOKEN = ""
_CHUNK_BYTES = 8 * 2**20
# Use the same seed as Spark's xxhash64 so that hashes computed in Python match.
_SPARK_SEED = 42
_WEIGHTS_PER_ROW = 32
_UNCOMMON_TOKENS_SCHEMA = "array<struct<token string, lift float>>"
_PARTIAL_SCORE_SCHEMA = f"n_tokens long, n_known long, common_sum double, model_sum double, uncommon {_UNCOMMON_TOKENS_SCHEMA}"


@dataclass(frozen=True)
class ModelConfig:
    """Network dimensions and training schedule. Each training text is used in exactly one of the ``phases``.

    The top ``words`` words by frequency get dedicated weights. Every other word is hashed into one of ``tail_outputs``
    buckets. Its embedding is the sum of the bucket's row and one hashed row from each of two ``mark_rows``-row tables.
    """

    words: int = 2048
    classes: int = 40
    embedding: int = 16
    hidden: int = 24
    window: int = 16
    phases: int = 3
    learning_rate: float = 0.1
    seed: int = 0
    tail_outputs: int = 2**14
    mark_rows: int = 2**12


@dataclass(frozen=True)
class Vocabulary:
    """The network's outputs: one per ``head`` word, followed by one per hash bucket seen in training."""

    head: pa.Array
    slots: np.ndarray
    design: ModelConfig

    def encode(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's input ID and output ID. An unused bucket maps to the next used bucket's output."""
        output_ids = (
            pc.index_in(tokens, self.head).fill_null(-1).to_numpy().astype(np.int64)
        )
        in_tail = output_ids < 0
        tail_bytes = (
            tokens.filter(in_tail).cast(pa.binary()).to_numpy(zero_copy_only=False)
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, tail_bytes, repeat(_SPARK_SEED)),
            np.uint64,
            len(tail_bytes),
        )
        quotients, buckets = np.divmod(hashes.view(np.int64), self.design.tail_outputs)
        bucket_indices = np.searchsorted(
            self.slots, np.arange(self.design.tail_outputs)
        ) % len(self.slots)
        hash_ids = np.zeros_like(output_ids)
        output_ids[in_tail], hash_ids[in_tail] = (
            len(self.head) + bucket_indices[buckets],
            1 + quotients % self.design.mark_rows**2,
        )
        return output_ids + (len(self.head) + len(self.slots)) * hash_ids, output_ids


@dataclass(frozen=True)
class LanguageModel:
    """A trained network with its ``vocabulary``, the ``counts`` of all tokens, and each output's smoothed count."""

    weights: gru.Weights
    class_offsets: np.ndarray
    vocabulary: Vocabulary
    head_counts: pa.Array
    counts: Stored
    training_tokens: int
    smoothed_total: float
    output_totals: np.ndarray


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenize and dictionary-encode texts, returning the distinct tokens, flat token indices and per-text offsets."""
    words = split_words(texts)
    encoded = words.values.dictionary_encode()
    distinct_tokens = pa.concat_arrays(
        [encoded.dictionary.cast(pa.string()), pa.array([_END_TOKEN])]
    )
    token_indices = np.insert(
        encoded.indices.to_numpy(), words.offsets[1:], len(distinct_tokens) - 1
    )
    return distinct_tokens, token_indices, words.offsets + np.arange(len(words.offsets))


def _count_tokens(texts_df: DataFrame) -> Stored:
    """Count the occurrences of each ``token`` in the training texts (``count``) and in all texts (``uses``)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for is_training in (True, False):
                for chunk in iter_chunks(
                    batch["text"].filter(pc.equal(batch["training"], is_training)),
                    _CHUNK_BYTES,
                ):
                    distinct_tokens, token_indices, _ = _tokenize(chunk)
                    counts = np.bincount(token_indices)
                    yield pa.record_batch(
                        {
                            "token": distinct_tokens,
                            "count": counts * is_training,
                            "uses": counts,
                        }
                    )

    partial_counts_df = texts_df.mapInArrow(
        count_partition, "token string, count long, uses long"
    )
    counts_df = partial_counts_df.groupBy("token").agg(
        F.sum("count").alias("count"), F.sum("uses").alias("uses")
    )
    return materialize(
        counts_df,
        count=F.sum("count"),
        uses=F.sum("uses"),
        distinct=F.count_if(F.col("count") > 0),
    )


def _top_tokens(counts: Stored, metric: str, limit: int) -> pa.Table:
    """Return the top ``limit`` short tokens by ``metric``. A minimum frequency filter keeps the sort small."""
    threshold = (counts.metrics[metric] or 0) // (256 * limit)
    candidates_df = counts.rows.where(
        (F.col(metric) > threshold)
        & (F.octet_length("token") <= MAX_COMMON_TOKEN_LENGTH)
    )
    return (
        candidates_df.orderBy(F.desc(metric), "token")
        .limit(limit)
        .select("token", "count")
        .toArrow()
    )


def _count_tail_buckets(
    counts: Stored, head: pa.Array, num_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hash buckets of the training words outside ``head``, and each bucket's smoothed count."""
    head_df = counts.rows.sparkSession.createDataFrame(pa.table({"token": head}))
    tail_df = counts.rows.where("count > 0").join(F.broadcast(head_df), "token", "anti")
    bucket = F.pmod(F.xxhash64("token"), num_buckets).alias("slot")
    totals = (
        tail_df.groupBy(bucket)
        .agg(F.sum(F.col("count") + SMOOTHING).alias("total"))
        .toArrow()
        .sort_by("slot")
    )
    if not len(totals):
        return np.zeros(1, np.int64), np.array([SMOOTHING])
    # Each bucket reserves the same fraction of its probability mass for OOV words.
    bucket_totals = totals["total"].to_numpy()
    return totals["slot"].to_numpy(), bucket_totals * (
        1 + SMOOTHING / bucket_totals.sum()
    )


def _train_phase(
    texts_df: DataFrame,
    weights: gru.Weights,
    class_offsets: np.ndarray,
    vocabulary: Vocabulary,
    window: int,
    learning_rate: float,
) -> gru.Weights:
    """Train one replica per partition and average their parameters, weighted by token count."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replica = gru.GRU(weights, class_offsets)
        num_tokens = 0
        for batch in batches:
            for chunk in iter_chunks(batch["text"], _CHUNK_BYTES):
                distinct_tokens, token_indices, _ = _tokenize(chunk)
                input_ids, _ = vocabulary.encode(distinct_tokens)
                replica.train(input_ids[token_indices], window, learning_rate)
                num_tokens += len(token_indices)
        if num_tokens:
            flat_weights = np.concatenate(
                [value.ravel() for value in replica.weights.values()]
            )
            row_ids = np.arange(-(-len(flat_weights) // _WEIGHTS_PER_ROW))
            rows = group_by_parent_index(
                pa.array(flat_weights),
                np.arange(len(flat_weights)) // _WEIGHTS_PER_ROW,
                len(row_ids),
            )
            yield pa.record_batch(
                {
                    "place": row_ids,
                    "weights": rows,
                    "seen": np.full(len(row_ids), num_tokens),
                }
            )

    replicas_df = texts_df.mapInArrow(
        train_partition, "place long, weights array<float>, seen long"
    )
    mean_exprs = ", ".join(
        f"FLOAT(sum(DOUBLE(get(weights, {i})) * seen) / sum(seen))"
        for i in range(_WEIGHTS_PER_ROW)
    )
    # Each task emits each row ID once, so map-side aggregation would only widen the shuffled weights to doubles.
    grouped_weights = replicas_df.repartition("place").groupBy("place")
    mean_weights = (
        grouped_weights.agg(F.expr(f"array({mean_exprs}) AS weights"))
        .toArrow()
        .sort_by("place")
    )
    if not len(mean_weights):
        return weights
    end_offsets = np.cumsum([value.size for value in weights.values()])
    *parts, _padding = np.split(
        pc.list_flatten(mean_weights["weights"]).to_numpy(), end_offsets
    )
    return {
        name: part.reshape(value.shape)
        for (name, value), part in zip(weights.items(), parts)
    }


def train_language_model(
    documents: DataFrame,
    text_col: str = "text",
    training: Column | None = None,
    design: ModelConfig = ModelConfig(),
) -> LanguageModel:
    """Train a language model on the rows where ``training`` is true (all rows by default).

    Texts are split on ASCII whitespace with A-Z lowercased, and each gets one end token, even if null or empty.
    Rows are not deduplicated. Non-training rows are only used to determine which tokens scoring looks up most often.
    """
    is_training = (
        F.lit(True) if training is None else F.coalesce(training, F.lit(False))
    )
    texts_df = documents.select(
        F.make_valid_utf8(text_col).alias("text"), is_training.alias("training")
    )
    counts = _count_tokens(texts_df)
    num_tokens = counts.metrics["count"] or 0
    smoothed_total = num_tokens + SMOOTHING * (counts.metrics["distinct"] + 1)

    top_tokens = _top_tokens(counts, "count", design.words).to_pydict()
    end_row = counts.rows.where(F.col("token") == _END_TOKEN).first()
    count_by_token = {_END_TOKEN: end_row["count"] if end_row else 0} | dict(
        zip(top_tokens["token"], top_tokens["count"])
    )
    smoothed_counts = np.array(list(count_by_token.values())) + SMOOTHING
    head = pa.array(count_by_token.keys(), pa.string())
    buckets, bucket_totals = _count_tail_buckets(counts, head, design.tail_outputs)
    output_totals = np.append(smoothed_counts, bucket_totals)
    vocabulary = Vocabulary(head, buckets, design)

    num_groups = isqrt(len(buckets))
    group_ends = len(head) + np.arange(1, num_groups + 1) * len(buckets) // num_groups
    class_offsets = np.unique(
        [
            *gru.frequency_class_offsets(smoothed_counts, design.classes - 1),
            len(head),
            *group_ends,
        ]
    )
    weights = gru.initialize_weights(
        output_totals,
        class_offsets,
        design.embedding,
        design.hidden,
        design.seed,
        num_groups,
        design.mark_rows,
    )
    num_replicas = max(
        num_tokens // (max(design.phases, 1) * MIN_TOKENS_PER_REPLICA), BASE_REPLICAS
    )
    for phase in range(design.phases):
        phase_df = texts_df.where(
            F.col("training") & (F.pmod(F.xxhash64("text"), design.phases) == phase)
        ).select("text")
        learning_rate = design.learning_rate * (1 - phase / design.phases)
        weights = _train_phase(
            phase_df.coalesce(num_replicas),
            weights,
            class_offsets,
            vocabulary,
            design.window,
            learning_rate,
        )
    head_counts = pa.array(count_by_token.values(), pa.int64())
    return LanguageModel(
        weights,
        class_offsets,
        vocabulary,
        head_counts,
        counts,
        num_tokens,
        smoothed_total,
        output_totals,
    )


def _score_chunk(
    texts: pa.Array,
    network: gru.GRU,
    vocabulary: Vocabulary,
    output_totals: np.ndarray,
    common_counts: pa.Table,
) -> pa.Array:
    """Return each text's partial scores from the network and common tokens, plus the tokens that need a count lookup."""
    distinct_tokens, token_indices, offsets = _tokenize(texts)
    input_ids, output_ids = vocabulary.encode(distinct_tokens)
    counts = (
        common_counts["count"]
        .take(pc.index_in(distinct_tokens, common_counts["token"].combine_chunks()))
        .fill_null(-1)
        .to_numpy()
    )
    log_counts = np.log10(np.where(counts < 0, 1, counts + SMOOTHING))
    log_shares = log_counts - np.log10(output_totals)[output_ids]
    scores = network.log_probabilities(input_ids[token_indices], offsets) / log(10)

    # Use the context-free share of the tail for possible OOV words. Contextual lift only applies to training words.
    head_size = len(vocabulary.head)
    unknown_positions = np.flatnonzero(
        ((counts <= 0) & (output_ids >= head_size))[token_indices]
    )
    log_priors = np.log10(output_totals / output_totals[head_size:].sum()).astype(
        scores.dtype
    )[output_ids[token_indices[unknown_positions]]]
    lifts, scores[1, unknown_positions] = (
        scores[1, unknown_positions] - log_priors,
        log_priors,
    )
    needs_lookup = counts[token_indices[unknown_positions]] < 0
    uncommon = to_struct_array(
        token=distinct_tokens.take(token_indices[unknown_positions[needs_lookup]]),
        lift=lifts[needs_lookup],
    )

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values[token_indices], offsets[:-1])

    return to_struct_array(
        n_tokens=np.diff(offsets),
        n_known=sum_per_text((counts > 0).astype(np.int64)),
        common_sum=sum_per_text(log_counts),
        model_sum=np.add.reduceat(scores.sum(axis=0, dtype=float), offsets[:-1])
        + sum_per_text(log_shares),
        uncommon=group_by_parent_index(
            uncommon,
            offsets_to_parent_indices(offsets)[unknown_positions[needs_lookup]],
            len(texts),
        ),
    )


def score_documents(
    documents: DataFrame,
    model: LanguageModel,
    id_col: str = "doc_id",
    text_col: str = "text",
    common_tokens: int = MAX_COMMON_TOKENS,
) -> DataFrame:
    """Return each row's ID with ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` and ``score``.

    ``score`` is the text's log10 probability under the model, and ``base_score`` is its log10 probability under a
    unigram model with add-half smoothing over the same counts. A null or empty text is scored as a single end token.
    Rows are scored independently, regardless of ID, and other columns are ignored. Counts for the head and up to
    ``common_tokens`` frequent tokens are broadcast and the rest are joined, which avoids shuffling frequent words.
    """
    head_counts = pa.table({"token": model.vocabulary.head, "count": model.head_counts})
    common_counts = pa.concat_tables(
        [head_counts, _top_tokens(model.counts, "uses", common_tokens)]
    )
    sc = documents.sparkSession.sparkContext
    broadcast_model = sc.broadcast(
        (
            model.weights,
            model.class_offsets,
            model.vocabulary,
            model.output_totals,
            common_counts,
        )
    )

    def score_texts(texts: pa.Array) -> pa.Array:
        weights, class_offsets, *lookup_tables = broadcast_model.value
        return _score_chunk(texts, gru.GRU(weights, class_offsets), *lookup_tables)

    texts_df = documents.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text")
    )
    partial_scores_df = with_struct_fields(
        texts_df, map_texts("text", score_texts, _PARTIAL_SCORE_SCHEMA, _CHUNK_BYTES)
    ).drop("text")
    partial_scores_df = materialize(
        partial_scores_df.withColumn("row", F.monotonically_increasing_id())
    ).rows

    uncommon_df = partial_scores_df.select("row", F.inline("uncommon"))
    matched_df = salted_join(
        uncommon_df, model.counts.rows.where("count > 0"), ["token"], size="uses"
    )
    gain = F.sum(F.log10(1 + F.col("count") / SMOOTHING))
    gains_df = matched_df.groupBy("row").agg(
        F.count("*").alias("found"), gain.alias("gain"), F.sum("lift").alias("lift")
    )
    joined_df = partial_scores_df.withColumn("uncommon", F.size("uncommon")).join(
        gains_df, "row", "left"
    )
    uncommon_sum = F.col("uncommon") * log10(SMOOTHING) + F.coalesce("gain", F.lit(0.0))
    return joined_df.select(
        F.col("id").alias(id_col),
        "n_tokens",
        (F.col("n_known") + F.coalesce("found", F.lit(0))).alias("n_known"),
        (
            F.col("common_sum")
            + uncommon_sum
            - F.col("n_tokens") * log10(model.smoothed_total)
        ).alias("base_score"),
        (F.col("model_sum") + uncommon_sum + F.coalesce("lift", F.lit(0.0))).alias(
            "score"
        ),
    )
