"""Topic modeling for statuses in a single language.

Statuses are too short to mix topics, and most of their words are not topical. The model therefore assumes one
topic per status, with each word drawn from either that topic or a corpus-wide background distribution (Zhao et al.,
ECIR 2011). The model is a table with one row per word, fitted by expectation-maximization (EM). Each iteration
joins it to the term frequencies, which stay partitioned by status: model rows for the most frequent words are
broadcast, and only the few occurrences of the remaining words are shuffled.
"""

from collections.abc import Collection
from dataclasses import replace
from math import log
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statustide.files import new_work_path
from statustide.functions.text import content_words, term_frequencies
from statustide.operators.joins import BROADCAST_BYTES, laid_out, lookup_join
from statustide.operators.ranking import top_k
from statustide.operators.stored import Stored, materialize
from statustide.sources.archive import read_unique_statuses
from statustide.sources.tables import read_stop_words

BACKGROUND_WEIGHT = 0.7
MIN_RELATIVE_GAIN = 0.01
MAX_COMMON_WORD_LENGTH = 24

# Appended once to each status so that its row accumulates status-level totals. Real words are never empty.
_STATUS_SENTINEL = ""


class TopicModel(NamedTuple):
    """Status counts per topic, a table keyed by ``word``, and the log likelihood from the last EM iteration.

    The table holds each word's ``occurrences``, its ``background`` probability, and its probability ``topic_<n>``
    under each topic.
    """

    sizes: dict[str, float]
    words: Stored
    likelihood: float


class _RareWords(NamedTuple):
    """The filter ``condition`` and term-frequency rows (``terms``) for words excluded from the broadcast."""

    condition: Column
    terms: DataFrame


def _word_probability_sql(topic: str) -> str:
    """Return SQL for a word's probability under the mixture of ``topic`` and the background distribution."""
    return f"({1 - BACKGROUND_WEIGHT}D * {topic} + {BACKGROUND_WEIGHT}D * background)"


def _build_model_from_counts(
    counts: DataFrame, topics: Collection[str], replacing: Stored | None = None
) -> TopicModel:
    """Materialize the per-topic word counts and normalize them to probabilities."""
    is_word = f"word != '{_STATUS_SENTINEL}'"

    def sum_by_topic(condition: str) -> Column:
        return F.expr(
            f"array({', '.join(f'zeroifnull(sum(IF({condition}, {topic}, 0)))' for topic in topics)})"
        )

    likelihood = F.expr(f"zeroifnull(sum(IF({is_word}, 0, likelihood)))")
    stored = materialize(
        counts,
        None,
        replacing,
        words=sum_by_topic(is_word),
        sizes=sum_by_topic(f"NOT {is_word}"),
        fit=likelihood,
    )
    prob_exprs = (
        f"{topic} / {total}D AS {topic}"
        for topic, total in zip(topics, stored.metrics["words"])
    )
    words = replace(
        stored,
        rows=stored.rows.where(is_word).selectExpr(
            "word", "occurrences", "background", *prob_exprs
        ),
    )
    sizes = {topic: size + 1 for topic, size in zip(topics, stored.metrics["sizes"])}
    return TopicModel(sizes, words, stored.metrics["fit"])


def _split_rare_words(terms: DataFrame, model: TopicModel) -> _RareWords | None:
    """Split off enough rare words to broadcast the rest of the model. Return None if the whole model fits."""
    max_broadcast_rows = BROADCAST_BYTES // (
        MAX_COMMON_WORD_LENGTH + 8 * (len(model.sizes) + 1)
    )
    if (
        model.words.size <= BROADCAST_BYTES
        and model.words.rows.count() <= max_broadcast_rows
    ):
        return None
    top_counts = (
        model.words.rows.select("occurrences")
        .orderBy(F.desc("occurrences"))
        .limit(max_broadcast_rows + 1)
    )
    cutoff = top_counts.agg(F.min("occurrences")).first()[0]
    is_rare = (F.col("occurrences") <= cutoff) | (
        F.octet_length("word") > MAX_COMMON_WORD_LENGTH
    )
    common_words = replace(
        model.words.where(~is_rare).select("word", "occurrences"), size=BROADCAST_BYTES
    )
    rare_terms = lookup_join(
        terms.where(F.col("word") != _STATUS_SENTINEL),
        common_words,
        ["word"],
        "anti",
        "occurrences",
    )
    return _RareWords(is_rare, materialize(rare_terms).rows)


def _compute_topic_log_probs(
    terms: DataFrame, rare: _RareWords | None, model: TopicModel
) -> DataFrame:
    """Compute the log probability ``topic_<n>`` of each non-empty status's words under every topic."""
    topics = list(model.sizes)
    log_probs = model.words.select(
        "word",
        "occurrences",
        *(F.expr(f"ln{_word_probability_sql(topic)} AS {topic}") for topic in topics),
    )

    def sum_log_probs(
        term_counts: DataFrame, words: Stored, how: str = "inner", prefix: str = ""
    ) -> DataFrame:
        sums = (F.expr(f"sum(tf * {topic}) AS {prefix}{topic}") for topic in topics)
        return (
            lookup_join(term_counts, words, ["word"], how, "occurrences")
            .groupBy("status_id")
            .agg(*sums)
        )

    if rare is None:
        return sum_log_probs(terms, log_probs)
    common_words = replace(log_probs.where(~rare.condition), size=BROADCAST_BYTES)
    common_sums = sum_log_probs(
        terms.where(F.col("word") != _STATUS_SENTINEL), common_words, "left"
    )
    joined = common_sums.join(
        sum_log_probs(rare.terms, log_probs.where(rare.condition), prefix="rare_"),
        "status_id",
        "left",
    )
    return joined.selectExpr(
        "status_id",
        *(f"zeroifnull({name}) + zeroifnull(rare_{name}) AS {name}" for name in topics),
    )


def _compute_topic_posteriors(
    terms: DataFrame, rare: _RareWords | None, model: TopicModel
) -> DataFrame:
    """Compute each status's posterior probability ``topic_<n>`` for every topic, and its log ``likelihood``."""
    topics = list(model.sizes)
    num_statuses = sum(model.sizes.values())
    log_joint_exprs = (
        f"{topic} + {log(size / num_statuses)}D AS {topic}"
        for topic, size in model.sizes.items()
    )
    return (
        _compute_topic_log_probs(terms, rare, model)
        .selectExpr("status_id", *log_joint_exprs)
        .withColumn("best", F.array_max(F.array(*topics)))
        .selectExpr(
            "status_id",
            "best",
            *(f"exp({topic} - best) AS {topic}" for topic in topics),
        )
        .withColumn("odds", F.expr(" + ".join(topics)))
        .selectExpr(
            "status_id",
            "best + ln(odds) AS likelihood",
            *(f"{topic} / odds AS {topic}" for topic in topics),
        )
    )


def _run_em_iteration(
    terms: DataFrame, rare: _RareWords | None, model: TopicModel
) -> TopicModel:
    """Compute topic posteriors per status (E-step), then re-estimate the model from expected counts (M-step)."""
    topics = list(model.sizes)
    sums = (F.expr(f"sum(tf * {topic}) AS expected_{topic}") for topic in topics)
    with_posteriors = terms.join(
        _compute_topic_posteriors(terms, rare, model), "status_id"
    )
    expected_counts = with_posteriors.groupBy("word").agg(
        F.sum("likelihood").alias("likelihood"), *sums
    )
    # Keep the part of each count not explained by the background; one pseudo-count per topic avoids zero probabilities.
    count_exprs = (
        f"IF(word = '{_STATUS_SENTINEL}', expected_{topic},"
        f" expected_{topic} * {1 - BACKGROUND_WEIGHT}D * {topic} / {_word_probability_sql(topic)} + background) AS {topic}"
        for topic in topics
    )
    joined = expected_counts.join(model.words.rows, "word", "left")
    return _build_model_from_counts(
        joined.selectExpr(
            "word", "occurrences", "background", "likelihood", *count_exprs
        ),
        topics,
        model.words,
    )


def fit_topics(
    documents: DataFrame, topics: int, seed: int
) -> tuple[TopicModel, DataFrame]:
    """Fit a topic model to rows of ``status_id`` and ``words``; return it with each status's topic ``shares``.

    EM stops once an iteration improves the log likelihood by at most ``MIN_RELATIVE_GAIN`` of the cumulative gain.
    """
    topic_cols = [f"topic_{i}" for i in range(topics)]
    term_freqs = term_frequencies(F.array_append("words", _STATUS_SENTINEL))
    is_word = F.col("word") != _STATUS_SENTINEL
    stored = materialize(
        documents.select("status_id", F.inline(term_freqs)),
        total=F.sum(F.when(is_word, F.col("tf"))),
    )
    counts = (
        stored.rows.where(is_word).groupBy("word").agg(F.sum("tf").alias("occurrences"))
    )
    words = counts.withColumns(
        {
            "background": F.col("occurrences") / stored.metrics["total"],
            "likelihood": F.lit(0.0),
        }
    )
    uniform_draws = {
        name: f"(pmod(xxhash64(word, '{name}', {seed:d}), {2**52}) + 0.5D) / {2**52}"
        for name in topic_cols
    }
    initial_counts = words.selectExpr(
        "*",
        *(
            f"-background * ln({draw}) AS {name}"
            for name, draw in uniform_draws.items()
        ),
    )

    model = _build_model_from_counts(initial_counts, topic_cols)
    likelihoods = []
    rare = _split_rare_words(stored.rows, model)
    with laid_out(stored, "status_id") as terms:
        while len(likelihoods) < 2 or likelihoods[-1] - likelihoods[
            -2
        ] > MIN_RELATIVE_GAIN * abs(likelihoods[-1] - likelihoods[0]):
            model = _run_em_iteration(terms, rare, model)
            likelihoods.append(model.likelihood)
    return model, _compute_topic_posteriors(stored.rows, rare, model).select(
        "status_id", F.array(*topic_cols).alias("shares")
    )


def discover_topics(
    statuses: DataFrame,
    stop_words: Collection[str],
    directory: str,
    topics: int = 12,
    k: int = 10,
    seed: int = 1,
) -> DataFrame:
    """Return each topic's ``k`` most probable words with their ``weight``. Status ids must be unique.

    The topic ``shares`` of every status that has a content word are written to ``directory/shares``.
    """
    documents = statuses.select(
        "status_id", content_words("text", stop_words).alias("words")
    )
    model, shares = fit_topics(documents, topics, seed)
    shares.write.parquet(f"{directory}/shares")
    weights = model.words.rows.select(
        "word", F.posexplode(F.array(*model.sizes)).alias("topic", "weight")
    )
    return top_k(weights, ["topic"], [F.desc("weight"), "word"], k).select(
        "topic", "rank", "word", "weight"
    )


def status_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit twelve topics to the English statuses and return the top ten words for each."""
    english_statuses = read_unique_statuses(spark, data_dir).where("lang = 'en'")
    return discover_topics(
        english_statuses,
        read_stop_words(spark, data_dir),
        new_work_path(spark, "topics"),
    )
