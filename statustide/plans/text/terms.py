"""Term counts, TF-IDF weights, vocabulary-based count vectors and feature hashing collision metrics."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statustide.files import new_work_path
from statustide.functions.columns import with_null_sentinel
from statustide.functions.text import term_frequencies, tokenize
from statustide.functions.vectors import VECTOR_SIZE, slots, build_hashing_tf
from statustide.operators.joins import lookup_join
from statustide.operators.ordered import sum_before, with_running_aggregates
from statustide.operators.stored import Stored, open_stored, materialize
from statustide.sources.archive import read_texts

CANDIDATE_VECTOR_SIZES = (2**12, 2**16, 2**18, 2**20)


def count_terms(statuses: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per status and distinct ``word``, with its term frequency ``tf`` and the ``keep_cols``."""
    return statuses.select(*keep_cols, F.inline(term_frequencies(tokenize("text"))))


def count_occurrences(statuses: DataFrame) -> DataFrame:
    """Count the ``occurrences`` of each ``word`` across all statuses."""
    words = statuses.select(F.explode(tokenize("text")).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("occurrences"))


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute term frequencies for each archived status."""
    return count_terms(read_texts(spark, data_dir), "capture_id", "status_id")


@dataclass(frozen=True)
class DocumentFrequencies:
    """Materialized document frequency (``df``) per ``word``; a null sentinel word holds the total status count."""

    table: Stored
    statuses: int

    @classmethod
    def fit(cls, statuses: DataFrame, path: str) -> "DocumentFrequencies":
        """Compute document frequencies in a single pass and write them to ``path``."""
        words = statuses.select(
            F.explode(with_null_sentinel(F.array_distinct(tokenize("text")))).alias(
                "word"
            )
        )
        table = materialize(
            words.groupBy("word").agg(F.count("*").alias("df")),
            path,
            statuses=F.max("df"),
        )
        return cls(table, table.metrics["statuses"] or 0)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DocumentFrequencies":
        """Load previously fitted document frequencies for weighting new statuses."""
        table = open_stored(spark, path)
        return cls(table, table.rows.agg(F.max("df")).first()[0] or 0)

    def weigh(self, terms: DataFrame) -> DataFrame:
        """Add ``df`` and the TF-IDF ``weight`` to the output of ``count_terms``; unseen words get a ``df`` of 0."""
        joined = lookup_join(terms, self.table, ["word"], "left", size="df").withColumn(
            "df", F.zeroifnull("df")
        )
        return joined.withColumn(
            "weight", F.col("tf") * F.ln((self.statuses + 1) / (F.col("df") + 1))
        )


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF weights for the terms in each archived status."""
    statuses = read_texts(spark, data_dir)
    frequencies = DocumentFrequencies.fit(
        statuses, new_work_path(spark, "document-frequencies")
    )
    return frequencies.weigh(count_terms(statuses, "capture_id"))


def fit_vocabulary(
    word_counts: DataFrame, size: int = VECTOR_SIZE, path: str | None = None
) -> Stored:
    """Materialize the top ``size`` words by ``occurrences`` with a zero-based ``slot`` index, breaking ties by word.

    The ``words`` metric holds the actual vocabulary size.
    """
    indexed = with_running_aggregates(
        word_counts, [], [-F.col("occurrences"), "word"], slot=sum_before(F.lit(1))
    )
    top_words = indexed.where(F.col("slot") < size).withColumn(
        "slot", F.col("slot").cast("int")
    )
    return materialize(top_words, path, words=F.count("*"))


def vectorize(documents: DataFrame, key: str, vocabulary: Stored) -> DataFrame:
    """Encode ``words`` as a sparse vector per ``key``: sorted vocabulary indices (``slots``) and their ``counts``."""
    terms = documents.select(key, F.inline_outer(term_frequencies("words")))
    entry = F.when(
        F.col("slot").isNotNull(),
        F.struct("slot", F.col("tf").cast("double").alias("tf")),
    )
    return (
        lookup_join(terms, vocabulary, ["word"], "left", size="occurrences")
        .groupBy(key)
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
        .selectExpr(key, "entries.slot AS slots", "entries.tf AS counts")
    )


def vocabulary_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build term-frequency vectors over a fitted vocabulary, as a collision-free alternative to feature hashing."""
    statuses = read_texts(spark, data_dir)
    vocabulary = fit_vocabulary(
        count_occurrences(statuses), path=new_work_path(spark, "vocabulary")
    )
    vectors = vectorize(
        statuses.withColumn("words", tokenize("text")), "capture_id", vocabulary
    )
    return vectors.withColumn("vocabulary_size", F.lit(vocabulary.metrics["words"]))


def measure_collisions(
    word_counts: DataFrame, sizes: Sequence[int] = CANDIDATE_VECTOR_SIZES
) -> DataFrame:
    """For each vector size, count the words that share a hash bucket with another word."""
    hashed = word_counts.withColumn("words", F.array("word"))
    for size in sizes:
        hashed = build_hashing_tf(vector=f"of_{size}", size=size).transform(hashed)
    bucket_keys = (
        F.struct(F.lit(size).alias("vector_size"), slots(f"of_{size}")[0].alias("slot"))
        for size in sizes
    )
    bucket_counts = (
        hashed.select("occurrences", F.inline(F.array(*bucket_keys)))
        .groupBy("vector_size", "slot")
        .agg(F.count("*").alias("words"), F.sum("occurrences").alias("occurrences"))
    )
    all_sizes = word_counts.sparkSession.range(1).select(
        F.explode(F.lit(list(sizes))).alias("vector_size")
    )
    has_collision = F.col("words") > 1
    return (
        bucket_counts.unionByName(all_sizes, allowMissingColumns=True)
        .groupBy("vector_size")
        .agg(
            F.sum("words").alias("words"),
            F.count("slot").alias("used_slots"),
            F.sum(F.when(has_collision, F.col("words"))).alias("colliding_words"),
            F.sum(F.when(has_collision, F.col("occurrences"))).alias(
                "colliding_occurrences"
            ),
            F.max("words").alias("fullest_slot"),
        )
        .fillna(0)
    )


def hash_collision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure hash collisions at several vector sizes to help choose the feature hashing dimension."""
    return measure_collisions(count_occurrences(read_texts(spark, data_dir)))
