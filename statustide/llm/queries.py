"""Predefined reports. Each applies one operator to a full table in a data directory and summarizes results per row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statustide.files import new_work_path
from statustide.llm.decontamination import decontaminate
from statustide.llm.html_text import extract_main_text
from statustide.llm.language_id import identify_languages, train_language_centroids
from statustide.llm.language_model import score_documents, train_language_model
from statustide.llm.mixing import assign_cyclic_weights, plan_mix
from statustide.llm.pii import redact_pii, train_span_model
from statustide.llm.pii_examples import generate_synthetic_examples
from statustide.llm.quality import apply_quality_rules
from statustide.llm.repeats import remove_repeats
from statustide.llm.simhash import near_duplicate_groups
from statustide.llm.spans import total_length
from statustide.llm.warc import read_archive, write_archive
from statustide.sources.tables import read_table, repartition_small_table, table_path

SOURCE_WEIGHTS = (1.0, 2.0, 3.0)
NUM_FOLDS = 5


def _read_repartitioned(
    spark: SparkSession, data_dir: str, table: str, identifier: str, *columns: str
) -> DataFrame:
    df = read_table(spark, data_dir, table).select(identifier, *columns)
    return repartition_small_table(df, table_path(data_dir, table), identifier)


def _read_documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return _read_repartitioned(spark, data_dir, "documents", "doc_id", "text", *columns)


def _size_as_long(array_col: Column | str) -> Column:
    return F.size(array_col).cast("long")


def _in_fold(fold: int) -> Column:
    """Return whether a document belongs to the given fold. Documents with a null ID belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS).eqNullSafe(fold)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive, read it back and return each record's metadata."""
    archive_dir = new_work_path(spark, "warc")
    write_archive(read_table(spark, data_dir, "pages"), archive_dir)
    records_df = read_archive(spark, archive_dir, payloads=False)
    return records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "file"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, removed line counts and ``kept`` flag."""
    quality_df = apply_quality_rules(_read_documents(spark, data_dir))
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    removal_cols = [
        "n_navigation_lines",
        "n_boilerplate_lines",
        "n_punctuation_lines",
        "lost_chars",
    ]
    return quality_df.select(
        "doc_id", *metric_cols, "base_failed", "kept", *removal_cols
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the minimum ID in its near-duplicate group."""
    groups_df = near_duplicate_groups(_read_documents(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under recurrent and unigram models, holding out one of five folds."""
    documents = _read_documents(spark, data_dir)
    held_out = _in_fold(1)
    model = train_language_model(documents, training=~held_out)
    training_tokens = F.lit(model.training_tokens).cast("long").alias("train_tokens")
    return score_documents(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        training_tokens,
        "base_score",
        "score",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's PII: counts and a digest of the ``certain`` spans, plus a list of all spans."""

    def serialize_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_certain_spans(kind: str) -> Column:
        return _size_as_long(
            F.filter(certain_spans, lambda span: span.kind == kind)
        ).alias(f"n_{kind}")

    redacted_df = redact_pii(
        _read_documents(spark, data_dir),
        train_span_model(generate_synthetic_examples(spark)),
    )
    certain_spans = F.filter("spans", lambda span: span.certain)
    return redacted_df.select(
        "doc_id",
        *map(count_certain_spans, ("email", "ip", "card", "phone")),
        F.sha2(serialize_spans(certain_spans), 256).alias("base_sha256"),
        serialize_spans("spans").alias("spans"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language by nearest centroid and flag weak matches, holding out one of five folds."""
    documents = _read_documents(spark, data_dir, "lang")
    held_out = _in_fold(0)
    return identify_languages(
        documents, train_language_centroids(documents.where(~held_out))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("nearest_language").alias("lang_pred"),
        F.col("cosine").alias("score"),
        (F.col("language") != F.col("nearest_language")).alias("rejected"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words that overlap the benchmark and a digest of the matched item IDs."""
    overlap_df = decontaminate(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return overlap_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        _size_as_long("item_ids").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document when source weights cycle through 1, 2 and 3."""
    documents = _read_documents(spark, data_dir, "source")
    usage_df = plan_mix(
        documents, assign_cyclic_weights(documents, SOURCE_WEIGHTS)
    ).usage()
    return usage_df.select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", "taken"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier passages of 100+ bytes, with a digest of the remainder."""
    return remove_repeats(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        total_length("removed_spans").alias("n_removed"),
        _size_as_long("removed_spans").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length."""
    pages_df = extract_main_text(
        _read_repartitioned(spark, data_dir, "pages", "page_id", "url", "html")
    )
    return pages_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )
