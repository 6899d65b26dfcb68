"""Build a training mix from raw documents: clean, deduplicate, decontaminate, redact, and mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` has the ``documents`` schema and ``sf_dir`` is the data
directory. Every stage except the last preserves that schema and updates ``n_chars`` when the text changes. Extra
columns pass through regardless of name, all columns are nullable, and empty input produces empty output.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statustide.llm.decontamination import keep_decontaminated
from statustide.llm.mixing import assign_cyclic_weights, materialize_mix, plan_mix
from statustide.llm.pii import redact_pii, train_span_model
from statustide.llm.pii_examples import generate_synthetic_examples
from statustide.llm.quality import apply_quality_rules
from statustide.llm.queries import SOURCE_WEIGHTS
from statustide.llm.simhash import drop_near_duplicates
from statustide.operators.stored import materialize
from statustide.session import build_session
from statustide.sources.tables import read_table, repartition_small_table, table_path


def _pack_original_row(docs: DataFrame) -> DataFrame:
    """Select the text and pack the full row into a struct so operator outputs cannot overwrite its columns."""
    return docs.select("text", F.struct("*").alias("document"))


def _restore_rows_with_text(result: DataFrame, new_text_col: str) -> DataFrame:
    """Unpack the original rows, replacing ``text`` with ``new_text_col`` and updating ``n_chars`` if it differs."""
    n_chars = F.when(
        F.col(new_text_col).eqNullSafe(F.col("text")), F.col("document.n_chars")
    ).otherwise(F.length(new_text_col))
    document = (
        F.col("document")
        .withField("text", F.col(new_text_col))
        .withField("n_chars", n_chars)
    )
    return result.select(document.alias("document")).select("document.*")


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines and documents that fail the quality rules, including null and empty documents."""
    return _restore_rows_with_text(
        apply_quality_rules(_pack_original_row(docs)).where("kept"), "cleaned_text"
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping the lowest ID per near-duplicate cluster and one copy of duplicate rows."""
    return drop_near_duplicates(docs)


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages matching the ``benchmark`` table. Drop documents left with no words or with a new match."""
    return _restore_rows_with_text(
        keep_decontaminated(
            _pack_original_row(docs), read_table(spark, sf_dir, "benchmark")
        ),
        "cleaned_text",
    )


def redact_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders. No rows are dropped."""
    model = train_span_model(generate_synthetic_examples(spark))
    return _restore_rows_with_text(
        redact_pii(_pack_original_row(docs), model), "redacted_text"
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the training mix with one row per document chunk. Read it ordered by ``slot`` and ``position``."""
    chunks = materialize_mix(
        docs, plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    )
    return chunks.withColumn("n_chars", F.length("text").cast("long"))


STAGES = [
    ("quality_rules", keep_good_text),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", cut_benchmark_passages),
    ("pii_redaction", redact_documents),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. Each result is written to shared storage and read back by the next stage."""
    docs = repartition_small_table(
        read_table(spark, sf_dir, "documents"),
        table_path(sf_dir, "documents"),
        "doc_id",
    )
    materialized = None
    for _, stage in STAGES:
        materialized = materialize(stage(spark, docs, sf_dir), replacing=materialized)
        docs = materialized.rows
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="folder of the documents and the benchmark"
    )
    parser.add_argument(
        "--output",
        required=True,
        help="new folder for the mix as Parquet, in reading order",
    )
    options = parser.parse_args()
    run(build_session("corpus pipeline"), options.data).orderBy(
        "slot", "position"
    ).write.parquet(options.output)
