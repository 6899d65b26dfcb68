"""Tests for each stage of the corpus pipeline. All PII here is synthetic."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from statustide.operators.stored import materialize
from tests.comparison import rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

BENCHMARK_TEXT = generate_text("item", 30)


@pytest.fixture
def data_dir(spark, directory):
    spark.createDataFrame(
        [(1, BENCHMARK_TEXT)], "item_id long, text string"
    ).write.parquet(f"{directory}/benchmark.parquet")
    return directory


def test_pipeline_applies_every_stage_and_preserves_clean_documents(spark, data_dir):
    clean_text, duplicate_text, contaminated_text, pii_text = (
        generate_text(seed, 80) for seed in range(4)
    )
    texts = [
        clean_text,
        "BUY!! NOW!! " * 20,
        f"Home | Shop\n{duplicate_text}",
        duplicate_text,
    ]
    texts += [
        f"{contaminated_text} {BENCHMARK_TEXT}",
        BENCHMARK_TEXT,
        f"{pii_text} ada@mail.example.",
    ]
    documents(spark, texts).write.parquet(f"{data_dir}/documents.parquet")
    actual = rows(corpus_pipeline.run(spark, data_dir), "doc_id", "text", "n_chars")
    expected = [
        (0, clean_text),
        (2, duplicate_text),
        (4, f"{contaminated_text} "),
        (6, f"{pii_text} [EMAIL]."),
    ]
    assert actual == [(doc_id, text, len(text)) for doc_id, text in expected]


@pytest.mark.parametrize(
    "name, staying",
    [
        ("quality_rules", 3),
        ("simhash_near_dedup", 7),
        ("benchmark_decontamination", 10),
        ("pii_redaction", 10),
        ("source_mixing", 16),
    ],
)
def test_stage_handles_edge_case_rows_column_collisions_and_empty_input(
    spark, data_dir, name, staying
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 40),
        generate_text(1, 40),
        generate_text(2, 20_000),
    ]
    colliding_columns = (
        "kept",
        "cleaned_text",
        "fingerprint",
        "n_hit",
        "spans",
        "document",
        "key",
        "row",
        "a.b",
    )
    input_df = documents(spark, texts, ids=[*range(7), None, None, 0]).withColumns(
        dict.fromkeys(colliding_columns, F.lit("own"))
    )
    stage = dict(corpus_pipeline.STAGES)[name]
    result_df = materialize(stage(spark, input_df, data_dir)).rows
    assert result_df.dtypes[: len(input_df.columns)] == input_df.dtypes
    assert name == "source_mixing" or result_df.columns == input_df.columns
    assert (
        rows(result_df, *(f"`{column}`" for column in colliding_columns))
        == [("own",) * len(colliding_columns)] * staying
    )
    assert rows(stage(spark, input_df.limit(0), data_dir)) == []
