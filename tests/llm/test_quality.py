"""Tests for the quality rules: metrics against brute force, verdicts against hand-computed cases and labels."""

import random
from collections import Counter

from pyspark.sql import functions as F

from statustide.llm.quality import apply_quality_rules
from statustide.llm.queries import quality_verdicts
from tests.comparison import rows
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, read_table_rows

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def test_metrics_match_brute_force(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(["a ", "b ", "B\n", "#| ", "\t"], k=rng.randrange(60)))
        for _ in range(300)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "a " * 5,
        "a " * 6,
        generate_text(1, 100_000) + " " + generate_text(1, 50),
        "a " * 100_000,
    ]
    actual = rows(
        apply_quality_rules(documents(spark, texts)),
        "doc_id",
        *METRIC_COLUMNS,
        "base_failed",
    )
    expected = [
        (doc_id, *brute_force.quality_measures(text))
        for doc_id, text in enumerate(texts)
    ]
    assert actual == [
        (*row, row[1] < 10 or 100 * row[5] > 20 * row[1]) for row in expected
    ]


def test_removes_failing_lines_and_rejects_documents_that_lose_too_much_text(spark):
    first = generate_text(1, 60)
    second = generate_text(2, 60)
    noise_lines = [
        "Home | News | Sport",
        "Read more",
        "All rights reserved.",
        "WIN!! NOW!! $$$",
        "no full stop",
    ]
    texts = [
        "\n".join([first, *noise_lines, "", second]),
        "\n".join([generate_text(3, 10), *noise_lines]),
    ]
    texts += [f"{first}\n\n{second}", None]
    result_df = apply_quality_rules(documents(spark, texts))
    count_columns = ("n_navigation_lines", "n_boilerplate_lines", "n_punctuation_lines")
    assert rows(result_df, "doc_id", *count_columns, "kept", "cleaned_text") == [
        (0, 2, 1, 2, True, texts[2]),
        (1, 2, 1, 2, False, generate_text(3, 10)),
        (2, 0, 0, 0, True, texts[2]),
        (3, 0, 0, 0, False, ""),
    ]


def test_handles_duplicate_rows_column_collisions_and_empty_input(spark):
    df = documents(spark, [generate_text(1, 20)] * 2, ids=[None, None])
    df = df.withColumns({"kept": F.lit("x"), "n_words": F.lit(-1)})
    assert (
        rows(apply_quality_rules(df), "doc_id", "n_words", "kept")
        == [(None, 20, True)] * 2
    )
    assert rows(apply_quality_rules(documents(spark, []))) == []


def test_filter_plan_has_no_shuffle_python_udf_or_repeated_evaluation(
    spark, small_data, capsys
):
    apply_quality_rules(spark.read.parquet(f"{small_data}/documents.parquet")).where(
        "kept"
    ).explain("formatted")
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and "Python" not in plan and plan.count("split(") == 1


def test_verdicts_agree_with_sample_labels(spark, small_data):
    verdicts = dict(rows(quality_verdicts(spark, small_data), "doc_id", "kept"))
    confusion = Counter(
        (label["quality"], verdicts[label["doc_id"]])
        for label in read_table_rows(small_data, "labels")
    )
    assert (
        confusion[1, True] > 20 * confusion[1, False]
        and confusion[0, False] > 20 * confusion[0, True]
    )
