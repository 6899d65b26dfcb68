"""Tests for language identification on synthetic languages and held-out sample documents."""

import pytest
from pyspark.sql import functions as F

from statustide.llm import language_id
from statustide.llm.language_id import identify_languages, train_language_centroids
from statustide.llm.queries import document_languages
from tests.comparison import rows
from tests.llm.corpus import documents, generate_text, read_table_rows

SOFT = ("la", "mi", "no", "ule")
HARD = ("krz", "tz", "ach", "pf")
CYRILLIC = ("ла", "ми", "но", "уле")


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        generate_text(seed, 60, syllables)
        for syllables in (SOFT, CYRILLIC, HARD)
        for seed in range(40)
    ]
    langs = ["soft"] * 80 + ["hard"] * 40
    train_df = documents(
        spark,
        [*texts, None, "123", generate_text(0, 60, HARD)],
        langs=[*langs, "void", "void", None],
    )
    return train_language_centroids(train_df, clusters=2, sample_per_language=60)


def test_learns_separate_centroid_per_language_script(spark, model):
    assert sorted(set(model.languages)) == ["hard", "soft"]
    texts = [
        generate_text(99, 200, SOFT),
        generate_text(99, 200, CYRILLIC).upper(),
        generate_text(99, 200, HARD),
    ]
    predictions = rows(
        identify_languages(documents(spark, texts), model),
        "doc_id",
        "language",
        "cosine",
    )
    assert [row[1] for row in predictions] == ["soft", "soft", "hard"]
    assert all(0.9 < row[2] <= 1 for row in predictions)


def test_low_similarity_and_non_alphabetic_texts_are_undetermined(spark, model):
    docs_df = documents(spark, [None, "", "12 € 😀", "日本語 lami"]).withColumn(
        "language", F.lit(1)
    )
    predictions = rows(
        identify_languages(docs_df, model),
        "doc_id",
        "nearest_language",
        "language",
        "cosine",
    )
    assert predictions[:3] == [(doc_id, "und", "und", 0) for doc_id in range(3)]
    assert predictions[3][1:3] == ("soft", "und")


def test_prediction_uses_full_text_and_ignores_adjacent_rows(spark, model):
    long_text = generate_text(1, 500, SOFT) + generate_text(1, 200_000, HARD)
    docs_df = documents(spark, ["lami", long_text, "lami"], ids=[None, 1, None])
    first, second, third = rows(
        identify_languages(docs_df, model), "doc_id", "nearest_language", "cosine"
    )
    assert first == second and third[1] == "hard"


def test_handles_empty_training_set_and_empty_input(spark):
    empty_model = train_language_centroids(documents(spark, []))
    assert rows(
        identify_languages(documents(spark, ["word"]), empty_model),
        "language",
        "cosine",
    ) == [("und", 0)]
    assert rows(identify_languages(documents(spark, []), empty_model)) == []


def test_learns_language_from_only_duplicate_rows(spark):
    duplicates_df = documents(
        spark, ["lami"] * 500, ids=[1] * 500, langs=["soft"] * 500
    )
    assert train_language_centroids(duplicates_df, sample_per_language=1).languages == [
        "soft"
    ]


def test_rejects_model_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MOST_LANGUAGES", 1)
    with pytest.raises(ValueError, match="more than 1 languages"):
        train_language_centroids(documents(spark, ["a", "b"], langs=["x", "y"]))


def test_accuracy_on_held_out_sample_documents(spark, small_data):
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(small_data, "documents")
    }
    predictions = rows(
        document_languages(spark, small_data).where("held_out"),
        "doc_id",
        "lang_pred",
        "rejected",
    )
    assert (
        sum(labels[doc_id] == lang for doc_id, lang, _ in predictions)
        >= 0.98 * len(predictions)
        > 100
    )
    assert sum(rejected for *_, rejected in predictions) <= 0.05 * len(predictions)
