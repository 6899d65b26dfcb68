"""Tests for the ML models: quality on held-out sample data, and invariants on small synthetic tables."""

import json
from collections import Counter, defaultdict
from itertools import combinations, islice, pairwise, product
from pathlib import Path
from statistics import mean
from string import ascii_lowercase

import numpy as np
import pytest

from statustide.models import embeddings, popularity, sentiment, topics
from statustide.models.countries import location_country_classifier
from statustide.models.embeddings import word_embeddings
from statustide.models.recommendations import (
    PRIOR_PEER_COUNT,
    author_hashtag_recommendations,
)
from statustide.models.segments import author_segments, segment_authors
from statustide.models.suggestions import hashtag_suggestions
from statustide.models.topics import discover_topics, status_topics
from statustide.models.volume import volume_forecast
from statustide.operators import joins
from statustide.operators.stored import materialize
from statustide.plans.authors.similarity import similar_authors
from statustide.session import session_settings
from statustide.sources.archive import read_unique_statuses
from statustide.sources.messages import parse_statuses
from statustide.sources.tables import read_log
from statustide.streaming.tracking.moods import (
    count_sentiments,
    stream_sentiment_counts,
)
from tests import brute_force
from tests.builders import at, make_archive_row
from tests.comparison import assert_same_table, fetch_duckdb_rows, rows
from tests.odd_data import make_edge_case_tables
from tests.traffic import shuffled

HASHTAG_SPLIT_SQL = """
    SELECT status_id, author_id, tags,
           captured_at AT TIME ZONE 'UTC' >= (SELECT (max(captured_at) AT TIME ZONE 'UTC')::DATE FROM status_archive)
    FROM unique_statuses
"""
UNIQUE_CONTENT_SQL = """
    SELECT author_id, content_words.lang, filtered FROM unique_statuses JOIN content_words USING (capture_id)
"""


def generate_words(prefix: str, count: int) -> list[str]:
    return [
        prefix + "".join(letters)
        for letters in islice(product(ascii_lowercase, repeat=4), count)
    ]


def read_report(directory: str) -> dict:
    return json.loads(next(Path(directory).glob("report/*.json")).read_text())


def test_sentiment_beats_majority_class_baseline(spark, large_data, directory):
    predictions = rows(
        sentiment.run_sentiment_training(spark, large_data, directory),
        "label",
        "held_out",
        "predicted",
    )
    [(majority_label, _)] = Counter(
        label for label, held_out, _ in predictions if label and not held_out
    ).most_common(1)
    test_pairs = [
        (label, predicted)
        for label, held_out, predicted in predictions
        if label and held_out
    ]
    accuracy = mean(a == b for a, b in test_pairs)
    baseline = mean(label == majority_label for label, _ in test_pairs)
    assert accuracy >= baseline + 0.2
    assert read_report(directory) == pytest.approx(
        {"accuracy": accuracy, "baseline_accuracy": baseline}
    )


def test_sentiment_labels_require_majority_and_training_excludes_held_out_rows(
    spark, make_data, directory
):
    ratings = [
        *[
            ("0", "a", "positive"),
            ("0", "b", "positive"),
            *[("0", "c", "negative")] * 3,
        ],
        *[
            ("1", "a", "positive"),
            ("1", "a", "negative"),
            ("2", "a", None),
            ("3", "a", "negative"),
        ],
    ]
    data_dir = make_data(
        archive=[
            make_archive_row(0),
            make_archive_row(0),
            make_archive_row(0, text="日本"),
            make_archive_row(24, text="ugh"),
        ],
        ratings=ratings,
    )
    assert rows(sentiment.run_sentiment_training(spark, data_dir, directory)) == [
        ("0", "positive", False, "positive", 1.0),
        ("1", None, False, "positive", 1.0),
        ("2", None, False, "positive", 1.0),
        ("3", "negative", True, "positive", 1.0),
    ]


def test_streaming_sentiment_counts_match_batch(spark, odd_data, directory):
    model = sentiment.train_sentiment(
        sentiment.read_labelled_statuses(spark, odd_data), directory
    )
    streamed_df = stream_sentiment_counts(spark, odd_data)
    assert_same_table(
        streamed_df, count_sentiments(parse_statuses(read_log(spark, odd_data)), model)
    )
    assert streamed_df.where("statuses != negative + neutral + positive").isEmpty()


def test_virality_model_meets_auc_threshold_on_held_out_statuses(
    spark, large_data, directory
):
    scored_df = popularity.run_virality_training(spark, large_data, directory)
    auc = brute_force.area_under_curve(
        rows(scored_df.where("held_out"), "viral", "probability")
    )
    assert auc >= 0.85
    assert read_report(directory) == {"area_under_curve": pytest.approx(auc, abs=0.005)}


def test_expected_favorites_beat_training_mean_baseline(spark, large_data):
    scored_df = popularity.expected_favorites(spark, large_data)
    training_mean = np.mean(rows(scored_df.where("NOT held_out"), "actual"))
    actual, residuals = np.array(
        rows(scored_df.where("held_out"), "actual", "surprise")
    ).T
    assert np.linalg.norm(residuals) <= 0.85 * np.linalg.norm(actual - training_mean)


@pytest.mark.parametrize(
    "train, score",
    [
        (popularity.run_virality_training, "probability"),
        (popularity.run_favorites_training, "expected"),
    ],
)
def test_saved_popularity_model_scores_edge_cases_without_data_leakage(
    spark, make_data, directory, train, score
):
    archive = make_edge_case_tables(seed=11)["archive"]
    viral_overrides = {
        "favorite_count": 10**6,
        "retweet_count": 10**6,
        "hashtags": [{"text": "leak"}],
    }
    modified_archive = [
        row | viral_overrides if row["captured_at"] >= at(48) else row
        for row in archive
    ]
    train(spark, make_data(archive=modified_archive), directory)

    data_dir = make_data(archive=archive)
    scores = dict(
        rows(train(spark, data_dir, f"{directory}/plain"), "status_id", score)
    )
    saved_model_scores = dict(
        rows(
            popularity.score_new_statuses(
                read_unique_statuses(spark, data_dir), directory, "status_id"
            )
        )
    )
    assert scores and np.isfinite(list(scores.values())).all()
    assert scores == pytest.approx(
        {status_id: saved_model_scores[status_id] for status_id in scores}
    )


@pytest.mark.parametrize("count, probability", [(0, 0.0), (99, 1.0)])
def test_popularity_models_train_on_single_status(spark, make_data, count, probability):
    data_dir = make_data(
        archive=[
            make_archive_row(hour, favorite_count=count, retweet_count=count)
            for hour in (0, 24)
        ]
    )
    assert (
        rows(popularity.viral_classifier(spark, data_dir), "probability")
        == [(probability,)] * 2
    )
    assert (
        rows(popularity.expected_favorites(spark, data_dir), "surprise")
        == [(pytest.approx(0),)] * 2
    )


def test_country_classifier_beats_majority_class_baseline(spark, large_data):
    labelled = rows(
        location_country_classifier(spark, large_data).where("label IS NOT NULL"),
        "label",
        "predicted",
    )
    baseline = max(Counter(label for label, _ in labelled).values()) / len(labelled)
    assert mean(label == predicted for label, predicted in labelled) >= baseline + 0.3


def test_country_prediction_excludes_authors_own_label(spark, make_data, as_if_large):
    def make_geotagged_row(author_id, location, country):
        return make_archive_row(
            author={"id": author_id, "location": location},
            place={"country_code": country},
        )

    archive = [
        *[
            make_geotagged_row("a", "Port Salt", "XA"),
            make_geotagged_row("b", "port of salt", "XA"),
            make_geotagged_row("c", "Moon Bay", "XB"),
        ],
        *[
            make_geotagged_row("tied", "Port Salt", "XA"),
            make_geotagged_row("tied", "the bay", "XB"),
            make_geotagged_row("tied", None, ""),
        ],
        *[
            make_geotagged_row("wordless", "the 日本", "XB"),
            make_geotagged_row(None, "Moon Bay", "XB"),
        ],
    ]
    assert rows(location_country_classifier(spark, make_data(archive=archive))) == [
        ("a", "Port Salt", "XA", "XA"),
        ("b", "port of salt", "XA", "XA"),
        ("c", "Moon Bay", "XB", "XA"),
        ("tied", "the bay", None, "XB"),
    ]


@pytest.mark.parametrize("data, least_gain", [("large_data", 1.5), ("odd_data", 0)])
def test_suggestions_beat_top_hashtags_baseline(spark, request, data, least_gain):
    data_dir = request.getfixturevalue(data)
    statuses = fetch_duckdb_rows(data_dir, HASHTAG_SPLIT_SQL)
    tag_counts = Counter(
        tag for _, _, tags, held_out in statuses if not held_out for tag in tags
    )
    candidates = sorted(tag_counts, key=lambda tag: (-tag_counts[tag], tag))[:100]
    held_out_tags = {
        status_id: set(tags) for status_id, _, tags, held_out in statuses if held_out
    }

    actual = rows(hashtag_suggestions(spark, data_dir))
    assert [row[0] for row in actual] == sorted(held_out_tags)
    for status_id, suggestions, hit in actual:
        assert len(suggestions) == len(set(suggestions).intersection(candidates)) == 3
        assert hit is (
            not held_out_tags[status_id].isdisjoint(suggestions)
            if held_out_tags[status_id]
            else None
        )
    baseline = sum(
        not tags.isdisjoint(candidates[:3]) for tags in held_out_tags.values()
    )
    assert sum(hit is True for *_, hit in actual) >= least_gain * baseline


def load_hashtag_histories(
    data_dir: str,
) -> tuple[dict[str, Counter], dict[str, Counter]]:
    """Return per-author hashtag counts for the training and held-out splits."""
    training_tags = defaultdict(Counter)
    held_out_tags = defaultdict(Counter)
    for _, author_id, tags, held_out in fetch_duckdb_rows(data_dir, HASHTAG_SPLIT_SQL):
        if tags and author_id is not None:
            (held_out_tags if held_out else training_tags)[author_id].update(tags)
    return training_tags, held_out_tags


def test_recommendations_beat_popularity_baseline(spark, large_data):
    training_tags, held_out_tags = load_hashtag_histories(large_data)
    author_counts = Counter(tag for tags in training_tags.values() for tag in tags)
    ranked_tags = sorted(author_counts, key=lambda tag: (-author_counts[tag], tag))
    baseline = {
        author: [tag for tag in ranked_tags if tag not in tags][:10]
        for author, tags in training_tags.items()
    }
    hits = author_hashtag_recommendations(spark, large_data).where("hit").count()
    assert hits > sum(
        not held_out_tags[author].keys().isdisjoint(tags)
        for author, tags in baseline.items()
    )


@pytest.mark.parametrize("data", ["small_data", "odd_data"])
def test_recommendations_match_brute_force_scoring(spark, request, as_if_large, data):
    data_dir = request.getfixturevalue(data)
    training_tags, held_out_tags = load_hashtag_histories(data_dir)
    author_counts = Counter(tag for tags in training_tags.values() for tag in tags)
    top_tag = {
        author: max(tags, key=lambda tag: (tags[tag], author_counts[tag], tag))
        for author, tags in training_tags.items()
    }
    peer_counts = Counter(
        (top_tag[author], tag) for author, tags in training_tags.items() for tag in tags
    )
    expected = []
    for author, tags in sorted(training_tags.items()):
        scores = {
            tag: peer_counts[top_tag[author], tag]
            + author_counts[tag] * PRIOR_PEER_COUNT / len(training_tags)
            for tag in author_counts
        }
        recommended = sorted(scores.keys() - tags, key=lambda tag: (-scores[tag], tag))[
            :10
        ]
        expected.append(
            (
                author,
                len(tags),
                recommended,
                not held_out_tags[author].keys().isdisjoint(recommended),
            )
        )
    assert rows(author_hashtag_recommendations(spark, data_dir)) == expected


@pytest.mark.parametrize("data", ["small_data", "large_data", "odd_data"])
def test_segments_are_compact(spark, request, directory, data):
    actual = rows(
        segment_authors(
            read_unique_statuses(spark, request.getfixturevalue(data)), directory
        )
    )
    features = np.array([row[1] for row in actual])
    segments = np.array([row[2] for row in actual])
    points = (features - features.mean(axis=0)) / np.maximum(features.std(axis=0), 1e-6)
    segment_ids, assignments = np.unique(segments, return_inverse=True)
    centroids = np.array(
        [points[segments == segment_id].mean(axis=0) for segment_id in segment_ids]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == assignments).mean() >= 0.95
    assert ((points - centroids[assignments]) ** 2).sum() <= 0.45 * (points**2).sum()
    assert dict(
        rows(spark.read.parquet(f"{directory}/centres"), "segment", "authors")
    ) == Counter(segments)


def test_segmentation_handles_fewer_authors_than_segments(spark, make_data):
    active_author = {"id": "busy", "followers_count": 7, "friends_count": -5}
    archive = [
        *[
            make_archive_row(author=active_author, retweet=True, favorite_count=10),
            make_archive_row(author=active_author, retweet=None, favorite_count=99),
        ],
        *[
            make_archive_row(author_id="a"),
            make_archive_row(author_id="b"),
            make_archive_row(author=None),
        ],
    ]
    first, second, third = rows(author_segments(spark, make_data(archive=archive)))
    assert first[1:] == second[1:] and first[1] == pytest.approx(
        [np.log(2), 0, 0, 0, 0]
    )
    assert (
        third[1] == pytest.approx([np.log(3), np.log(8), 0, 0.5, 1])
        and third[2] != first[2]
    )


def test_topics_are_diverse_and_coherent(spark, large_data):
    documents = fetch_duckdb_rows(
        large_data,
        f"SELECT filtered FROM ({UNIQUE_CONTENT_SQL}) WHERE lang = 'en' AND filtered != []",
    )
    inverted_index = defaultdict(set)
    for doc_id, (words,) in enumerate(documents):
        for word in words:
            inverted_index[word].add(doc_id)
    actual = rows(status_topics(spark, large_data))
    assert [row[:2] for row in actual] == [
        (topic, rank) for topic in range(12) for rank in range(1, 11)
    ]
    assert len({word for _, _, word, _ in actual}) >= 60
    pairs = [
        (inverted_index[a[2]], inverted_index[b[2]])
        for a, b in combinations(actual, 2)
        if a[0] == b[0]
    ]
    assert (
        mean(len(a & b) * len(documents) >= 2 * len(a) * len(b) for a, b in pairs)
        >= 0.25
    )


def test_rare_words_affect_topic_distributions_in_large_vocabulary(
    spark, make_data, directory
):
    common_words = generate_words("c", 66_000)
    texts = [
        "ebb",
        "flow",
        *(
            " ".join(2 * common_words[start : start + 1000])
            for start in range(0, 66_000, 1000)
        ),
    ]
    statuses_df = read_unique_statuses(
        spark, make_data(archive=[make_archive_row(text=text) for text in texts])
    )
    discover_topics(statuses_df, [], directory, topics=3)
    distributions = dict(rows(spark.read.parquet(f"{directory}/shares")))
    assert distributions["0"] != pytest.approx(distributions["1"], abs=0.01)


def test_topic_model_over_broadcast_limit_does_not_shuffle_common_words(
    spark, monkeypatch
):
    topic_words = [generate_words(letter, 60) for letter in "abc"]
    statuses = [
        (word, [*topic_words[i % 3], word])
        for i, word in enumerate(generate_words("r", 900))
    ]
    statuses += [("rare alone", ["z" * 40]), ("empty", [])]
    documents_df = spark.createDataFrame(
        statuses, "status_id string, words array<string>"
    )

    def fit_and_measure_shuffle():
        with session_settings(
            spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}
        ), shuffled(spark) as shuffle_metrics:
            distributions = dict(rows(topics.fit_topics(documents_df, 3, seed=1)[1]))
        return distributions, shuffle_metrics.rows

    expected, broadcast_shuffle_rows = fit_and_measure_shuffle()
    for module in (joins, topics):
        monkeypatch.setattr(module, "BROADCAST_BYTES", 12_000, raising=False)
    actual, fallback_shuffle_rows = fit_and_measure_shuffle()
    assert actual == {
        status_id: pytest.approx(distribution)
        for status_id, distribution in expected.items()
    }
    assert broadcast_shuffle_rows < fallback_shuffle_rows < 2 * broadcast_shuffle_rows


def test_topic_model_handles_tiny_vocabulary(spark, make_data, directory):
    data_dir = make_data(
        archive=[
            make_archive_row(text=text) for text in ("ebb flow", "the flow", "the 日本")
        ]
    )
    actual = rows(
        discover_topics(read_unique_statuses(spark, data_dir), ["the"], directory)
    )
    assert len(actual) == 24
    assert all(
        first[3] >= second[3] > 0 for first, second in zip(actual[::2], actual[1::2])
    )
    distributions = rows(spark.read.parquet(f"{directory}/shares"))
    assert {
        status_id: sum(values) for status_id, values in distributions
    } == pytest.approx({"0": 1, "1": 1})


@pytest.mark.parametrize("data", ["small_data", "large_data"])
def test_forecast_beats_previous_day_baseline(spark, request, data):
    forecast_df = volume_forecast(spark, request.getfixturevalue(data))
    actual, day_before, forecast = np.array(
        rows(forecast_df, "actual", "day_before", "forecast")
    ).T
    assert ((forecast - actual) ** 2).sum() <= 0.9 * ((day_before - actual) ** 2).sum()


def test_forecast_uses_only_previous_six_days(spark, make_data):
    in_window = [make_archive_row(24 * day + 9, lang=None) for day in range(1, 7)]
    outside_window = [
        make_archive_row(3, lang=None),
        *[make_archive_row(24 * 7 + 2, lang=lang) for lang in (None, None, "es")],
    ]
    actual = rows(volume_forecast(spark, make_data(archive=in_window + outside_window)))
    assert actual == [
        (None, at(24 * 7 + hour), 2 * (hour == 2), hour == 9, float(hour == 9))
        for hour in range(24)
    ]


@pytest.mark.parametrize("data", ["large_data", "odd_data"])
def test_similar_authors_approximate_exact_nearest_neighbours(spark, request, data):
    data_dir = request.getfixturevalue(data)
    word_counts_sql = f"""
        SELECT author_id, word, count(*) FROM ({UNIQUE_CONTENT_SQL}), unnest(filtered) uses(word)
        WHERE author_id IS NOT NULL GROUP BY author_id, word QUALIFY sum(count(*)) OVER (PARTITION BY author_id) >= 20
    """
    author_index, cosines = brute_force.cosine_similarities(
        fetch_duckdb_rows(data_dir, word_counts_sql)
    )
    ranked = rows(
        similar_authors(spark, data_dir), "author_id", "rank", "neighbour_id", "cosine"
    )
    for prev, curr in pairwise(ranked):
        assert (
            curr[1] == 1
            if curr[0] != prev[0]
            else curr[1] == prev[1] + 1 and curr[3] <= prev[3]
        )
    actual = [(author, neighbour, cosine) for author, _, neighbour, cosine in ranked]
    assert [row[2] for row in actual] == pytest.approx(
        [cosines[author_index[a], author_index[b]] for a, b, _ in actual]
    )
    assert max(Counter(row[0] for row in actual).values()) == 5
    assert sum(row[2] for row in actual) >= 0.85 * np.sort(cosines)[:, -5:].sum()


def test_similar_authors_match_on_many_low_weight_words(spark, make_data):
    words_by_author = {
        author: 2 * generate_words(author, 500) + generate_words("both", 3000)
        for author in ("a", "b")
    }
    data_dir = make_data(
        archive=[
            make_archive_row(author_id=author, text=" ".join(words))
            for author, words in words_by_author.items()
        ]
    )
    assert rows(similar_authors(spark, data_dir)) == [
        ("a", "b", 1, pytest.approx(0.6)),
        ("b", "a", 1, pytest.approx(0.6)),
    ]


def test_embeddings_cover_niche_topic_among_more_frequent_words(spark, make_data):
    common_words = generate_words("c", 1030)
    common_statuses = [
        make_archive_row(text=" ".join(common_words[start : start + 10]))
        for start in range(0, 1030, 10)
    ] * 7
    niche_statuses = [
        make_archive_row(text="whale kelp coral", tags=["sea"], retweet=True),
        make_archive_row(text="alone"),
    ] * 6
    related = dict(
        rows(
            word_embeddings(spark, make_data(archive=common_statuses + niche_statuses)),
            "term",
            "related",
        )
    )
    assert len(related) == 1035
    assert set(related["whale"][:3]) == {"kelp", "coral", "#sea"}


def test_related_terms_belong_to_same_topic(spark, make_data):
    topic_words = {
        "#sea": "tide reef salt whale kelp coral crab".split(),
        "#sky": "moon star comet orbit cloud dusk dawn".split(),
        "#soil": "root seed clay worm moss fern loam".split(),
    }
    statuses = [
        make_archive_row(text=" ".join(subset), tags=[tag[1:].title()])
        for tag in topic_words
        for subset in combinations(topic_words[tag], 4)
    ]
    edge_cases = [
        make_archive_row(text=text, tags=[None, ""]) for text in ("", "日本", "rare")
    ]
    topic_by_term = {
        term: tag for tag, words in topic_words.items() for term in (tag, *words)
    }

    actual = rows(
        word_embeddings(spark, make_data(archive=statuses + edge_cases)),
        "term",
        "vector",
        "related",
    )
    assert [row[0] for row in actual] == sorted(topic_by_term)
    for term, vector, related in actual:
        assert np.linalg.norm(vector) == pytest.approx(1)
        assert [topic_by_term[related_term] for related_term in related] == [
            topic_by_term[term]
        ] * 5


def test_tiled_multiplication_is_exact_without_per_cell_shuffle(spark):
    rng = np.random.default_rng(1)
    terms = generate_words("w", 120)
    weights = rng.uniform(size=(120, 120))
    vectors = rng.normal(size=(120, 4))
    cells = [
        (terms[i], terms[j], float(weight))
        for (i, j), weight in np.ndenumerate(weights)
    ]
    tiles = embeddings._tile(
        spark.createDataFrame(cells, ["term", "word", "weight"]), {"term": 2, "word": 3}
    )
    for input_key, output_key, expected in (
        ("word", "term", weights @ vectors),
        ("term", "word", weights.T @ vectors),
    ):
        input_vectors = materialize(
            spark.createDataFrame(
                list(zip(terms, vectors.tolist())), [input_key, "vector"]
            )
        )
        with shuffled(spark) as shuffle_metrics:
            actual = dict(
                rows(
                    embeddings._multiply_tiles(
                        tiles, input_vectors, input_key, output_key, 4
                    ).rows
                )
            )
        assert np.array([actual[term] for term in terms]) == pytest.approx(expected)
        assert 0 < shuffle_metrics.rows < len(cells) / 5


def test_related_terms_search_avoids_per_coordinate_shuffle(spark):
    vector_expr = (
        "transform(sequence(1, 64), place -> FLOAT(hash(id DIV 2, place))) AS vector"
    )
    with shuffled(spark) as shuffle_metrics:
        actual = rows(
            embeddings.with_related_terms(
                spark.range(1000).selectExpr("STRING(id) AS term", vector_expr)
            )
        )
    assert {int(term): int(related[0]) for term, _, related, _ in actual} == {
        term: term ^ 1 for term in range(1000)
    }
    assert 0 < shuffle_metrics.rows < 1000 * 64
