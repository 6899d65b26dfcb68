"""Tests for the GRU language model: gradients, normalization, full-document scoring and held-out quality."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from statustide.llm import gru
from statustide.llm.language_model import (
    ModelConfig,
    score_documents,
    train_language_model,
)
from statustide.llm.queries import language_model_scores
from statustide.llm.texts import lengths_to_offsets
from tests.comparison import rows
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.traffic import shuffled

CLASSES = np.array([0, 1, 3, 7])


@pytest.fixture
def network():
    rng = np.random.default_rng(1)
    initial_weights = gru.initialize_weights(
        np.ones(7), CLASSES, embedding=3, hidden=4, seed=0
    )
    return gru.GRU(
        {
            name: rng.normal(0, 0.7, value.shape)
            for name, value in initial_weights.items()
        },
        CLASSES,
    )


def reference_log_likelihood(weights, tokens):
    """Compute the log likelihood of a single sequence, one token at a time."""

    def log_softmax(layer):
        logits = layer @ [*state, 1]
        return logits - np.log(np.exp(logits).sum())

    state, total = np.zeros(4), 0.0
    for prev_token, token in zip([gru.END, *tokens], tokens):
        input_proj = weights["input"] @ [*weights["embedding"][prev_token], 1]
        hidden_proj = weights["recurrent"] @ state
        update, reset = np.split(1 / (1 + np.exp(-input_proj[:8] - hidden_proj[:8])), 2)
        state = (1 - update) * state + update * np.tanh(
            input_proj[8:] + reset * hidden_proj[8:]
        )
        class_id = np.searchsorted(CLASSES, token, side="right") - 1
        word_weights = weights["words"][CLASSES[class_id] : CLASSES[class_id + 1]]
        total += (
            log_softmax(weights["classes"])[class_id]
            + log_softmax(word_weights)[token - CLASSES[class_id]]
        )
    return total


def test_gradients_match_finite_differences(network):
    rng = np.random.default_rng(2)
    window = (
        rng.integers(0, 7, (6, 3)),
        rng.integers(0, 7, (6, 3)),
        rng.normal(size=(3, 4)),
    )
    loss, gradients, _ = network.backpropagate(*window)
    for name, weights in network.weights.items():
        for index in product(*map(range, weights.shape)):
            weights[index] += 1e-7
            assert (network.backpropagate(*window)[0] - loss) / 1e-7 == pytest.approx(
                gradients[name][index], abs=1e-4
            )
            weights[index] -= 1e-7


@pytest.fixture
def network_with_tail():
    rng = np.random.default_rng(4)
    initial_weights = gru.initialize_weights(
        np.ones(7), CLASSES, embedding=3, hidden=4, seed=0, tail_groups=2, mark_rows=2
    )
    return gru.GRU(
        {
            name: rng.normal(0, 0.7, value.shape)
            for name, value in initial_weights.items()
        },
        CLASSES,
    )


def test_mark_and_group_gradients_match_finite_differences(network_with_tail):
    rng = np.random.default_rng(5)
    network = network_with_tail
    window = (
        rng.integers(0, 35, (6, 3)),
        rng.integers(0, 35, (6, 3)),
        rng.normal(size=(3, 4)),
    )
    loss, gradients, _ = network.backpropagate(*window)
    assert gradients["marks"].all() and gradients["groups"].all()
    for name, weights in network.weights.items():
        for index in product(*map(range, weights.shape)):
            weights[index] += 1e-7
            assert (network.backpropagate(*window)[0] - loss) / 1e-7 == pytest.approx(
                gradients[name][index], abs=1e-4
            )
            weights[index] -= 1e-7


def test_output_probabilities_after_marked_token_sum_to_one(network_with_tail):
    texts = [[26], *([26, output] for output in range(7))]
    log_probs = network_with_tail.log_likelihoods(
        np.concatenate(texts), lengths_to_offsets([len(text) for text in texts])
    )
    assert np.exp(log_probs[1:] - log_probs[0]).sum() == pytest.approx(1)


def test_learns_tail_word_order_when_duplicates_dominate_vocabulary(spark):
    texts = [*["a b c " * 20] * 200, *["red fox blue jay " * 10] * 200]
    model = train_language_model(
        documents(spark, texts).coalesce(1), design=ModelConfig(words=3)
    )
    eval_df = documents(spark, ["red fox blue jay " * 3, "red jay blue fox " * 3])
    (*_, base_score, score), (*_, swapped_base_score, swapped_score) = rows(
        score_documents(eval_df, model)
    )
    assert base_score == pytest.approx(swapped_base_score) and score > swapped_score + 3

    # Seen words keep their context when their counts come from a join, and all unseen words are equally likely.
    joined_rows = rows(score_documents(eval_df, model, common_tokens=1))
    assert [row[-1] for row in joined_rows] == pytest.approx(
        [score, swapped_score], abs=1e-5
    )
    model.weights["input"] = np.zeros_like(model.weights["input"])
    unseen_scores = rows(
        score_documents(documents(spark, [f"a new{i}" for i in range(9)]), model),
        "score",
    )
    assert max(unseen_scores) == pytest.approx(min(unseen_scores))


def test_words_sharing_an_output_are_distinct_inputs(spark):
    texts = ["fox a a jay b b " * 10, "jay b b jay b b fox a a fox a a " * 5] * 200
    model = train_language_model(
        documents(spark, texts).coalesce(1), design=ModelConfig(words=2, tail_outputs=1)
    )
    eval_df = documents(spark, ["fox a a jay b b", "jay a a fox b b"])
    (*_, score), (*_, swapped_score) = rows(score_documents(eval_df, model))
    assert score > swapped_score + 1


def test_hidden_state_carries_across_windows_and_resets_between_texts(
    network, monkeypatch
):
    monkeypatch.setattr(gru, "_TOKENS_PER_WINDOW", 48)
    rng = np.random.default_rng(3)
    texts = [
        [*rng.integers(1, 7, length), gru.END]
        for length in (0, 200, 5, 90, 0, 1, 130, 77)
    ]
    actual = network.log_likelihoods(
        np.concatenate(texts), lengths_to_offsets([len(text) for text in texts])
    )
    assert actual == pytest.approx(
        [reference_log_likelihood(network.weights, text) for text in texts]
    )


def test_counts_are_exact_and_untrained_network_matches_unigram_model(
    spark, as_if_large
):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 80) for seed in range(20)),
        *[generate_text(1, 80)] * 2,
        generate_text(99, 30_000),
    ]
    df = documents(spark, texts).withColumns(
        {"score": F.lit("x"), "training": F.lit(None)}
    )
    model = train_language_model(
        df, training=F.col("doc_id") % 3 > 0, design=ModelConfig(words=9, phases=0)
    )
    actual = rows(score_documents(df, model, common_tokens=20))
    expected = brute_force.unigram_scores(
        texts, [text for doc_id, text in enumerate(texts) if doc_id % 3]
    )
    for (_, n_tokens, n_known, base_score, score), expected_row in zip(
        actual, expected, strict=True
    ):
        assert (n_tokens, n_known, model.training_tokens, base_score) == pytest.approx(
            expected_row, rel=1e-10
        )
        assert score == pytest.approx(base_score, rel=1e-5)


def test_small_partitions_do_not_each_shuffle_a_model_replica(spark):
    df = documents(spark, [f"a b c{i % 9}" for i in range(200)])
    with shuffled(spark) as few_partitions_shuffle:
        train_language_model(df.repartition(8), design=ModelConfig(phases=1))
    with shuffled(spark) as many_partitions_shuffle:
        train_language_model(df.repartition(24), design=ModelConfig(phases=1))
    assert 0 < many_partitions_shuffle.rows < 2 * few_partitions_shuffle.rows


@pytest.mark.parametrize("bias", [-200, 200])
def test_probabilities_are_stable_for_extreme_logits(network, bias):
    weights = {
        name: value.astype(np.float32) for name, value in network.weights.items()
    }
    for name in ("classes", "words"):
        weights[name][:, -1] += bias
    batch = np.array([3, 1, 6, 2, gru.END]), np.array([0, 5])
    assert gru.GRU(weights, CLASSES).log_likelihoods(*batch) == pytest.approx(
        network.log_likelihoods(*batch), abs=1e-3
    )


def test_handles_empty_training_set_null_ids_and_empty_input(spark):
    model = train_language_model(documents(spark, []), design=ModelConfig(phases=1))
    scored = rows(
        score_documents(documents(spark, ["a b"] * 2, ids=[None, None]), model)
    )
    assert (
        scored[0] == scored[1]
        and scored[0][:4] == (None, 3, 0, pytest.approx(0))
        and scored[0][4] < 0
    )
    assert rows(score_documents(documents(spark, []), model)) == []


def test_network_outperforms_unigram_model_on_held_out_documents(spark, small_data):
    scores_df = language_model_scores(spark, small_data)
    [(base_score, score)] = rows(
        scores_df.where("held_out").agg(F.sum("base_score"), F.sum("score"))
    )
    assert 0.98 * base_score < score < 0
