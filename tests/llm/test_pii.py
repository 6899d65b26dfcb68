"""Tests for PII detection and redaction. All addresses, numbers and keys here are synthetic."""

import random
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from statustide.llm import boosting
from statustide.llm.pii import redact_pii, train_span_model
from statustide.llm.pii_examples import generate_synthetic_examples
from statustide.llm.queries import personal_data_spans
from tests.comparison import rows
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, read_table_rows


@pytest.fixture(scope="module")
def model(spark):
    return train_span_model(generate_synthetic_examples(spark))


def test_structured_pii_spans_match_brute_force(spark, model):
    rng = random.Random(1)
    fragments = ["a", "é", "😀", "@", ".", "-", " ", "+", "(", "1", "25", "300"]
    fragments += ["b.example", "4111 1111 1111 1111", "1.2.3"]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(1500)]
    texts += [
        "a@b.c@d.e",
        "a@b.c_x@d.e",
        "0001.2.3.4.5.6.7.8",
        "999.1.1.1.1",
        "+1 (555) 010-9999.",
        *EDGE_CASE_TEXTS,
    ]
    actual = rows(redact_pii(documents(spark, texts), model), "doc_id", "spans")
    certain_spans = [
        [
            (span["kind"], span["start"], span["end"])
            for span in spans
            if span["certain"]
        ]
        for _, spans in actual
    ]
    assert certain_spans == [
        brute_force.find_structured_pii_spans(text) for text in texts
    ]
    assert {kind for spans in certain_spans for kind, *_ in spans} == set(
        brute_force.STRUCTURED_PII_FORMATS
    )


def test_redaction_depends_on_format_and_context(spark, model):
    key = "0cf1bb67ab39b2ddebadc809bed189ed8c6ac4d5"
    expected_redactions = {
        "Write to ada.l [at] mailbox [dot] example today.": "Write to [EMAIL] today.",
        "Ask renée@mailbox.example or (555) 010-2345.": "Ask [EMAIL] or [PHONE].",
        "Please call 2025550147 soon.": "Please call [PHONE] soon.",
        "Pay with 3782 822463 10005, not 4111111111111112.": "Pay with [CARD], not 4111111111111112.",
        "Wire it to DE89 3704 0044 0532 0130 00 now.": "Wire it to [IBAN] now.",
        "From 192.0.2.7 and 2001:db8:85a3::370:7.": "From [IP] and [IP].",
        f'Set token = "{key}" here.': 'Set token = "[SECRET]" here.',
    }
    non_pii_texts = [
        "Your order 2025550147 left on 2024-03-15 at 12:30:05.",
        f"See commit {key} now.",
    ]
    non_pii_texts += [generate_text(1, 500), None, ""]
    df = documents(spark, [*expected_redactions, *non_pii_texts]).withColumn(
        "spans", F.lit(0)
    )
    actual = rows(redact_pii(df, model), "doc_id", "redacted_text")
    assert [text for _, text in actual] == [
        *expected_redactions.values(),
        *non_pii_texts,
    ]


def test_precision_and_recall_on_held_out_examples(spark, model):
    held_out_df = generate_synthetic_examples(
        spark, 2000, first_seed=10**6
    ).withColumn("personal", F.size("spans") > 0)
    labels, predictions = np.array(
        rows(redact_pii(held_out_df, model).select("personal", F.size("spans") > 0))
    ).T
    assert labels[predictions].mean() > 0.96 and predictions[labels].mean() > 0.96


def test_scans_long_runs_in_linear_time_and_preserves_rows(spark, model):
    texts = [
        "a" * 500_000 + " @",
        "1" * 500_000,
        "x@y.example " * 5_000,
        "x@y.example " * 5_000,
    ]
    redacted_df = redact_pii(documents(spark, texts, ids=[1, 2, None, None]), model)
    assert rows(redacted_df.select("doc_id", F.size("spans"))) == [
        (None, 5_000),
        (None, 5_000),
        (1, 0),
        (2, 0),
    ]
    assert rows(redact_pii(documents(spark, []), model)) == []


def test_boosted_trees_learn_feature_interaction_and_are_calibrated():
    rng = np.random.default_rng(1)
    features = rng.random((9000, 3))
    true_probs = np.where((features[:, 0] > 0.3) & (features[:, 1] > 0.5), 0.9, 0.2)
    labels = rng.random(9000) < true_probs
    margins = boosting.fit_trees(
        features[:6000], labels[:6000], trees=15, depth=2
    ).margins(features[6000:])
    predicted_probs = boosting.logistic(
        np.polyval(boosting.fit_calibration(margins, labels[6000:]), margins)
    )
    assert np.abs(predicted_probs - true_probs[6000:]).mean() < 0.06
    assert (
        boosting.threshold_for_precision(
            0.9, np.array([0.6, 0.7, 0.8]), np.array([False, False, True])
        )
        == 0.7
    )


def test_pii_spans_match_brute_force_on_sample_data(spark, small_data):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(small_data, "documents")
    }
    for doc_id, *counts, digest, spans in rows(personal_data_spans(spark, small_data)):
        expected_spans = [
            ":".join(map(str, span))
            for span in brute_force.find_structured_pii_spans(texts[doc_id])
        ]
        assert (sum(counts), digest) == (
            len(expected_spans),
            sha256(",".join(expected_spans).encode()).hexdigest(),
        )
        assert set(expected_spans) <= set(spans.split(","))
        assert spans.count("secret") == texts[doc_id].lower().count('token = "')
