"""Detect and redact PII: generate candidate spans, score them with boosted trees and filter by threshold."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statustide.functions.columns import let
from statustide.llm.boosting import (
    BoostedTrees,
    fit_calibration,
    fit_trees,
    logistic,
    threshold_for_precision,
)
from statustide.llm.pii_candidates import (
    PII_KINDS,
    Candidate,
    extract_features,
    generate_candidates,
)
from statustide.llm.rows import with_struct_fields
from statustide.llm.texts import map_texts

MAX_TRAINING_CANDIDATES = 50_000
_CHUNK_BYTES = 4 * 2**20
_CANDIDATE_BATCH_SIZE = 4096
_REDACTION_SCHEMA = "spans array<struct<kind: string, start: bigint, end: bigint, certain: boolean>>, redacted string"
_SPAN_ARROW_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "certain": pa.bool_()}
)


class SpanModel(NamedTuple):
    """A span classifier: boosted trees, a linear calibration of their margins and a probability threshold per kind."""

    trees: BoostedTrees
    calibration: np.ndarray
    thresholds: dict[str, float]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated PII probability for each row of candidate features."""
        return logistic(np.polyval(self.calibration, self.trees.margins(features)))


def _label_candidates(examples: DataFrame) -> DataFrame:
    """Label a candidate positive if its intersection over union with a same-kind annotation is at least 0.8."""

    def matches_annotation(candidate: Candidate, annotations: list[dict]) -> bool:
        return any(
            5 * (min(candidate.end, span["end"]) - max(candidate.start, span["start"]))
            >= 4
            * (max(candidate.end, span["end"]) - min(candidate.start, span["start"]))
            for span in annotations
            if span["kind"] == candidate.kind
        )

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            annotations = batch["spans"].to_pylist()
            rows = [
                {
                    "kind": candidate.kind,
                    "features": extract_features(text, candidate),
                    "label": matches_annotation(
                        candidate, annotations[row_index] or []
                    ),
                }
                | {
                    "order": hash(
                        (
                            batch["order"][row_index].as_py(),
                            candidate.start,
                            candidate.end,
                        )
                    )
                }
                for row_index, text, candidates in generate_candidates(batch["text"])
                for candidate in candidates
                if not candidate.certain
            ]
            if rows:
                yield pa.RecordBatch.from_pylist(rows)

    texts_df = examples.where(F.isnotnull("text")).select(
        "text", "spans", F.xxhash64("text").alias("order")
    )
    return texts_df.mapInArrow(
        label_batches, "kind string, features array<double>, label boolean, order long"
    )


def train_span_model(
    examples: DataFrame,
    target_precision: float = 0.98,
    max_candidates: int = MAX_TRAINING_CANDIDATES,
) -> SpanModel:
    """Train on ``examples``, each a ``text`` annotated with the ``spans`` (kind, start, end) of all its PII.

    Up to ``max_candidates`` labelled candidates are sampled by hash. A quarter of the sample is held out to
    calibrate the probabilities and to tune each kind's threshold for ``target_precision``.
    """
    sample = (
        _label_candidates(examples)
        .orderBy("order", "kind")
        .limit(max_candidates)
        .toArrow()
    )
    if len(sample) < 4:
        raise ValueError("the examples hold too few candidates to learn from")
    features, labels, kinds = (
        np.array(sample[name].to_pylist()) for name in ("features", "label", "kind")
    )
    held_out = np.arange(len(sample)) % 4 == 0

    trees = fit_trees(features[~held_out], labels[~held_out])
    features, labels, kinds = features[held_out], labels[held_out], kinds[held_out]
    model = SpanModel(trees, fit_calibration(trees.margins(features), labels), {})
    scores = model.probabilities(features)
    thresholds = {
        kind: threshold_for_precision(
            target_precision, scores[kinds == kind], labels[kinds == kind]
        )
        for kind in PII_KINDS
    }
    return model._replace(thresholds=thresholds)


def _select_spans(
    text: str, candidates: list[Candidate], model: SpanModel
) -> list[Candidate]:
    """Select all certain spans, then greedily add above-threshold spans that are not already fully covered.

    Longer spans are considered first, with ties broken by highest probability.
    """
    selected = [candidate for candidate in candidates if candidate.certain]
    uncertain = [candidate for candidate in candidates if not candidate.certain]
    accepted = []
    for batch_start in range(0, len(uncertain), _CANDIDATE_BATCH_SIZE):
        batch = uncertain[batch_start : batch_start + _CANDIDATE_BATCH_SIZE]
        scores = model.probabilities(
            np.array([extract_features(text, candidate) for candidate in batch])
        )
        above_threshold = (
            (candidate, score)
            for candidate, score in zip(batch, scores)
            if score > model.thresholds[candidate.kind]
        )
        accepted += [
            (candidate.start - candidate.end, -score, candidate)
            for candidate, score in above_threshold
        ]

    covered = np.zeros(len(text), bool)
    for candidate in selected:
        covered[candidate.start : candidate.end] = True
    for *_, candidate in sorted(accepted):
        if not covered[candidate.start : candidate.end].all():
            covered[candidate.start : candidate.end] = True
            selected.append(candidate)
    return sorted(
        selected,
        key=lambda candidate: (
            PII_KINDS.index(candidate.kind),
            candidate.start,
            candidate.end,
        ),
    )


def _redact(text: str, spans: list[Candidate]) -> str:
    """Replace each group of overlapping spans with one placeholder named after the first span's kind."""
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _detect_and_redact(texts: pa.Array, model: SpanModel) -> pa.Array:
    results = [([], None)] * len(texts)
    for row_index, text, candidates in generate_candidates(texts):
        if spans := _select_spans(text, candidates, model):
            results[row_index] = spans, _redact(text, spans)
    return pa.array(
        results,
        pa.struct({"spans": pa.list_(_SPAN_ARROW_TYPE), "redacted": pa.string()}),
    )


def redact_pii(
    documents: DataFrame, model: SpanModel, text_col: str = "text"
) -> DataFrame:
    """Add the detected PII ``spans`` and a ``redacted_text`` that replaces them with placeholders such as ``[EMAIL]``.

    Each span has a ``kind`` and ``start`` and ``end`` offsets in code points. Spans are sorted in ``PII_KINDS`` order,
    then by start. A span is ``certain`` if it is a plain email address, a dotted IP address, a card number of 16 to 19
    digits that passes the Luhn check, or a phone number of 8 to 15 digits after a plus sign. These are always
    redacted; the model classifies the remaining candidates.

    Texts without spans, including null and empty ones, are returned unchanged. Rows are processed independently, and
    existing columns with the same name as an output column are overwritten.
    """

    def unpack_result(result: Column) -> Column:
        return F.struct(
            result["spans"].alias("spans"),
            F.coalesce(result["redacted"], text_col).alias("redacted_text"),
        )

    return with_struct_fields(
        documents,
        let(
            map_texts(
                text_col,
                lambda texts: _detect_and_redact(texts, model),
                _REDACTION_SCHEMA,
                _CHUNK_BYTES,
            ),
            unpack_result,
        ),
    )
