"""Tests for column-wise suffix sorting and substring deduplication, checked against brute force."""

import os
import random
from hashlib import sha256

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from statustide.llm import repeats
from statustide.llm.collection_bwt import MAX_PREFIX_LENGTH, sort_suffixes
from statustide.llm.queries import repeated_passages
from tests.comparison import rows
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    spans_to_pairs,
    documents,
    generate_text,
    read_table_rows,
)


def removed(df):
    return [
        (spans_to_pairs(spans), kept_bytes)
        for _, spans, kept_bytes in rows(df, "doc_id", "removed_spans", "kept_bytes")
    ]


def test_sort_suffixes_returns_ranks_and_lcp_and_removes_temp_files(tmp_path):
    rng = random.Random(1)
    random_strings = [
        bytes(rng.choices(b"\x00a\xff", k=rng.randrange(30))) for _ in range(80)
    ]
    collections = [
        random_strings,
        [b""],
        [b"banana", b"banana", b"ana"],
        [b"a" * 300, b"a" * 280],
    ]
    actual = sort_suffixes(
        [pa.array(strings) for strings in collections], f"file:{tmp_path}"
    )
    for strings, (ranks, lcp) in zip(collections, actual, strict=True):
        suffix_by_rank = {
            ranks[offset, i]: string[offset:]
            for i, string in enumerate(strings)
            for offset in range(len(string) + 1)
        }
        suffixes = [suffix_by_rank[rank] for rank in range(len(lcp))]
        assert suffixes == sorted(suffixes)
        expected_lcp = [
            len(os.path.commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
        ]
        assert lcp.tolist() == [
            min(length, MAX_PREFIX_LENGTH) for length in expected_lcp
        ]
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize("window", [12, 100])
def test_repeats_match_brute_force_across_shards_and_skewed_anchors(
    spark, as_if_large, monkeypatch, window
):
    monkeypatch.setattr(repeats, "FRAGMENTS_PER_COLLECTION", 60)
    monkeypatch.setattr(repeats, "MOST_FRAGMENTS_PER_ANCHOR", 8)
    rng = random.Random(2)
    passage = generate_text(0, 60)

    def generate_overlapping_text():
        starts = (rng.randrange(200) for _ in range(3))
        return "".join(
            generate_text(rng.random(), 5)
            + passage[start : start + rng.randrange(60, 140)]
            for start in starts
        )

    min_length_repeat = generate_text(5, 40, "abcdefgh")[:window]
    texts = [
        *(generate_overlapping_text() for _ in range(60)),
        *EDGE_CASE_TEXTS,
        *[passage] * 20,
        "z" * (window + 1),
        "xy" * 30_000,
    ]
    texts += [
        generate_text(3, 6) * 5,
        min_length_repeat,
        min_length_repeat[1:],
        f"<{min_length_repeat}>",
    ]
    expected = list(brute_force.remove_repeated_spans(texts, window))
    assert (
        removed(repeats.remove_repeats(documents(spark, texts), window=window))
        == expected
    )


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    df = documents(spark, [generate_text(1, 50)] * 4, ids=[None, -5, -5, 3])
    df = df.withColumns({"data": F.lit(1), "n_bytes": F.lit(1)})
    result_df = repeats.remove_repeats(df).select(
        "doc_id", "data", F.length("kept_bytes") / F.col("n_bytes")
    )
    assert rows(result_df) == [(None, 1, 0), (-5, 1, 1), (-5, 1, 1), (3, 1, 0)]


def test_handles_empty_input(spark):
    assert removed(repeats.remove_repeats(documents(spark, []))) == []


def test_repeated_passages_match_brute_force_on_sample_data(spark, small_data):
    texts = [
        row["text"]
        for row in sorted(
            read_table_rows(small_data, "documents"), key=lambda row: row["doc_id"]
        )
    ]
    assert [row[1:] for row in rows(repeated_passages(spark, small_data))] == [
        (
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for text, (spans, kept_bytes) in zip(
            texts, brute_force.remove_repeated_spans(texts)
        )
    ]
