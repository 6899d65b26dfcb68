"""Tests for the FM-index and benchmark decontamination against brute-force implementations."""

import random
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from statustide.llm.decontamination import decontaminate, keep_decontaminated
from statustide.llm.fm_index import FMIndex, WaveletTree, suffix_array
from statustide.llm.queries import benchmark_overlap
from tests.comparison import rows
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    spans_to_pairs,
    documents,
    generate_text,
    read_table_rows,
)

BENCHMARK_ITEM_SCHEMA = "item_id long, text string"


@pytest.mark.parametrize("alphabet, length", [(1, 63), (2, 500), (37, 1000)])
def test_suffix_array_rank_and_locate_match_brute_force(alphabet, length):
    symbols = np.random.default_rng(length).integers(1, alphabet + 1, length)
    symbol_list = symbols.tolist()
    positions = np.arange(length)
    assert suffix_array(np.append(symbols, 0)).tolist() == sorted(
        range(length + 1), key=lambda i: symbol_list[i:]
    )
    values, ranks = WaveletTree(symbols).access(positions)
    assert (values.tolist(), ranks.tolist()) == (
        symbol_list,
        [symbol_list[:i].count(symbol_list[i]) for i in positions],
    )

    index = FMIndex(symbols)
    for start, (lo, hi) in enumerate(
        index.search(symbols, np.arange(20), np.full(20, 3)).T
    ):
        expected = [
            i
            for i in range(length)
            if symbol_list[i : i + 3] == symbol_list[start : start + 3]
        ]
        assert sorted(index.locate(np.arange(lo, hi))) == expected


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 300, "block_bytes": 150}])
def test_hits_match_brute_force_across_shard_and_block_sizes(spark, sizes):
    rng = random.Random(1)

    def make_random_text(n_words):
        return "".join(
            rng.choice(["a", "B", "é", "É1"]) + rng.choice([" ", ", ", "_", "\n"])
            for _ in range(n_words)
        )

    texts = [
        *(make_random_text(rng.randrange(40)) for _ in range(150)),
        *EDGE_CASE_TEXTS,
        "a " * 50_000,
    ]
    items = [(i % 11, make_random_text(rng.randrange(3, 8))) for i in range(14)]
    items += [(None, "ONE"), (20, None), (21, "?!"), (22, "a a a a a")]
    result_df = decontaminate(
        documents(spark, texts),
        spark.createDataFrame(items, BENCHMARK_ITEM_SCHEMA),
        window=4,
        **sizes,
    )
    actual = rows(result_df, "doc_id", "n_words", "n_hit", "removal_spans", "item_ids")
    assert [
        (n_words, n_hit, spans_to_pairs(spans), ids)
        for _, n_words, n_hit, spans, ids in actual
    ] == [
        (n_words, len(hits), brute_force.contiguous_ranges(hits), ids)
        for n_words, hits, ids in brute_force.benchmark_hits(texts, items, 4)
    ]


def test_removes_matching_passages_without_crossing_document_boundaries(spark):
    item = "one two three four five six seven eight nine ten eleven"
    texts = [
        f"- Before: {item.title()}! After.",
        item,
        item[:23],
        item[24:],
        None,
        generate_text(1, 50),
    ]
    docs_df = documents(spark, texts).coalesce(1).withColumn("n_hit", F.lit("x"))
    actual = rows(
        decontaminate(
            docs_df, spark.createDataFrame([(1, item)], BENCHMARK_ITEM_SCHEMA)
        ),
        "doc_id",
        "n_hit",
        "cleaned_text",
    )
    assert [row[1:] for row in actual] == [
        (11, "- Before: After."),
        (11, ""),
        *((0, text) for text in texts[2:]),
    ]


@pytest.mark.parametrize("sizes", [{}, {"block_bytes": 60}])
def test_removes_all_matches_when_benchmark_items_are_nested(spark, sizes):
    outer = generate_text("outer", 12).split()
    inner = generate_text("inner", 12)
    clean = generate_text(1, 20)
    benchmark_df = spark.createDataFrame(
        [(1, " ".join(outer)), (2, inner)], BENCHMARK_ITEM_SCHEMA
    )
    texts = [
        " ".join([clean, *outer[:6], inner, *outer[6:]]),
        f"- {inner}",
        f"{inner} {clean}",
        clean,
        "",
        None,
    ]
    docs_df = documents(spark, texts).withColumn("row", F.lit("own"))
    actual = rows(
        keep_decontaminated(docs_df, benchmark_df, **sizes),
        "doc_id",
        "row",
        "n_hit",
        "cleaned_text",
    )
    assert actual == [
        (2, "own", 12, clean),
        (3, "own", 0, clean),
        (4, "own", 0, ""),
        (5, "own", 0, None),
    ]


def test_handles_empty_benchmark_duplicate_rows_and_empty_corpus(spark):
    empty_benchmark_df = spark.createDataFrame([], BENCHMARK_ITEM_SCHEMA)
    duplicates_df = documents(spark, ["a b"] * 2, ids=[None, None])
    assert (
        rows(
            decontaminate(duplicates_df, empty_benchmark_df),
            "n_words",
            "n_hit",
            "item_ids",
        )
        == [(2, 0, [])] * 2
    )
    assert rows(decontaminate(documents(spark, []), empty_benchmark_df)) == []


def test_benchmark_overlap_matches_brute_force_on_sample_data(spark, small_data):
    texts = [
        row["text"]
        for row in sorted(
            read_table_rows(small_data, "documents"), key=lambda row: row["doc_id"]
        )
    ]
    items = [
        (row["item_id"], row["text"])
        for row in read_table_rows(small_data, "benchmark")
    ]
    assert [row[1:] for row in rows(benchmark_overlap(spark, small_data))] == [
        (
            n_words,
            len(hits),
            len(ids),
            sha256(",".join(ids).encode()).hexdigest(),
            bool(hits),
        )
        for n_words, hits, ids in brute_force.benchmark_hits(texts, items)
    ]
