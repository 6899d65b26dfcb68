"""Tests for SimHash fingerprints, BK-trees and near-duplicate groups, checked against brute force."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from statustide.llm import simhash
from statustide.llm.bk_tree import BKTree
from statustide.llm.queries import simhash_components
from tests.comparison import rows
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, read_table_rows


def generate_near_duplicate_chain(seed, count):
    """Yield texts that each differ from the previous one by a single word, forming chains of near-duplicates."""
    rng = random.Random(seed)
    words = generate_text(seed, 150).split()
    for i in range(count):
        words[rng.randrange(len(words))] = f"w{i}"
        yield " ".join(words)


@pytest.mark.parametrize("radius", [0, 3, 9])
def test_bk_tree_radius_search_matches_brute_force(radius):
    rng = random.Random(1)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    fingerprints = {
        rng.choice(centres) ^ sum({1 << rng.randrange(54, 64) for _ in range(5)})
        for _ in range(400)
    }
    signed = np.array(sorted(fingerprints), np.uint64).view(np.int64)
    actual = BKTree.build(signed).within(signed, radius).view(np.uint64).T.tolist()
    assert sorted(actual) == sorted(
        [a, b]
        for a in fingerprints
        for b in fingerprints
        if (a ^ b).bit_count() <= radius
    )


@pytest.mark.parametrize("cells, count", [(1, 4), (2**16, 4), (2**20, 10), (2**30, 20)])
def test_any_three_flipped_bits_are_excluded_by_at_least_one_mask(cells, count):
    masks = simhash._build_bit_masks(3, cells)
    rng = random.Random(2)
    assert len(masks) == count
    for flipped_bits in (
        sum(1 << bit for bit in rng.sample(range(64), 3)) for _ in range(2000)
    ):
        assert any(not mask & flipped_bits for mask in masks)


def test_components_stay_connected_when_cells_are_split_across_trees(
    spark, as_if_large
):
    texts = [
        *generate_near_duplicate_chain(1, 120),
        *generate_near_duplicate_chain(2, 40),
        *EDGE_CASE_TEXTS,
        *[generate_text(3, 30)] * 60,
        generate_text(4, 20_000),
    ]
    fingerprints = dict(enumerate(map(brute_force.simhash, texts)))
    expected_components = brute_force.connected_components(fingerprints)
    assert len(set(expected_components.values())) < len(set(fingerprints.values())) - 50
    actual = rows(simhash.near_duplicate_groups(documents(spark, texts), tree_nodes=4))
    assert [
        (doc_id, fingerprint % 2**64, component_id)
        for doc_id, fingerprint, component_id, _ in actual
    ] == [
        (doc_id, fingerprint, expected_components[doc_id])
        for doc_id, fingerprint in fingerprints.items()
    ]


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    first, second, third = (generate_text(seed, 30) for seed in range(3))
    texts = [
        first,
        first.upper().replace("É", "é"),
        second,
        second,
        third,
        third,
        None,
        " ",
    ]
    df = documents(spark, texts, ids=[None, 9, 4, 4, None, None, 4, 5]).withColumn(
        "key", F.lit("own")
    )
    assert rows(simhash.drop_near_duplicates(df), "doc_id", "text", "key") == [
        (None, third, "own"),
        (4, None, "own"),
        (4, second, "own"),
        (9, texts[1], "own"),
    ]


def test_deduplication_shuffles_texts_once(spark, as_if_large, capsys):
    simhash.drop_near_duplicates(documents(spark, ["a", "b"])).explain()
    # One exchange is for the texts; the other is for the keys of the retained documents.
    assert capsys.readouterr().out.count("Exchange") == 2


def test_handles_empty_input(spark):
    assert rows(simhash.near_duplicate_groups(documents(spark, []))) == []


def test_fingerprints_and_components_match_brute_force_on_sample_data(
    spark, small_data
):
    actual = rows(simhash_components(spark, small_data))
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(small_data, "documents")
    }
    assert all(
        fingerprint == f"{brute_force.simhash(texts[doc_id]):016x}"
        for doc_id, fingerprint, *_ in actual
    )
    assert {row[0]: row[2] for row in actual} == brute_force.connected_components(
        {row[0]: int(row[1], 16) for row in actual}
    )
