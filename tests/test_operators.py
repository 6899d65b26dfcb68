"""Test the skew-safe operators against brute-force results, using both the small-input and large-input plans."""

import random
import statistics
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from statustide.operators import joins, neighbours, set_similarity
from statustide.operators.baskets import find_frequent_pairs
from statustide.operators.joins import SALT_COLUMN, HotKeys, fits_broadcast, lookup_join
from statustide.operators.neighbours import find_nearest_neighbours
from statustide.operators.ordered import (
    exact_median,
    max_before,
    min_after,
    sum_after,
    sum_before,
    with_running_aggregates,
)
from statustide.operators.set_similarity import find_similar_sets
from statustide.operators.stored import materialize
from statustide.session import session_settings
from tests import brute_force
from tests.comparison import rows
from tests.traffic import shuffled


def generate_skewed_keys(count: int) -> list[str | None]:
    return random.Random(1).choices(
        ["hot", None, "a", "b", "lone"], [50, 10, 5, 5, 1], k=count
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_join_matches_unsalted_join(spark, as_if_large, how):
    facts_df = spark.createDataFrame(
        list(enumerate(generate_skewed_keys(200))), "number int, key string"
    )
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("hot", 2), (None, 3), ("a", 4), ("z", 5)], "key string, value int"
    )
    assert rows(lookup_join(facts_df, materialize(lookup_df), ["key"], how)) == rows(
        joins.join_null_safe(facts_df, lookup_df, ["key"], how)
    )


def test_hot_key_is_distributed_across_salts(spark, as_if_large):
    facts_df = spark.range(3000).withColumn(
        "key", F.when(F.col("id") < 1000, -1).otherwise(F.col("id"))
    )
    hot_keys = HotKeys.find(facts_df.groupBy("key").count(), ["key"], "count")
    assert len(hot_keys.salts) == 1
    assert (
        hot_keys.scatter(facts_df)
        .groupBy("key", SALT_COLUMN)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 100
    )


def test_fits_broadcast_checks_measured_size_against_threshold(spark, monkeypatch):
    table = materialize(spark.range(100))
    assert fits_broadcast(table)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", table.size - 1)
    assert not fits_broadcast(table)


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_carry_across_blocks(spark, as_if_large, keys):
    rng = random.Random(2)
    data = [
        (pos, key, rng.choice([None, *range(-9, 10)]))
        for pos, key in enumerate(generate_skewed_keys(150))
    ]
    expected = []
    for pos, key, value in data:
        group = [
            (other_pos, v)
            for other_pos, other_key, v in data
            if v is not None and (other_key == key or not keys)
        ]
        before = [v for other_pos, v in group if other_pos < pos]
        after = [v for other_pos, v in group if other_pos > pos]
        expected.append(
            (
                pos,
                key,
                value,
                sum(before),
                sum(after),
                max(before, default=None),
                min(after, default=None),
            )
        )

    df = spark.createDataFrame(data, "at int, key string, value int")
    aggregates = {
        agg_func.__name__: agg_func("value")
        for agg_func in (sum_before, sum_after, max_before, min_after)
    }
    assert rows(with_running_aggregates(df, keys, ["at"], **aggregates)) == expected


def test_exact_median(spark, as_if_large):
    rng = random.Random(3)
    groups = {
        str(size): [rng.randrange(-5, 30) for _ in range(size)]
        for size in (1, 2, 3, 4, 10, 500)
    }
    data = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ] + [("void", None)]
    medians_df = exact_median(
        spark.createDataFrame(data, "key string, value int"), ["key"], "value"
    )
    assert dict(rows(medians_df)) == {
        key: statistics.median(values) for key, values in groups.items()
    }


def test_frequent_pairs_with_duplicate_and_large_baskets(spark, as_if_large):
    rng = random.Random(4)
    items = list("abcdefghijklmnopqrst")
    baskets = (
        [rng.sample(items, rng.randrange(4)) for _ in range(60)]
        + [["b", "a"]] * 30
        + [items]
    )
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    result_df = find_frequent_pairs(
        spark.createDataFrame([(basket,) for basket in baskets], "items array<string>"),
        "items",
        2,
    )
    assert rows(result_df) == sorted(
        (a, b, item_counts[a], item_counts[b], count, sum(map(bool, baskets)))
        for (a, b), count in pair_counts.items()
        if count >= 2
    )


@pytest.mark.parametrize(
    "least, least_size", [(Fraction(1, 5), 5), (Fraction(1, 2), 1)]
)
def test_similar_sets_miss_no_pair(spark, as_if_large, least, least_size):
    rng = random.Random(5)
    sets = {
        f"s{i:02d}": {0, *rng.sample(range(1, 40), rng.choice([0, 1, 4, 5, 9, 30]))}
        for i in range(50)
    }
    expected = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(
            [set_id for set_id in sets if len(sets[set_id]) >= least_size], 2
        )
        if len(sets[a] & sets[b]) >= least * len(sets[a] | sets[b])
    ]
    memberships_df = spark.createDataFrame(
        [(set_id, member) for set_id in sets for member in sets[set_id]],
        "set string, member int",
    )
    assert rows(find_similar_sets(memberships_df, least, least_size)) == expected


def test_candidate_pairs_stay_bounded_when_all_sets_share_two_members(
    spark, monkeypatch
):
    candidate_dfs = []
    generate_candidates = set_similarity._meetings
    monkeypatch.setattr(
        set_similarity,
        "_meetings",
        lambda *args: candidate_dfs.append(generate_candidates(*args))
        or candidate_dfs[0],
    )
    member_expr = "explode(concat(array(-1, -2), sequence(id DIV 2 * 5, id DIV 2 * 5 + 4))) AS member"
    result_df = find_similar_sets(
        spark.range(2000).selectExpr("id AS set", member_expr), Fraction(1, 5), 5
    )
    assert rows(result_df) == [
        (set_id, set_id + 1, 7, 1.0) for set_id in range(0, 2000, 2)
    ]
    assert candidate_dfs[0].where("small < large").count() <= 5 * 1000


@pytest.mark.parametrize("rare_degree", [1, 12])
def test_overlap_counts_both_rare_and_common_members(
    spark, as_if_large, monkeypatch, rare_degree
):
    monkeypatch.setattr(set_similarity, "RARE_DEGREE", rare_degree)
    test_similar_sets_miss_no_pair(spark, as_if_large, Fraction(1, 5), 5)


def test_shuffle_stays_bounded_when_set_pairs_share_one_member(spark):
    memberships = [
        (set_id, member)
        for member, pair in enumerate(combinations(range(150), 2))
        for set_id in pair
    ]
    memberships += [(150, member) for set_id, member in memberships if set_id == 0]
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), shuffled(spark) as shuffle_metrics:
        actual = rows(
            find_similar_sets(
                spark.createDataFrame(memberships, "set int, member int"),
                Fraction(1, 5),
            )
        )
    assert actual == [(0, 150, 149, 1.0)]
    assert 0 < shuffle_metrics.rows < 15 * len(memberships)


def test_neighbour_search_converges_and_is_independent_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "RUN_LENGTH", 12)
    rng = random.Random(7)
    entries = [
        (f"i{item}", f"f{feature}", rng.randint(1, 3))
        for item in range(200)
        for feature in rng.sample(range(60), 8)
    ]
    vectors_df = spark.createDataFrame(
        entries, "item string, feature string, weight long"
    )
    actual = rows(find_nearest_neighbours(vectors_df, 3))
    assert (
        sum(row[2] for row in actual)
        >= 0.9 * np.sort(brute_force.cosine_similarities(entries)[1])[:, -3:].sum()
    )
    conf_overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
    }
    with session_settings(spark, conf_overrides):
        assert rows(
            find_nearest_neighbours(vectors_df.coalesce(1), 3), "item", "neighbour"
        ) == [row[:2] for row in actual]


@pytest.mark.parametrize(("themes", "compares_all"), [(300, True), (75, False)])
def test_neighbour_search_has_high_recall_with_near_ties(
    spark, monkeypatch, themes, compares_all
):
    monkeypatch.setattr(neighbours, "RUN_LENGTH", 20)
    rng = np.random.default_rng(8)
    centroids = (
        rng.uniform(1, 2, (themes, 12))
        if compares_all
        else rng.normal(size=(themes, 12))
    )
    vectors = centroids[np.arange(300) % themes] + rng.normal(0, 1e-3, (300, 12))
    entries = [
        (f"i{item}", f"f{feature}", float(weight))
        for (item, feature), weight in np.ndenumerate(vectors)
    ]
    item_index, cosines = brute_force.cosine_similarities(entries)
    if not compares_all:
        monkeypatch.setattr(neighbours, "_seat_all_pairs", None, raising=False)
    actual = rows(
        find_nearest_neighbours(
            spark.createDataFrame(
                entries, "item string, feature string, weight double"
            ),
            3,
        )
    )
    true_neighbours = np.argsort(-cosines)[:, :3]
    assert (
        sum(
            item_index[neighbour] in true_neighbours[item_index[item]]
            for item, neighbour, *_ in actual
        )
        >= 0.99 * true_neighbours.size
    )


def test_cosines_are_exact_with_chunked_dot_products(spark, as_if_large):
    rng = random.Random(6)
    entries = [
        (f"i{item}", f"f{feature}", rng.randint(1, 3) ** 3)
        for item in range(60)
        for feature in rng.sample(range(12), rng.randint(1, 9))
    ] + [("apart", "own", 5)]
    item_index, cosines = brute_force.cosine_similarities(entries)
    actual = rows(
        find_nearest_neighbours(
            spark.createDataFrame(entries, "item string, feature string, weight long"),
            3,
        )
    )
    for item, neighbour, cosine, _ in actual:
        assert cosine == pytest.approx(cosines[item_index[item], item_index[neighbour]])
    assert Counter(item for item, *_ in actual) == {f"i{item}": 3 for item in range(60)}
    assert (
        sum(cosine for _, _, cosine, _ in actual)
        >= 0.85 * np.sort(cosines)[:, -3:].sum()
    )


def test_many_identical_vectors_all_get_neighbours(spark):
    vectors_df = spark.range(3000).selectExpr(
        "STRING(id) AS item", "posexplode(array(3D, -1D)) AS (feature, weight)"
    )
    result_df = find_nearest_neighbours(vectors_df, 2).where("item != neighbour")
    assert rows(result_df.agg(F.count("*"), F.min("cosine"))) == [
        (6000, pytest.approx(1))
    ]


@pytest.mark.parametrize("least_weight", [1, -2])
def test_all_pairs_search_is_exact_without_replicating_vectors_per_block(
    spark, monkeypatch, least_weight
):
    monkeypatch.setattr(neighbours, "RUN_LENGTH", 10)
    rng = random.Random(9)
    sampling_weights = [1 / (rank + 20) for rank in range(3000)]
    feature_sets = [
        set(rng.choices(range(3000), sampling_weights, k=40 if item else 9000))
        for item in range(1100)
    ]
    entries = [
        (f"i{item}", f"f{feature}", rng.uniform(least_weight, 2))
        for item, features in enumerate(feature_sets)
        for feature in features
    ]
    item_index, cosines = brute_force.cosine_similarities(entries)
    with shuffled(spark) as shuffle_metrics:
        vectors_df = spark.createDataFrame(
            entries, "item string, feature string, weight double"
        )
        actual = rows(find_nearest_neighbours(vectors_df, 3))
    true_neighbours = np.argsort(-cosines)[:, :3]
    assert len(actual) == true_neighbours.size
    for item, neighbour, cosine, rank in actual:
        assert item_index[neighbour] == true_neighbours[item_index[item], rank - 1]
        assert cosine == pytest.approx(
            cosines[item_index[item], item_index[neighbour]], abs=1e-12
        )
    assert 0 < shuffle_metrics.rows < 5 * len(entries)
