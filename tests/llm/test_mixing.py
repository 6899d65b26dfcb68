"""Tests for source mixing: word targets, block packing, schedule balance and materialized text."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from statustide.llm.mixing import (
    MixConfig,
    assign_cyclic_weights,
    materialize_mix,
    plan_mix,
)
from statustide.llm.queries import source_mix
from statustide.operators import joins
from tests.comparison import rows
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, read_table_rows

SMALL_BLOCK_RECIPE = MixConfig(block_words=16)
SOURCE_WEIGHTS = {"B": 1, "a": 2, "tiny": 3, "é": 1, None: 2}


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(1)
    texts = [
        *(generate_text(seed, rng.randrange(1, 90)) for seed in range(120)),
        *EDGE_CASE_TEXTS,
        generate_text(7, 3000),
    ]
    sources = rng.choices(["B", "a", "é", None], [6, 1, 2, 1], k=len(texts))
    ids = [*range(len(texts)), None, None]
    return documents(
        spark, [*texts, "twin row", "twin row"], ids, sources=[*sources, "tiny", "tiny"]
    )


@pytest.fixture(scope="module")
def mix(corpus):
    return plan_mix(
        corpus, assign_cyclic_weights(corpus, (1, 2, 3)), SMALL_BLOCK_RECIPE
    )


def test_sources_meet_targets_with_at_most_three_epochs_per_document(mix):
    sizes = Counter()
    sampled_words = Counter()
    targets = {}
    for _, source, size, _, target, n_words in rows(mix.usage()):
        assert 0 <= n_words <= 3 * size
        sizes[source], sampled_words[source], targets[source] = (
            sizes[source] + size,
            sampled_words[source] + n_words,
            target,
        )
    assert targets == pytest.approx(brute_force.source_targets(sizes, SOURCE_WEIGHTS))
    assert (
        dict(sampled_words) == pytest.approx(targets, abs=0.5)
        and sampled_words["tiny"] == 12
    )


def test_blocks_are_full_and_every_schedule_prefix_is_near_target_proportions(mix):
    slots_df = mix.pieces.groupBy("slot", "source").agg(
        F.sum(F.expr("words.end - words.start"))
    )
    schedule = rows(slots_df)
    assert len({slot for slot, *_ in schedule}) == len(schedule)
    assert sum(n_words != 16 for *_, n_words in schedule) <= len(SOURCE_WEIGHTS)
    total_blocks = Counter(source for _, source, _ in schedule)
    prefix_blocks = Counter()
    for count, (_, source, _) in enumerate(schedule, start=1):
        prefix_blocks[source] += 1
        assert all(
            abs(prefix_blocks[name] - total_blocks[name] * count / len(schedule)) < 4
            for name in total_blocks
        )


def test_pieces_reassemble_into_documents_and_are_deterministic(
    corpus, mix, as_if_large
):
    columns = ("doc_id", "epoch", "first_word", "slot", "position", "n_words", "text")
    pieces = rows(materialize_mix(corpus, mix), *columns)
    originals = dict(rows(corpus, "doc_id", "text"))
    reassembled = defaultdict(str)
    for doc_id, epoch, *_, n_words, text in pieces:
        assert len(brute_force.WORD_PATTERN.findall(text)) == n_words
        reassembled[doc_id, epoch] += text
    assert all(
        originals[doc_id].startswith(text)
        for (doc_id, _), text in reassembled.items()
        if doc_id is not None
    )

    repartitioned_df = corpus.repartition(3, "text").withColumns(
        {"slot": F.lit("x"), "size": F.lit(0), "key": F.lit(0)}
    )
    rerun_mix = plan_mix(
        repartitioned_df,
        assign_cyclic_weights(repartitioned_df, (1, 2, 3)),
        SMALL_BLOCK_RECIPE,
    )
    assert rows(materialize_mix(repartitioned_df, rerun_mix), *columns) == pieces


def test_heavily_duplicated_rows_are_spread_across_partitions(spark, as_if_large):
    duplicates_df = documents(spark, ["twin row"] * 200, ids=[None] * 200).withColumn(
        joins.SALT_COLUMN, F.lit("own")
    )
    pieces_df = materialize_mix(
        duplicates_df,
        plan_mix(
            duplicates_df,
            assign_cyclic_weights(duplicates_df, (1,)),
            SMALL_BLOCK_RECIPE,
        ),
    )
    partition_counts = Counter(
        rows(pieces_df.select("text", joins.SALT_COLUMN, F.spark_partition_id()))
    )
    assert {row[:2] for row in partition_counts} == {("twin row", "own")}
    assert partition_counts.total() == 200 and max(partition_counts.values()) < 120


def test_source_mix_meets_targets_on_sample_data(spark, small_data):
    source_by_doc_id = {
        row["doc_id"]: row["source"] for row in read_table_rows(small_data, "documents")
    }
    actual = rows(source_mix(spark, small_data))
    sampled_words = Counter()
    for doc_id, _, source_size, target, n_words in actual:
        sampled_words[source_by_doc_id[doc_id], source_size, target] += n_words
    sizes = {source: size for source, size, _ in sampled_words}
    targets = brute_force.source_targets(
        sizes, {source: 1 + i % 3 for i, source in enumerate(sorted(sizes))}
    )
    assert len(actual) == len(source_by_doc_id)
    assert {
        source: n_words for (source, *_), n_words in sampled_words.items()
    } == pytest.approx(targets, abs=0.5)
