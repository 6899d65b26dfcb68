"""Tests for the physical plan properties that determine performance at scale."""

import re

import pytest
from pyspark.sql import functions as F

from statustide.operators.graph.adjacency import message_passing
from statustide.operators.joins import laid_out
from statustide.operators.stored import materialize
from statustide.plans import features
from statustide.plans.hashtags.trends import top_hashtags_daily
from statustide.plans.network.mentions import mention_edges
from statustide.plans.text.terms import count_terms
from statustide.sources.archive import read_statuses
from statustide.sources.messages import parse_statuses
from statustide.sources.tables import read_table


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    "feature",
    [
        features.engagement,
        features.hashtag_counts,
        features.word_counts,
        features.mention_counts,
    ],
)
def test_windowed_feature_parses_once_and_shuffles_partial_aggregates_once(
    spark, small_data, plan_of, feature
):
    plan = plan_of(
        feature(parse_statuses(read_table(spark, small_data, "status_topic")))
    )
    operators = extract_operators(plan)
    assert plan.count("from_json(") == operators.count("Exchange") == 1
    assert operators[operators.index("Exchange") - 1] == "HashAggregate"
    assert "Python" not in plan


def test_parses_only_required_json_fields(spark, small_data, plan_of):
    plan = plan_of(
        parse_statuses(read_table(spark, small_data, "status_topic"), "lang")
    )
    assert "Lang" in plan and "User" not in plan


def test_archive_scan_uses_predicate_pushdown_and_nested_schema_pruning(
    spark, small_data, plan_of
):
    plan = plan_of(mention_edges(spark, small_data))
    assert (
        "PushedFilters: [IsNotNull(text), IsNotNull(created_at), IsNotNull(status_id)]"
        in plan
    )
    assert "author:struct<id:string>,mentions:array<struct<id:string>>>" in plan


@pytest.mark.parametrize("query", [top_hashtags_daily, mention_edges])
def test_window_group_limit_is_applied_before_shuffle(
    spark, small_data, plan_of, query
):
    assert "WindowGroupLimit Exchange" in " ".join(
        extract_operators(plan_of(query(spark, small_data)))
    )


def test_count_terms_does_not_shuffle(spark, small_data, plan_of):
    assert "Exchange" not in extract_operators(
        plan_of(count_terms(read_statuses(spark, small_data), "capture_id"))
    )


def test_message_passing_step_does_not_shuffle_edges(spark, as_if_large, plan_of):
    edges = materialize(
        spark.range(100).selectExpr("STRING(id % 3) AS source", "STRING(id) AS target")
    )
    with message_passing(edges) as send_messages:
        plan = plan_of(
            send_messages(
                spark.range(3).select(F.col("id").cast("string").alias("vertex"))
            )
        )
    assert "InMemoryTableScan" in plan
    assert plan.count("ENSURE_REQUIREMENTS") == 1


def test_prepartitioned_table_is_not_reshuffled(spark, plan_of):
    with laid_out(materialize(spark.range(100)), "id") as partitioned_df:
        plan = plan_of(
            spark.range(1000)
            .select((F.col("id") % 7).alias("id"))
            .join(partitioned_df, "id")
        )
    assert "InMemoryTableScan" in plan
    assert plan.count("ENSURE_REQUIREMENTS") == 1
