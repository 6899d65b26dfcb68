"""Check that queries with equivalent SQL match DuckDB and that all queries handle empty input."""

import pytest

from statustide.catalog import all_queries
from statustide.equivalent_sql import equivalent_sql, has_equivalent_sql
from tests.comparison import assert_same_table, run_duckdb_query

parametrize_sql_queries = pytest.mark.parametrize(
    "query", [query for query in all_queries().values() if has_equivalent_sql(query)]
)


@parametrize_sql_queries
def test_matches_duckdb_on_sample_data(spark, small_data, query):
    assert_same_table(
        query(spark, small_data), run_duckdb_query(small_data, equivalent_sql(query))
    )


@parametrize_sql_queries
def test_matches_duckdb_on_edge_cases_with_large_data_plans(
    spark, odd_data, as_if_large, far_from_utc, query
):
    expected = run_duckdb_query(odd_data, equivalent_sql(query))
    assert expected.num_rows > 0
    assert_same_table(query(spark, odd_data), expected)


@pytest.mark.parametrize("query", list(all_queries().values()))
def test_handles_empty_tables(spark, no_data, few_partitions, query):
    result_df = query(spark, no_data)
    if has_equivalent_sql(query):
        assert_same_table(result_df, run_duckdb_query(no_data, equivalent_sql(query)))
    else:
        assert not any(any(row[1:]) for row in result_df.collect())
