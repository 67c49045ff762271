"""Test that every query with a SQL definition returns the same results as that SQL."""

import pytest

from tests.comparing import assert_matches_sql
from tillhouse.definitions import load_sql_definition, find_sql_files
from tillhouse.registry import discover_queries

QUERIES_WITH_SQL = [name for name in discover_queries() if name in find_sql_files()]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_data(spark, data_root, name):
    data_dir = str(data_root / "sf0.001")
    assert_matches_sql(
        discover_queries()[name](spark, data_dir), load_sql_definition(name), data_dir
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_cases_with_large_data_plans(
    spark, awkward_dir, as_if_large, name
):
    assert_matches_sql(
        discover_queries()[name](spark, awkward_dir),
        load_sql_definition(name),
        awkward_dir,
    )
