"""Test each built-in query against its reference SQL, or brute force if SQL can't express it."""

import pytest

from orthant.queries import all_queries
from tests.awkward_tables import make_edge_case_tables, write_tables
from tests.query_checks import assert_matches_reference, get_reference_sql
from tests.support import configured, override_size_limits

PER_LOCATION_QUERIES = [
    "append_day_counts_3d",
    "dominance_count_strict_weak",
    "dominance_profile",
    "dominator_weights",
    "kendall_tau",
    "nearest_dominator",
    "refresh_counts_after_changes",
    "stream_daily_dominance",
    "top_dominating",
]

parametrize_all_queries = pytest.mark.parametrize(
    "query", all_queries().values(), ids=all_queries()
)


@pytest.fixture(scope="module")
def awkward(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())


@pytest.fixture(scope="module")
def empty(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@parametrize_all_queries
def test_query_on_sample_tables(spark, data_dir, query):
    assert_matches_reference(spark, query, data_dir / "sf0.01")


@parametrize_all_queries
def test_query_on_edge_case_tables_with_low_size_limits(spark, awkward, query):
    with override_size_limits(spark, task_rows=100, broadcast_rows=2):
        assert_matches_reference(spark, query, awkward)


@parametrize_all_queries
def test_query_on_empty_tables(spark, empty, query):
    if get_reference_sql(query):
        assert_matches_reference(spark, query, empty)
    else:
        assert query(spark, str(empty)).collect() == []


@pytest.mark.parametrize("name", PER_LOCATION_QUERIES)
def test_per_location_counts_are_correct_with_extra_shuffles(spark, awkward, name):
    strict_distribution_conf = {
        "spark.sql.requireAllClusterKeysForDistribution": "true"
    }
    with override_size_limits(spark, 150, 10_000), configured(
        spark, strict_distribution_conf
    ):
        assert_matches_reference(spark, all_queries()[name], awkward)
