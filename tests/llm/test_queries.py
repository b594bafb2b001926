import pytest

from orthant.llm import queries
from tests.query_checks import assert_matches_reference


@pytest.mark.parametrize(
    "query", [queries.url_verdicts, queries.nearest_embeddings, queries.near_duplicates]
)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_reference(spark, query, data_dir / "sf0.01")
