import random
from collections import Counter

import pytest

from orthant.llm.mixing import mix_sources, round_robin_weights
from tests.llm.support import uses_python_udf, table, with_conflicting_columns
from tests.support import to_multiset, configured

SOURCE_DOCS_SCHEMA = "doc_id long, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def expected_budget_allocation(sizes, weights, budget):
    """Allocate the budget by weight, capping sources at 3x their size and redistributing the excess."""
    targets = {
        name: budget * weights[name] / sum(map(weights.get, sizes)) for name in sizes
    }
    capped = {
        name: 3 * size for name, size in sizes.items() if targets[name] > 3 * size
    }
    if not capped:
        return targets
    uncapped_sizes = {name: size for name, size in sizes.items() if name not in capped}
    return capped | expected_budget_allocation(
        uncapped_sizes, weights, budget - sum(capped.values())
    )


def sum_by_source(rows, column):
    totals = Counter()
    for row in rows:
        totals[row.source] += row[column]
    return dict(totals)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    counts = {"Z": 4, "a": 300, "b": 60, "é": 100, "\uffff": 0, "😀": 80, None: 70}
    sources = [source for source, count in counts.items() for _ in range(count)]
    records = [
        (n, "w\xa0w\x0b" * rng.randint(1, 20), source)
        for n, source in enumerate(sources)
    ]
    records += [(-3, "a b", "b")] * 9
    return records + [(None, "no id", "a"), (-1, None, "a"), (-2, " ", "\uffff")]


def test_sources_meet_targets_in_every_prefix(spark, rows):
    docs = with_conflicting_columns(
        table(spark, rows, SOURCE_DOCS_SCHEMA),
        "size row content position document weight",
    )
    with configured(spark, NO_COALESCE_CONF):
        mix = mix_sources(docs, round_robin_weights(docs, (5, 2, 1)))
    assert not uses_python_udf(mix.shares())
    shares = mix.shares().collect()
    sizes = [(doc_id, len((text or "").encode().split())) for doc_id, text, _ in rows]
    assert to_multiset(row[:2] for row in shares) == to_multiset(sizes)

    sizes = sum_by_source(shares, "size")
    weights = dict(zip(["Z", "a", "b", "é", "\uffff", "😀", None], (5, 2, 1) * 3))
    targets = expected_budget_allocation(sizes, weights, sum(sizes.values()))
    assert {row.source: row.source_size for row in shares} == sizes
    assert {row.source: row.target for row in shares} == pytest.approx(targets)
    assert sum_by_source(shares, "taken") == pytest.approx(targets, abs=20)
    assert sum(row.taken for row in shares) == pytest.approx(
        sum(sizes.values()), abs=10
    )
    assert {row.copies for row in shares} == {0, 1, 2, 3}

    assert mix.documents().dtypes == docs.dtypes
    mixed_rows = mix.documents("position").collect()
    expected_ids = [row.doc_id for row in shares for _ in range(row.copies)]
    assert Counter(row.doc_id for row in mixed_rows) == Counter(expected_ids)
    first_half_sizes = dict.fromkeys(targets, 0)
    for row in mixed_rows:
        if row.position < sum(sizes.values()) / 2:
            first_half_sizes[row.source] += len(row.text.encode().split())
    assert first_half_sizes == pytest.approx(
        {name: n / 2 for name, n in targets.items()}, abs=30
    )


@pytest.mark.usefixtures("tight_limits")
def test_mix_with_explicit_weights_is_independent_of_partitioning(spark, rows):
    docs = table(
        spark, [*rows, (1000, "long " * 200_000, "unlisted")], SOURCE_DOCS_SCHEMA
    )
    weights = table(
        spark,
        [("a", 1.0), ("a", 2.0), (None, 1.0), ("b", None), ("é", -1.0)],
        WEIGHTS_SCHEMA,
    )
    shares, repartitioned_shares = (
        mix_sources(df, weights, budget_share=0.01).shares().collect()
        for df in (docs, docs.repartition(5))
    )
    assert to_multiset(shares) == to_multiset(repartitioned_shares)
    budget = 0.01 * sum(row.size for row in shares)
    sampled_sizes = {name: n for name, n in sum_by_source(shares, "taken").items() if n}
    assert sampled_sizes == pytest.approx(
        {"a": 0.75 * budget, None: 0.25 * budget}, abs=20
    )


def test_empty_input_returns_empty_mix(spark):
    mix = mix_sources(
        table(spark, [], SOURCE_DOCS_SCHEMA), table(spark, [], WEIGHTS_SCHEMA)
    )
    assert mix.shares().collect() == mix.documents().collect() == []
