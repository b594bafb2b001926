import itertools
import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orthant.llm import signature_buckets
from orthant.llm.arrays import lengths_to_bounds
from orthant.llm.components import connected_components
from orthant.llm.jaccard_join import drop_near_duplicates, near_duplicate_groups
from orthant.llm.partenum import JaccardSimilarity
from orthant.llm.shingles import ShingleSets
from orthant.llm.signature_buckets import find_candidate_buckets
from orthant.llm.tiles import Neighbourhoods
from tests.llm.support import random_text, table, with_conflicting_columns, words
from tests.support import (
    to_multiset,
    configured,
    get_physical_plan,
    override_size_limits,
)


def make_shingles(text, n=5):
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[i : i + n]) for i in range(max(len(tokens) - n + 1, bool(tokens)))
    }


def smallest_reachable(nodes, edges):
    labels = {node: node for node in nodes}
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        if low != high:
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels


def brute_force_clusters(rows, percent=80, n=5):
    shingle_sets = [(doc_id, make_shingles(text, n)) for doc_id, text in rows]
    valid_sets = [(doc_id, s) for doc_id, s in shingle_sets if s and doc_id is not None]
    edges = [
        (i, j)
        for (i, a), (j, b) in itertools.combinations(valid_sets, 2)
        if (100 + percent) * len(a & b) >= percent * (len(a) + len(b))
    ]
    labels = smallest_reachable([doc_id for doc_id, _ in rows], edges)
    return [(doc_id, len(s), labels[doc_id]) for doc_id, s in shingle_sets]


def apply_random_edits(rng, tokens, n_edits):
    tokens = list(tokens)
    for _ in range(n_edits):
        pos = rng.randrange(len(tokens))
        tokens[pos : pos + rng.randint(0, 1)] = words(rng, rng.randint(0, 1), "sz")
    return tokens


def corpus():
    rng = random.Random(0)
    base = words(rng, 150)
    passage = words(rng, 60, "or")
    long_text = words(rng, 1000)
    texts = [apply_random_edits(rng, base, rng.randint(0, 5)) for _ in range(150)]
    texts += [passage + words(rng, rng.randint(1, 25)) for _ in range(80)]
    texts += [long_text[start : start + 100] for start in range(0, 400, 10)]
    for size in range(6, 200, 7):
        text = words(rng, size)
        texts += [text, text + words(rng, (size - 4) // 4 + size % 2)]
    rng.shuffle(texts)
    return list(enumerate(map(" ".join, texts)))


@given(
    st.lists(st.none() | st.text("aAbé\xa0 \n\x0b\x1c"), min_size=1), st.integers(1, 5)
)
def test_hashed_shingles_preserve_intersection_size(texts, n):
    shingle_sets = ShingleSets.of(pa.array(texts, pa.string()), n)
    for i, j in itertools.combinations_with_replacement(range(len(texts)), 2):
        common = make_shingles(texts[i], n) & make_shingles(texts[j], n)
        assert np.isin(shingle_sets[i], shingle_sets[j]).sum() == len(common)


@settings(max_examples=400)
@given(
    st.integers(1, 600),
    st.sampled_from([30, 50, 80, 95, 100]),
    st.floats(0, 1),
    st.integers(0),
)
def test_sets_at_similarity_threshold_share_enough_signatures(
    n_common, percent, split_ratio, seed
):
    n_different = n_common * (100 - percent) // percent
    elements = np.random.PCG64(seed).random_raw(n_common + n_different)
    n_first_only = round(split_ratio * n_different)
    pair = [elements[: n_first_only + n_common], elements[n_first_only:]]
    shingle_sets = ShingleSets(
        np.concatenate(pair), lengths_to_bounds(list(map(len, pair)))
    )
    signatures, set_ids, plan = JaccardSimilarity(Fraction(percent, 100), 5).signatures(
        shingle_sets
    )
    first, second = (
        dict(zip(signatures[set_ids == i], plan[set_ids == i])) for i in (0, 1)
    )
    shared_counts = Counter(
        (first[sig], second[sig]) for sig in first.keys() & second.keys()
    )
    assert any(count > max(plans) // 2 for plans, count in shared_counts.items())


def test_shared_boilerplate_produces_few_candidates(spark):
    rng = random.Random(0)
    boilerplate = random_text(rng, 60, "or")
    rows = [(n, f"{random_text(rng, 140)} {boilerplate}") for n in range(1000)]
    texts = table(spark, rows, "doc long, text string")
    buckets = find_candidate_buckets(
        texts, 200_000, JaccardSimilarity(Fraction(4, 5), 5)
    )
    assert buckets.count() < 20


def test_two_stage_shuffle_produces_same_buckets(spark, monkeypatch, capsys):
    texts = table(spark, corpus(), "doc long, text string").repartition(7, "doc")

    def get_buckets_and_stage_count():
        buckets = find_candidate_buckets(
            texts, 50_000, JaccardSimilarity(Fraction(4, 5), 5)
        )
        n_stages = get_physical_plan(buckets, capsys).count(") FlatMapGroupsInArrow")
        return {row.doc: set(row.buckets) for row in buckets.collect()}, n_stages

    direct_buckets, n_stages = get_buckets_and_stage_count()
    assert len(direct_buckets) > 200 and n_stages == 1
    monkeypatch.setattr(signature_buckets, "_MAX_DIRECT_SHARDS", 4)
    assert get_buckets_and_stage_count() == (direct_buckets, 2)


def test_tiling_splits_single_neighbourhood_and_covers_all_pairs(spark):
    members = spark.range(400).selectExpr(
        "0L pivot", "id doc", "id component", "10L weight"
    )
    with configured(spark, {"spark.sql.shuffle.partitions": 10}):
        assignments = (
            Neighbourhoods(members, block_weight=4000).complete_tiles().collect()
        )
    tiles = defaultdict(list)
    for row in assignments:
        tiles[row.tile].append(row.doc)
    assert max(map(len, tiles.values())) < 120
    covered_pairs = {
        pair
        for docs in tiles.values()
        for pair in itertools.combinations(sorted(docs), 2)
    }
    assert covered_pairs == set(itertools.combinations(range(400), 2))


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    edges = list(itertools.pairwise(rng.sample(range(100), 100)))
    edges += [(299, leaf) for leaf in range(200, 299)]
    edges += [rng.sample(range(300, 500), 2) for _ in range(120)]
    edges_df = table(
        spark, [sorted(edge, reverse=True) for edge in edges], "node long, parent long"
    )
    expected = smallest_reachable(range(500), edges)
    assert to_multiset(connected_components(edges_df)) == to_multiset(
        (a, b) for a, b in expected.items() if a != b
    )


@pytest.mark.parametrize(
    ("percent", "n", "task_rows"), [(80, 5, 1_000_000), (80, 5, 400), (90, 2, 6000)]
)
def test_groups_match_brute_force(spark, percent, n, task_rows):
    rows = corpus()
    with override_size_limits(spark, task_rows, broadcast_rows=task_rows // 400):
        actual = near_duplicate_groups(
            table(spark, rows), threshold=percent / 100, shingle_words=n
        )
        assert to_multiset(actual) == to_multiset(
            brute_force_clusters(rows, percent, n)
        )


def test_edge_case_rows(spark):
    long_text = random_text(random.Random(0), 250_000)
    rows = [
        (None, "a b"),
        (None, "a b"),
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "A\tb"),
        (5, "a b"),
    ]
    rows += [
        (5, "c"),
        (6, "C"),
        (7, "É"),
        (8, "é"),
        (8, "é"),
        (-9, long_text),
        (2**62, long_text + " end"),
    ]
    docs = with_conflicting_columns(
        table(spark, rows), "doc node parent n_shingles low component_id document"
    )
    assert to_multiset(near_duplicate_groups(docs)) == to_multiset(
        brute_force_clusters(rows)
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert to_multiset(deduplicated.select("doc_id")) == to_multiset(
        zip([None, None, 1, 2, 3, 4, 7, 8, -9])
    )


def test_empty_table_has_no_groups(spark):
    assert near_duplicate_groups(table(spark, [])).collect() == []
