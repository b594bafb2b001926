import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest

from orthant.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    index_benchmark,
)
from orthant.llm.queries import benchmark_contamination
from tests.llm.support import (
    random_text,
    uses_python_udf,
    table,
    with_conflicting_columns,
)
from tests.support import to_multiset

ITEMS_SCHEMA = "item_id long, text string"


def tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force_matches(docs, items):
    """Yield each document's ID, word count, matched positions and matched item IDs."""
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index[tuple(words[start : start + 10])].add(item_id)
    for doc_id, text in docs:
        words = tokenize(text)
        positions = set()
        matched_ids = set()
        for length in set(map(len, ngram_index)):
            for start in range(len(words) - length + 1):
                if ids := ngram_index.get(tuple(words[start : start + length])):
                    positions.update(range(start, start + length))
                    matched_ids.update(map(str, ids - {None}))
        yield doc_id, len(words), tuple(sorted(positions)), tuple(sorted(matched_ids))


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(0)
    passage = random_text(rng, 25, "or").split()
    other_text = random_text(rng, 12, "sz")
    items = [
        (9, " ".join(passage)),
        (10, " ".join(passage[5:17])),
        (None, other_text),
        (2, "Solo"),
    ]
    items += [
        (3, "two Émus"),
        (3, "x " * 12),
        (3, "x " * 12),
        (4, ""),
        (5, None),
        (6, "?!"),
    ]
    items += [
        (20 + n, " ".join(rng.choices("pq", k=rng.randint(4, 12)))) for n in range(8)
    ]
    docs = [(n, " ".join(rng.choices("pq", k=rng.randint(1, 30)))) for n in range(40)]
    docs += [
        (50, ",\n".join(passage).upper()),
        (51, " ".join(passage[:9])),
        (52, other_text),
    ]
    docs += [
        (53, "TWO émus"),
        (53, "TWO_Émus"),
        (None, "solo"),
        (None, "solos"),
        (54, "x " * 9),
    ]
    docs += [(55, "x " * 30), (55, "x " * 30), (56, None), (57, "")]
    docs += [(58, random_text(rng, 100_000) + " " + " ".join(passage[-10:]))]
    return docs, items


@pytest.mark.usefixtures("any_limits")
def test_contamination_matches_brute_force(spark, corpus):
    conflicting_cols = (
        "words token start length content phrase item_ids size place document"
    )
    docs = with_conflicting_columns(table(spark, corpus[0]), conflicting_cols)
    benchmark = index_benchmark(
        with_conflicting_columns(
            table(spark, corpus[1], ITEMS_SCHEMA), conflicting_cols
        )
    )
    expected = list(brute_force_matches(*corpus))
    actual = find_contamination(docs, benchmark)
    assert not uses_python_udf(actual)
    rows = [
        (r.doc_id, r.n_words, tuple(r.hit), tuple(r.item_ids)) for r in actual.collect()
    ]
    assert to_multiset(rows) == to_multiset(expected)

    decontaminated = drop_contaminated(docs, benchmark)
    assert decontaminated.dtypes == docs.dtypes
    clean_docs = [
        doc for doc, (_, _, positions, _) in zip(corpus[0], expected) if not positions
    ]
    assert to_multiset(decontaminated.select("doc_id", "text")) == to_multiset(
        clean_docs
    )


def test_empty_tables(spark):
    empty_index = index_benchmark(table(spark, [], ITEMS_SCHEMA))
    assert find_contamination(table(spark, [(1, "a b")]), empty_index).collect() == [
        (1, 2, 0, [], [])
    ]
    nonempty_index = index_benchmark(table(spark, [(1, "a")], ITEMS_SCHEMA))
    assert find_contamination(table(spark, []), nonempty_index).collect() == []


def test_query_matches_brute_force(spark, data_dir):
    sf_dir = data_dir / "sf0.01"
    docs = (
        spark.read.parquet(str(sf_dir / "documents.parquet"))
        .select("doc_id", "text")
        .collect()
    )
    items = spark.read.parquet(str(sf_dir / "benchmark.parquet")).collect()
    assert to_multiset(benchmark_contamination(spark, str(sf_dir))) == to_multiset(
        (
            doc_id,
            n_words,
            len(positions),
            len(ids),
            sha256(",".join(ids).encode()).hexdigest(),
            bool(positions),
        )
        for doc_id, n_words, positions, ids in brute_force_matches(docs, items)
    )
