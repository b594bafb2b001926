import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from orthant.llm.queries import toxicity_scores
from orthant.llm.segments import maximal_segments
from orthant.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.support import random_text, table, with_conflicting_columns, words

LABEL_SCHEMA = "doc_id long, toxic int"
# Nonsense words used as placeholders for real insults.
INSULTS = ["grubbox", "grubbax", "snarfle", "blörtig"]


def brute_force_maximal_segments(scores: list[int], offset: int = 0) -> list[tuple]:
    """Find maximal segments by definition: pick the shortest max-sum segment, then recurse on both sides."""
    spans = [
        (a, b) for b in range(len(scores) + 1) for a in range(b) if sum(scores[a:b]) > 0
    ]
    if not spans:
        return []
    a, b = max(
        spans, key=lambda span: (sum(scores[span[0] : span[1]]), span[0] - span[1])
    )
    best = (offset + a, offset + b, sum(scores[a:b]))
    return [
        *brute_force_maximal_segments(scores[:a], offset),
        best,
        *brute_force_maximal_segments(scores[b:], offset + b),
    ]


@given(st.lists(st.integers(-5, 5), max_size=25))
def test_maximal_segments_matches_brute_force(scores):
    assert maximal_segments(np.array(scores, int)) == brute_force_maximal_segments(
        scores
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    docs = [(None, "grubbox"), (-1, None), (-2, ""), (-2, "")]
    for doc_id in range(400):
        tokens = words(rng, rng.randint(10, 120))
        for _ in range(3 * (doc_id % 10 == 0)):
            tokens.insert(rng.randrange(len(tokens)), rng.choice(INSULTS))
        docs.append((doc_id, " ".join(tokens)))
    labels = [(doc_id, int(doc_id % 10 == 0)) for doc_id in range(400)]
    labels += [(0, 0), (None, 1), (1, None), (2, 7), (-1, 0), (-2, 1), (999, 1)]
    docs = with_conflicting_columns(table(spark, docs), "id label sketch toxic scores")
    return fit_toxicity(
        docs, with_conflicting_columns(table(spark, labels, LABEL_SCHEMA), "text label")
    )


def test_max_features_keeps_most_frequent_words(spark):
    docs = table(spark, [(0, "aa bb cc"), (1, "aa bb cc dd"), (2, "aa bb"), (3, "aa")])
    labels = table(spark, [(0, 1), (1, 0), (2, 0), (3, 0)], LABEL_SCHEMA)
    lexicon = fit_toxicity(docs, labels, max_features=2).lexicon
    assert sorted(lexicon.counts.tolist()) == [[2, 1], [3, 1]]


def test_locates_toxic_passages_and_scores_benign_empty_and_null_texts_low(
    spark, model
):
    rng = random.Random(1)
    texts = [
        f"é {random_text(rng, 30)} Snarfle ka BLÖRTIG, {random_text(rng, 300)} grubbox!",
        f"{random_text(rng, 300_000)} grubbox snarfle grubbax blörtig",
        f"{random_text(rng, 20)} grubbux grubbix grubbex",
        random_text(rng, 100),
        "",
        None,
        None,
    ]
    docs = with_conflicting_columns(table(spark, enumerate(texts)), "score passages")
    rows = score_toxicity(docs, model).orderBy("doc_id").collect()
    assert [[row.text[p.start : p.end] for p in row.passages] for row in rows] == [
        ["Snarfle ka BLÖRTIG", "grubbox"],
        ["grubbox snarfle grubbax blörtig"],
        ["grubbux grubbix grubbex"],
        *[[]] * 4,
    ]
    assert all(0.5 < row.score <= 1 for row in rows[:3])
    assert all(0 <= row.score < 0.1 for row in rows[3:])


def test_empty_training_set_yields_low_scores(spark):
    empty_df = table(spark, [])
    model = fit_toxicity(empty_df, table(spark, [], LABEL_SCHEMA))
    assert score_toxicity(empty_df, model).collect() == []
    for text in ("grubbox", None):
        assert score_toxicity(table(spark, [(1, text)]), model).first().score < 0.1


def test_holdout_f1_score_exceeds_threshold(spark, data_dir):
    input_dir = data_dir / "sf0.1"
    labels = spark.read.parquet(str(input_dir / "labels.parquet"))
    holdout_df = (
        toxicity_scores(spark, str(input_dir)).filter("held_out").join(labels, "doc_id")
    )
    assert (
        holdout_df.selectExpr(
            "2 * sum(predicted * toxic) / sum(predicted + toxic)"
        ).first()[0]
        > 0.9
    )
