import hashlib
import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from orthant.llm import crf
from orthant.llm.queries import document_secrets
from orthant.llm.secret_examples import generate_examples
from orthant.llm.secret_scan import find_secrets, fit_secret_tagger, scan_secrets
from tests.llm.support import random_text, table, with_conflicting_columns

# All credentials in this file are fake test values.
FAKE_HEX_TOKEN = "0123456789abcdef0a1b2c3d"
FAKE_AWS_ACCESS_KEY = "AKIA" + "MADEUP0TEST0ONLY"
FAKE_API_KEY = "q7Rk2ZpX9mVt4LwB8nHc3JdF6s"


@pytest.fixture(scope="module")
def tagger(spark):
    rng = random.Random(0)
    texts = [None, "", *(random_text(rng, 60) for _ in range(200))]
    return fit_secret_tagger(
        with_conflicting_columns(table(spark, enumerate(texts)), "key passage")
    )


def found_in(text, tagger):
    (spans,) = find_secrets(pa.array([text]), tagger)
    return [(kind, text[start:end]) for kind, start, end in spans]


@pytest.mark.parametrize("seed", range(40))
def test_decode_finds_highest_scoring_tag_sequence(seed):
    rng = np.random.default_rng(seed)
    model = crf.LinearChainCRF(np.zeros((1, 3)), rng.normal(0, 1.5, (3, 3)))
    emissions = rng.normal([seed % 8, 0, 0], 3, (10, 3))
    offsets = np.array([0, 0, 4, 10])

    def brute_force_decode(scores):
        def score_sequence(tags):
            tag_pairs = itertools.pairwise((crf.OUTSIDE, *tags, crf.OUTSIDE))
            emission_score = scores[range(len(tags)), tags].sum()
            return emission_score + sum(model.transitions[pair] for pair in tag_pairs)

        return max(itertools.product(range(3), repeat=len(scores)), key=score_sequence)

    assert tuple(model.decode(emissions, offsets)) == brute_force_decode(
        emissions[:4]
    ) + brute_force_decode(emissions[4:])


def test_spans_split_at_begin_tags_and_text_boundaries():
    starts, ends = crf.tags_to_spans(
        np.array([1, 2, 1, 0, 2, 2, 2]), np.array([0, 6, 7])
    )
    assert list(zip(starts, ends)) == [(0, 1), (2, 2), (4, 5), (6, 6)]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            f'😀 é "API_Key" : "{FAKE_HEX_TOKEN}"',
            [("assign", FAKE_HEX_TOKEN), ("hex", FAKE_HEX_TOKEN)],
        ),
        (
            f"x{FAKE_AWS_ACCESS_KEY}z {FAKE_AWS_ACCESS_KEY[:-1]}",
            [("access", FAKE_AWS_ACCESS_KEY)],
        ),
        (f"{FAKE_HEX_TOKEN[1:]} {FAKE_HEX_TOKEN.upper()} passwd=short", []),
        ("token=token =abcdefg", []),
        ("ſecret=abcdefg to\N{KELVIN SIGN}en=abcdefg", []),
    ],
)
def test_patterns_match_expected_secrets(tagger, text, expected):
    assert [span for span in found_in(text, tagger) if span[0] != "crf"] == expected


def test_tagger_detects_secrets_missed_by_patterns_without_false_positives(tagger):
    assert found_in(f"kaé ti Authorization: Bearer {FAKE_API_KEY} mu na", tagger) == [
        ("crf", FAKE_API_KEY)
    ]
    assert found_in(f"mode = fast\nkey = ghp_{FAKE_API_KEY}\nport = 80", tagger) == [
        ("crf", f"ghp_{FAKE_API_KEY}")
    ]
    benign_text = "ka password reset ti mina7@example.org 4000123412341234 getUserName 10.0.0.1 mu"
    assert found_in(benign_text, tagger) == []


def test_detects_secrets_unseen_in_training(tagger):
    rng = random.Random(1)
    texts, labeled_spans = zip(
        *generate_examples(
            [random_text(rng, 200, "or") for _ in range(300)], 300, seed=1
        )
    )

    def get_covered_positions(spans_by_text):
        spans = (
            (n, span)
            for n, text_spans in enumerate(spans_by_text)
            for span in text_spans
        )
        return {(n, position) for n, span in spans for position in range(*span[-2:])}

    predicted = get_covered_positions(find_secrets(pa.array(texts), tagger))
    expected = get_covered_positions(labeled_spans)
    assert len(predicted & expected) > 0.93 * max(len(predicted), len(expected))


def test_scan_handles_null_empty_long_and_duplicate_rows(spark, tagger):
    long_text = f"{random_text(random.Random(2), 300_000)} {FAKE_HEX_TOKEN}"
    docs = with_conflicting_columns(
        table(spark, [(None, None), (1, ""), (2, long_text), (2, long_text)]), "secrets"
    )
    actual = [
        row.secrets for row in scan_secrets(docs, tagger).orderBy("doc_id").collect()
    ]
    assert actual == [[], [], *[[("hex", len(long_text) - 24, len(long_text))]] * 2]
    empty_df = table(spark, [])
    assert (
        scan_secrets(empty_df, fit_secret_tagger(empty_df, max_examples=50)).collect()
        == []
    )


def test_query_counts_and_hashes_matches(spark, tmp_path):
    docs = table(
        spark, [(1, f"{FAKE_AWS_ACCESS_KEY} token={FAKE_HEX_TOKEN}"), (2, None)]
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spans = "access:0:20,assign:21:51,hex:27:51"
    assert sorted(document_secrets(spark, str(tmp_path)).collect()) == [
        (1, 1, 1, 1, hashlib.sha256(spans.encode()).hexdigest(), spans),
        (2, 0, 0, 0, hashlib.sha256().hexdigest(), ""),
    ]


def test_query_assignment_spans_cover_name_and_value(spark, tmp_path):
    expected = {
        f'😀 é "API_Key" : "{FAKE_HEX_TOKEN}"': "assign:5:41,hex:17:41",
        f"my_secret='{FAKE_AWS_ACCESS_KEY}'": "assign:3:31,access:11:31",
        f"{FAKE_HEX_TOKEN}apikey=abcdef": "hex:0:25,assign:24:37",
        "password = abcde passwd=abcdef": "assign:17:30",
        "token=token =abcdefg": "",
    }
    table(spark, enumerate(expected)).write.parquet(str(tmp_path / "documents.parquet"))
    rows = sorted(document_secrets(spark, str(tmp_path)).collect())
    for row, spans in zip(rows, expected.values(), strict=True):
        assert (
            ",".join(s for s in row.spans.split(",") if not s.startswith("crf"))
            == spans
        )
        assert row.base_sha256 == hashlib.sha256(spans.encode()).hexdigest()
        assert row[1:4] == tuple(map(spans.count, ("assign", "access", "hex")))


def test_whole_matches_expands_assignments_and_preserves_crf_spans(spark, tagger):
    text = f"token={FAKE_HEX_TOKEN} kaé ti Authorization: Bearer {FAKE_API_KEY} mu na"
    (row,) = scan_secrets(
        table(spark, [(1, text)]), tagger, whole_matches=True
    ).collect()
    actual = [(kind, text[start:end]) for kind, start, end in row.secrets]
    assert actual == [
        ("assign", f"token={FAKE_HEX_TOKEN}"),
        ("hex", FAKE_HEX_TOKEN),
        ("crf", FAKE_API_KEY),
    ]
