"""Credential detection using regex patterns and a conditional random field (CRF).

The patterns cover well-known formats. The CRF assigns each token a BIO (begin, inside, outside)
tag, so it also detects keys in formats and contexts that no pattern covers.
"""

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orthant.llm import crf
from orthant.llm.batches import add_kernel_columns, broadcast_model
from orthant.llm.columns import in_hash_sample, text_or_empty
from orthant.llm.secret_examples import generate_examples
from orthant.llm.secret_features import N_WEIGHT_ROWS, token_features
from orthant.llm.words import ALPHANUMERIC, Words

CRF_KIND = "crf"


class Pattern(NamedTuple):
    """A detection rule: the last group of ``regex`` is a secret if it meets ``min_length``."""

    kind: str
    regex: str
    min_length: int
    # Linear-time prefilter. Matches every text in which ``regex`` finds a secret, and few others.
    screen: str


PATTERNS = (
    Pattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
        r"""(?i)(password|passwd|secret|token|key)["']? *[:=]""",
    ),
    Pattern("access", r"(AKIA[A-Z0-9]+)", 20, r"AKIA"),
    Pattern("hex", r"([0-9a-f]{24,})", 24, r"[0-9a-f]{24}"),
)
KINDS = (*(pattern.kind for pattern in PATTERNS), CRF_KIND)

_BACKGROUND_CHARACTERS = 160


class Span(NamedTuple):
    """The location of a secret, as the code point range ``[start, end)``."""

    kind: str
    start: int
    end: int


def fit_secret_tagger(
    docs: DataFrame, *, max_examples: int = 2000, seed: int = 0, text_col: str = "text"
) -> crf.LinearChainCRF:
    """Train the tagger on passages sampled from ``docs`` with random credentials injected.

    Pattern matches in these passages are also labelled as secrets. Null and empty texts are
    ignored. If no text remains, the tagger is trained on synthetic values only.

    :param max_examples: the number of short training passages, sampled by a hash of their text.
    """
    text_hash = F.xxhash64(F.lit(seed), "text")
    texts = docs.select(text_or_empty(text_col).alias("text")).filter("text != ''")
    texts = texts.filter(
        in_hash_sample(text_hash, 2 * max_examples / max(docs.count(), 1))
    )
    n_offsets = F.greatest(F.length("text") - _BACKGROUND_CHARACTERS, F.lit(0)) + 1
    passage = F.substring(
        "text", (F.pmod(text_hash, n_offsets) + 1).cast("int"), _BACKGROUND_CHARACTERS
    )
    passages = texts.select(
        text_hash.alias("key"), F.make_valid_utf8(passage).alias("passage")
    )
    sampled_rows = passages.distinct().orderBy("key", "passage").take(max_examples)

    examples, injected_spans = zip(
        *generate_examples([row.passage for row in sampled_rows], max_examples, seed)
    )
    words = Words.split(pa.array(examples), ALPHANUMERIC)
    tags = np.full(len(words.starts), crf.OUTSIDE)
    pattern_spans = _find_pattern_spans(pa.array(examples))
    for text, text_start, spans, matches in zip(
        examples, words.text_starts, injected_spans, pattern_spans
    ):
        for span in [*(match[1:] for match in matches), *spans]:
            start, end = (
                text_start + len(text[:char_offset].encode()) for char_offset in span
            )
            first_token = np.searchsorted(words.ends, start, "right")
            span_tags = tags[first_token : np.searchsorted(words.starts, end)]
            span_tags[:], span_tags[:1] = crf.INSIDE, crf.BEGIN
    return crf.fit_crf(token_features(words), tags, words.bounds, N_WEIGHT_ROWS)


def scan_secrets(
    docs: DataFrame,
    tagger: crf.LinearChainCRF,
    *,
    whole_matches: bool = False,
    text_col: str = "text"
) -> DataFrame:
    """Add a ``secrets`` column of spans, each with a ``kind``, ``start`` and exclusive ``end``.

    Each of ``PATTERNS`` contributes its leftmost non-overlapping matches. The tagger adds spans of
    kind ``crf`` unless a pattern match already covers them. Offsets are in code points, and spans
    are sorted by start, then by ``KINDS`` order.

    Null and empty texts have no spans, and long texts are not truncated. All rows and other columns
    are preserved; an existing ``secrets`` column is replaced. No shuffle is required.

    :param whole_matches: if true, a span covers the full pattern match, so an assignment includes
        its key name. Otherwise it covers only the value, which is the part to redact.
    """
    broadcast_tagger = broadcast_model(docs.sparkSession, tagger)
    return add_kernel_columns(
        docs,
        [F.make_valid_utf8(text_or_empty(text_col))],
        lambda texts: [
            find_secrets(texts, broadcast_tagger.value, whole_matches=whole_matches)
        ],
        "secrets array<struct<kind: string, start: long, end: long>>",
    )


def find_secrets(
    texts: pa.Array, tagger: crf.LinearChainCRF, *, whole_matches: bool = False
) -> list[list[Span]]:
    """Return the sorted secret spans for each text."""
    spans_by_text = _find_pattern_spans(texts, whole_matches=whole_matches)
    words = Words.split(texts, ALPHANUMERIC)
    tags = tagger.decode(tagger.emissions(token_features(words)), words.bounds)
    for text_idx, start, end in words.character_spans(
        *crf.tags_to_spans(tags, words.bounds)
    ):
        spans_by_text[text_idx].append(Span(CRF_KIND, start, end))
    return [_resolve_overlapping_spans(spans) for spans in spans_by_text]


def _find_pattern_spans(
    texts: pa.Array, *, whole_matches: bool = False
) -> list[list[Span]]:
    spans_by_text = [[] for _ in range(len(texts))]
    for kind, regex, min_length, prefilter in PATTERNS:
        for text_idx in pc.indices_nonzero(
            pc.match_substring_regex(texts, prefilter)
        ).to_pylist():
            for match in re.finditer(regex, texts[text_idx].as_py(), re.ASCII):
                if len(match[match.lastindex]) >= min_length:
                    group = 0 if whole_matches else match.lastindex
                    spans_by_text[text_idx].append(Span(kind, *match.span(group)))
    return spans_by_text


def _resolve_overlapping_spans(spans: list[Span]) -> list[Span]:
    resolved, max_end = [], 0
    for span in sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind))):
        if span.kind != CRF_KIND or span.end > max_end:
            resolved.append(span)
            max_end = max(max_end, span.end)
    return resolved
