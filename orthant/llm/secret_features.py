"""Token features for the secret tagger: word shape, neighbouring tokens and text layout.

Tokens are runs of letters and digits. A *gap* is the text between two consecutive tokens.
"""

import re

import numpy as np

from orthant.llm.arrays import (
    lengths_to_bounds,
    bounds_to_run_ids,
    run_sums,
    splitmix64,
)
from orthant.llm.crf import Feature
from orthant.llm.words import Words, hash_words, lowercase_words

N_WEIGHT_ROWS = 1 << 20

_LOWER = 1
_UPPER = 2
_DIGIT = 4
_BEYOND_ASCII = 8
_NOT_HEX = 16
_BYTE_CLASSES = {
    rb"[a-z]": _LOWER,
    rb"[A-Z]": _UPPER,
    rb"[0-9]": _DIGIT,
    rb"[\x80-\xff]": _BEYOND_ASCII,
    rb"[^0-9a-fA-F]": _NOT_HEX,
}
_CLASS_OF_BYTE = bytes(
    sum(
        flag
        for pattern, flag in _BYTE_CLASSES.items()
        if re.match(pattern, bytes([byte]))
    )
    for byte in range(256)
)
_LENGTH_BIN_EDGES = (3, 5, 8, 13, 20, 32)
_TRANSITION_BIN_EDGES = (0.15, 0.35)

# A gap is classified by the first group that fully matches it.
_GAP_KINDS = re.compile(
    rb"""(.*\n.*) | (\ +) | (["']?\ *=>?\ *["']?) | (["']?\ *:\ *["']?) | ([_-]{1,2}) | ([+/]{1,2})
    | (\.) | (@) | (://) | (\S+) | (.*["']) | (["'=].*) | (.*\|.*) | (.*)""",
    re.DOTALL | re.VERBOSE,
)
_LINE_BREAK, _SPACE, _EQUALS, _COLON = range(4)
_N_GAP_KINDS = _GAP_KINDS.groups


def token_features(words: Words) -> list[Feature]:
    """Extract hashed features for every token. Context never crosses a text boundary."""
    vocabulary, word_codes = words.vocabulary()
    shapes, shape_codes = np.unique(_word_shapes(vocabulary), return_inverse=True)
    shape_codes = shape_codes.astype(np.int32)[word_codes]
    # Append a padding entry to represent a missing neighbour.
    shapes, hashes = np.append(shapes, 0), hash_words(
        [*lowercase_words(vocabulary), b""]
    )
    gap_before = _classify_preceding_gaps(words)
    gap_after = _shift_within_texts(gap_before, words.bounds, 1, _LINE_BREAK)
    shape_gap_pairs = (shapes[:, None] * _N_GAP_KINDS + np.arange(_N_GAP_KINDS)).ravel()

    def shape_at(offset: int) -> np.ndarray:
        return (
            _shift_within_texts(shape_codes, words.bounds, offset, len(shapes) - 1)
            * _N_GAP_KINDS
        )

    def word_at(offset: int) -> np.ndarray:
        return _shift_within_texts(word_codes, words.bounds, offset, len(vocabulary))

    templates = [
        (shapes, shape_codes),
        (shape_gap_pairs, shape_codes * _N_GAP_KINDS + gap_before),
        (shape_gap_pairs, shape_at(-1) + gap_before),
        (shape_gap_pairs, shape_at(1) + gap_after),
        (np.arange(_N_GAP_KINDS**2), gap_before * _N_GAP_KINDS + gap_after),
        *((hashes, word_at(offset)) for offset in (-2, -1, 0, 1)),
        (
            _classify_text_layouts(gap_before, words.bounds),
            bounds_to_run_ids(words.bounds),
        ),
    ]
    return [
        Feature(
            splitmix64(values.astype(np.uint64) + np.uint64(template_idx << 32))
            % N_WEIGHT_ROWS,
            codes,
        )
        for template_idx, (values, codes) in enumerate(templates)
    ]


def _word_shapes(vocabulary: list[bytes]) -> np.ndarray:
    """Bit-pack each word's character classes, binned length and binned class transition rate."""
    lengths = np.fromiter(map(len, vocabulary), np.int64, len(vocabulary))
    bounds = lengths_to_bounds(lengths)
    classes = np.frombuffer(b"".join(vocabulary).translate(_CLASS_OF_BYTE), np.uint8)
    is_transition = (classes ^ np.roll(classes, 1)) % _NOT_HEX != 0
    is_transition[bounds[:-1]] = False
    transition_bins = np.digitize(
        run_sums(is_transition, bounds) / lengths, _TRANSITION_BIN_EDGES
    )
    class_flags = np.bitwise_or.reduceat(classes, bounds[:-1])
    return (
        class_flags
        | np.digitize(lengths, _LENGTH_BIN_EDGES) << 8
        | transition_bins << 12
    )


def _classify_preceding_gaps(words: Words) -> np.ndarray:
    gaps, codes = words.distinct(words.ends[:-1], words.starts[1:])
    kinds = np.array(
        [_GAP_KINDS.fullmatch(gap).lastindex - 1 for gap in gaps], np.int32
    )
    # Texts are joined by line feeds, so every text starts after a line break.
    return np.append(np.int32(_LINE_BREAK), kinds[codes])[: len(words.starts)]


def _shift_within_texts(
    values: np.ndarray, bounds: np.ndarray, offset: int, fill_value: int
) -> np.ndarray:
    shifted = np.roll(values, -offset)
    fill_indices = (
        bounds[:, None] + np.arange(min(0, -offset), max(0, -offset))
    ).ravel()
    shifted[fill_indices[(fill_indices >= 0) & (fill_indices < len(values))]] = (
        fill_value
    )
    return shifted


def _classify_text_layouts(gaps: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return three bit flags per text: assignment-heavy, short lines and prose."""
    n_tokens = np.diff(bounds)
    is_assignment_heavy = (
        run_sums((gaps == _EQUALS) | (gaps == _COLON), bounds) > 0.15 * n_tokens
    )
    has_short_lines = run_sums(gaps == _LINE_BREAK, bounds) > 0.15 * n_tokens
    is_prose = run_sums(gaps == _SPACE, bounds) > 0.4 * n_tokens
    return is_assignment_heavy + 2 * has_short_lines + 4 * is_prose
