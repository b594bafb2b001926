"""A linear-chain conditional random field for BIO (begin, inside, outside) span tagging.

Every sequence is implicitly padded with an outside tag at both ends.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from orthant.llm.arrays import find_run_bounds, bounds_to_run_ids, concat_ranges

OUTSIDE, BEGIN, INSIDE = range(3)
_N_TAGS = 3


class Feature(NamedTuple):
    """A dictionary-encoded feature: token ``i`` uses row ``rows[codes[i]]`` of the weights."""

    rows: np.ndarray
    codes: np.ndarray


@dataclass(frozen=True)
class LinearChainCRF:
    """A CRF with emission weights per feature and tag, and transition scores per pair of tags."""

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: list[Feature]) -> np.ndarray:
        """Return the emission score for each token and tag."""
        return sum(self.weights[rows].take(codes, axis=0) for rows, codes in features)

    def decode(self, emissions: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the most likely tags for the sequences delimited by ``bounds``, using Viterbi.

        Tokens that are provably outside split a sequence into segments that are decoded separately.
        """
        tags = np.full(len(emissions), OUTSIDE, np.int8)
        seq_ids = np.where(
            self._may_be_in_span(emissions), bounds_to_run_ids(bounds), -1
        )
        offsets = find_run_bounds(seq_ids)
        for start, stop in np.column_stack([offsets[:-1], offsets[1:]])[
            seq_ids[offsets[:-1]] >= 0
        ]:
            tags[start:stop] = self._viterbi(emissions[start:stop])
        return tags

    def _may_be_in_span(self, emissions: np.ndarray) -> np.ndarray:
        """Return a mask of tokens in any run that could score higher as spans than as outside."""
        relative = self.transitions.astype(float) - self.transitions[OUTSIDE, OUTSIDE]
        max_inner = relative[BEGIN:, BEGIN:].max()
        max_boundary = (
            relative[OUTSIDE, BEGIN:].max()
            + relative[BEGIN:, OUTSIDE].max()
            - max_inner
        )
        gain = (
            np.maximum(emissions[:, BEGIN], emissions[:, INSIDE])
            - emissions[:, OUTSIDE]
        )
        prefix_sums = np.concatenate([[0], np.cumsum(gain + max_inner, dtype=float)])
        prefix_min = np.minimum.accumulate(prefix_sums[:-1])
        suffix_max = np.maximum.accumulate(prefix_sums[:0:-1])[::-1]
        return suffix_max - prefix_min + max_boundary > -1e-3

    def _viterbi(self, emissions: np.ndarray) -> list[int]:
        best_scores = self.transitions[OUTSIDE] + emissions[0]
        backpointers = []
        for scores in emissions[1:]:
            path_scores = best_scores[:, None] + self.transitions
            backpointers.append(path_scores.argmax(axis=0))
            best_scores = path_scores.max(axis=0) + scores
        tags = [(best_scores + self.transitions[:, OUTSIDE]).argmax()]
        for previous in reversed(backpointers):
            tags.append(previous[tags[-1]])
        return tags[::-1]


def fit_crf(
    features: list[Feature],
    tags: np.ndarray,
    bounds: np.ndarray,
    n_rows: int,
    *,
    iterations: int = 40,
    penalty: float = 0.1,
) -> LinearChainCRF:
    """Maximise the L2-penalised conditional likelihood of ``tags`` with AdaGrad."""
    active_rows, rows = np.unique(
        [rows[codes] for rows, codes in features], return_inverse=True
    )
    rows = rows.reshape(len(features), -1)
    lengths = np.diff(bounds)
    # Batch the sequences time-major, padded at both ends with tokens constrained to be outside.
    token_index = concat_ranges(np.ones_like(lengths), lengths), bounds_to_run_ids(
        bounds
    )
    padded = np.zeros((lengths.max() + 2, len(lengths), _N_TAGS))
    padded[:, :, OUTSIDE] = 1
    padded[token_index] = one_hot = np.eye(_N_TAGS)[tags]
    observed_pairs = np.einsum("tsa,tsb->ab", padded[:-1], padded[1:])

    parameters = np.zeros((_N_TAGS + len(active_rows), _N_TAGS))
    transitions = parameters[:_N_TAGS]
    weights = parameters[_N_TAGS:]
    sum_squared_grads = np.ones_like(parameters)
    for _ in range(iterations):
        emissions = sum(weights.take(feature_rows, axis=0) for feature_rows in rows)
        padded[token_index] = np.exp(emissions - emissions[:, [OUTSIDE]])
        marginals, expected_pairs = _forward_backward(padded, np.exp(transitions))
        errors = np.tile((one_hot - marginals[token_index]).T, len(features))
        weight_grad = np.column_stack(
            [np.bincount(rows.ravel(), error) for error in errors]
        )
        gradient = (
            np.vstack([observed_pairs - expected_pairs, weight_grad])
            - penalty * parameters
        )
        sum_squared_grads += gradient**2
        parameters += gradient / np.sqrt(sum_squared_grads)

    full_weights = np.zeros((n_rows, _N_TAGS), np.float32)
    full_weights[active_rows] = weights
    return LinearChainCRF(full_weights, transitions.copy())


def tags_to_spans(
    tags: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the first and last token of each span."""
    in_span = tags != OUTSIDE
    continues = np.append((tags == INSIDE) & np.roll(in_span, 1), False)
    continues[bounds] = False
    return np.flatnonzero(in_span & ~continues[:-1]), np.flatnonzero(
        in_span & ~continues[1:]
    )


def _forward_backward(
    potentials: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the tag marginals at each position and the expected count of each transition."""
    ones = np.ones((_N_TAGS, 1))
    forward = potentials.copy()
    scaled = potentials.copy()
    for t in range(1, len(potentials)):
        predicted = forward[t - 1] @ transitions
        scaled[t] /= (predicted * potentials[t]) @ ones
        forward[t] = predicted * scaled[t]
    backward = np.ones_like(forward)
    pairs = np.zeros_like(transitions)
    for t in range(len(potentials) - 1, 0, -1):
        message = scaled[t] * backward[t]
        backward[t - 1] = message @ transitions.T
        pairs += forward[t - 1].T @ message
    return forward * backward, pairs * transitions
