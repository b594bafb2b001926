"""Score the toxicity of a text from its maximal-scoring segments.

Each word is scored by its log-odds of occurring in toxic rather than clean documents. Its counts
are smoothed with a Dirichlet prior centred on the estimate for its stem, so rare inflections back
off to their stem. Neutral words score slightly below zero, so the maximal segments are the toxic
passages. In clean text, segment scores follow an extreme-value distribution (Karlin and Altschul,
1990): ``n`` words contain about ``rate * n * exp(-decay * s)`` segments above ``s``. Surprisal is
summed over segments with an E-value below 1, and logistic regression maps the sum to a probability.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orthant.llm.arrays import (
    lengths_to_bounds,
    find_run_bounds,
    look_up,
    bounds_to_run_ids,
    run_sums,
    splitmix64,
)
from orthant.llm.batches import add_kernel_columns, broadcast_model, chunk_text_batches
from orthant.llm.columns import column, in_hash_sample, text_or_empty
from orthant.llm.segments import Segment, maximal_segments
from orthant.llm.shingles import ShingleSets
from orthant.llm.words import ALPHANUMERIC, Words, hash_words, lowercase_words
from orthant.plans.workspace import checkpoint

_CLEAN, _TOXIC = 0, 1
_STEM_BYTES = (4, 5, 6, 7)
# Pseudo-count, in documents, given to the stem's estimate when smoothing a word.
_PRIOR_STRENGTH = 6.0
# Log-odds below this reflect topic or language rather than toxicity.
_NEUTRAL_LOG_ODDS = 1.3
_MAX_WORD_PROBABILITY = 0.97
_COST_PER_WORD = 0.05


@dataclass(frozen=True)
class Lexicon:
    """Clean and toxic document frequencies for each word or stem, sorted by feature hash."""

    features: np.ndarray
    counts: np.ndarray
    toxic_share: float

    def segments(
        self, words: Words, train_labels: np.ndarray | None = None
    ) -> list[list[Segment]]:
        """Return the maximal-scoring segments of each text.

        :param train_labels: the labels of the texts, if they were used to build the lexicon. Each
            text is then scored with leave-one-out counts.
        """
        vocabulary, codes = words.vocabulary()
        features = _hash_features(vocabulary)
        counts = [look_up(self.features, self.counts, level) for level in features]
        if train_labels is None:
            scores = self._word_scores(counts)[codes]
        else:
            loo_scores = [
                self._word_scores(np.maximum(counts - one_hot, 0))
                for one_hot in np.eye(2)
            ]
            scores = np.stack(loo_scores)[
                train_labels[bounds_to_run_ids(words.bounds)], codes
            ]
        return [
            maximal_segments(scores[a:b])
            for a, b in zip(words.bounds, words.bounds[1:])
        ]

    def _word_scores(self, counts: list[np.ndarray]) -> np.ndarray:
        estimate = self.toxic_share
        for level in counts:
            clean, toxic = level.T
            estimate = (toxic + _PRIOR_STRENGTH * estimate) / (
                clean + toxic + _PRIOR_STRENGTH
            )
        log_odds = _logit(np.minimum(estimate, _MAX_WORD_PROBABILITY)) - _logit(
            self.toxic_share
        )
        return np.maximum(log_odds - _NEUTRAL_LOG_ODDS, 0) - _COST_PER_WORD


@dataclass(frozen=True)
class NullDistribution:
    """The distribution of segments in clean text: ``rate`` per word and ``decay`` of scores."""

    rate: float
    decay: float

    def surprise(self, scores: np.ndarray, n_words: np.ndarray | int) -> np.ndarray:
        """Return each segment's surprisal: the negative log of its E-value, floored at 0."""
        return np.maximum(self.decay * scores - np.log1p(self.rate * n_words), 0)


@dataclass(frozen=True)
class ToxicityModel:
    """The fitted model returned by ``fit_toxicity``."""

    lexicon: Lexicon
    chance: NullDistribution
    intercept: float
    slope: float

    def judge(
        self, texts: pa.Array, max_e_value: float
    ) -> tuple[np.ndarray, list[list[tuple]]]:
        """Return each text's toxicity probability and its statistically significant passages."""
        words = Words.split(texts, ALPHANUMERIC)
        segments = self.lexicon.segments(words)
        bounds = lengths_to_bounds(list(map(len, segments)))
        text_ids = bounds_to_run_ids(bounds)
        start, stop, score = (
            np.array([seg for text_segs in segments for seg in text_segs])
            .reshape(-1, 3)
            .T
        )
        surprisal = self.chance.surprise(score, np.diff(words.bounds)[text_ids])
        is_significant = np.exp(-surprisal) < max_e_value
        word_spans = np.stack([start, stop - 1]).astype(int) + words.bounds[text_ids]
        first, last = word_spans[:, is_significant]
        passages = [[] for _ in segments]
        for (text_id, *span), value in zip(
            words.character_spans(first, last), surprisal[is_significant]
        ):
            passages[text_id].append((*span, np.exp(-value)))
        evidence = np.log1p(np.bincount(text_ids, surprisal, len(segments)))
        return _sigmoid(self.intercept + self.slope * evidence), passages


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 20_000,
    max_features: int = 2_000_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Fit a toxicity model on the documents labelled 0 or 1 in ``labels``.

    Null ids and other label values are ignored, an id with conflicting labels is treated as toxic,
    and examples are deduplicated. With no training examples, every text scores near zero.

    :param max_examples: the maximum number of labels per class, sampled by a hash of the id.
    :param max_features: the maximum number of words and stems, keeping the most frequent. Each
        adds 16 bytes to the broadcast model. Out-of-vocabulary words are scored by their stems.
    """
    labels = labels.select(
        column(id_col).alias("id"), column(label_col).cast("int").alias("label")
    )
    labels = labels.filter("id IS NOT NULL AND label IN (0, 1)")
    labels = checkpoint(labels.groupBy("id").agg(F.max("label").alias("label")))
    n_labels = _count_classes(labels)
    texts = docs.select(
        column(id_col).alias("id"), text_or_empty(text_col).alias("text")
    )
    examples = _sample_examples(texts, labels, n_labels, max_examples)
    n_examples = _count_classes(examples)
    toxic_prior = (n_examples[_TOXIC] + 1) / (n_examples.sum() + 2)
    lexicon = _build_lexicon(examples, toxic_prior, max_features)
    class_weights = n_labels / np.maximum(n_examples, 1)
    return _calibrate(examples, lexicon, class_weights / max(class_weights.mean(), 1))


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    max_e_value: float = 0.05,
    text_col: str = "text",
) -> DataFrame:
    """Add ``score``, each text's toxicity probability, and ``passages``, its toxic spans.

    A passage has a ``start`` and an exclusive ``end`` in code points, and an ``e_value``: the
    expected number of passages at least as toxic in a clean text of the same length. Null and empty
    texts have no passages and get the lowest score. Texts are never truncated. All input rows and
    columns are preserved, except that columns with these names are replaced. No shuffle is needed.

    :param max_e_value: the significance threshold. Only passages with a lower E-value are listed.
    """
    model_bc = broadcast_model(docs.sparkSession, model)
    schema = (
        "score double, passages array<struct<start: long, end: long, e_value: double>>"
    )
    inputs = [text_or_empty(text_col)]
    return add_kernel_columns(
        docs, inputs, lambda texts: model_bc.value.judge(texts, max_e_value), schema
    )


def _sample_examples(
    texts: DataFrame, labels: DataFrame, n_labels: np.ndarray, max_examples: int
) -> DataFrame:
    """Return a bounded sample of ``label`` and ``text``, with most exact and near-duplicates removed.

    Duplicates would make the harmless rare words in a single toxic text look toxic.
    """
    clean, toxic = (
        labels.filter(F.col("label") == label)
        .filter(
            in_hash_sample(F.xxhash64("id"), 2 * max_examples / max(n_labels[label], 1))
        )
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_examples)
        for label in (_CLEAN, _TOXIC)
    )
    sample_df = texts.join(F.broadcast(clean.union(toxic)), "id")
    minhash_df = add_kernel_columns(
        sample_df, [F.col("text")], _min_shingle_hash, "sketch long"
    )
    return checkpoint(
        minhash_df.groupBy("label", "sketch").agg(F.min("text").alias("text"))
    )


def _min_shingle_hash(texts: pa.Array) -> list[np.ndarray]:
    sets = ShingleSets.of(texts, 5)
    min_hashes = np.append(sets.hashes, np.uint64(0))[sets.bounds[:-1]].view(np.int64)
    return [np.where(sets.sizes > 0, min_hashes, 0)]


def _count_classes(labelled_df: DataFrame) -> np.ndarray:
    counts = labelled_df.agg(
        *(F.count_if(F.col("label") == label) for label in (_CLEAN, _TOXIC))
    )
    return np.array(counts.first())


def _hash_features(vocabulary: list[bytes]) -> np.ndarray:
    """Return one row of hashes per stem length, then one for whole words. Missing stems are 0."""
    lowercased = lowercase_words(vocabulary)
    prefixes = np.array(lowercased, "S8").view("<u8")
    stems = [
        np.where(
            prefixes >> np.uint64(8 * size),
            splitmix64(prefixes & np.uint64(256**size - 1)),
            0,
        )
        for size in _STEM_BYTES
    ]
    return np.stack([*stems, hash_words(lowercased)]).view(np.int64)


def _build_lexicon(
    examples: DataFrame, toxic_prior: float, max_features: int
) -> Lexicon:
    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_text_batches(batches):
            words = Words.split(chunk["text"], ALPHANUMERIC)
            vocabulary, codes = words.vocabulary()
            hashes = _hash_features(vocabulary)
            features, feature_ids = np.unique(hashes, return_inverse=True)
            feature_ids = feature_ids.reshape(hashes.shape)[:, codes]
            pairs = np.sort(
                bounds_to_run_ids(words.bounds) << 32 | feature_ids, axis=None
            )
            pairs = pairs[find_run_bounds(pairs)[:-1]]
            bins = 2 * (pairs & 0xFFFFFFFF) + chunk["label"].to_numpy()[pairs >> 32]
            counts = np.bincount(bins, minlength=2 * len(features))
            yield pa.record_batch(
                [features, counts[::2], counts[1::2]], ["hash", "clean", "toxic"]
            )

    doc_freq = F.col("clean") + F.col("toxic")
    table = (
        examples.mapInArrow(count_features, "hash long, clean long, toxic long")
        .groupBy("hash")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .filter((F.col("hash") != 0) & (doc_freq > 1))
        .orderBy(doc_freq.desc(), "hash")
        .limit(max_features)
        .toArrow()
        .sort_by("hash")
    )
    counts = np.column_stack([table["clean"], table["toxic"]]).astype(np.float32)
    return Lexicon(table["hash"].to_numpy(), counts, toxic_prior)


def _calibrate(
    examples: DataFrame, lexicon: Lexicon, class_weights: np.ndarray
) -> ToxicityModel:
    """Fit the null distribution and logistic regression to the examples' leave-one-out segments."""
    lexicon_bc = broadcast_model(examples.sparkSession, lexicon)

    def score_leave_one_out(
        texts: pa.Array, labels: pa.Array
    ) -> tuple[np.ndarray, list]:
        words = Words.split(texts, ALPHANUMERIC)
        segments = lexicon_bc.value.segments(words, labels.to_numpy())
        return np.diff(words.bounds), [
            [seg.score for seg in text_segs] for text_segs in segments
        ]

    inputs = [F.col("text"), F.col("label")]
    table = add_kernel_columns(
        examples, inputs, score_leave_one_out, "n_words long, scores array<double>"
    )
    table = (
        table.drop("text")
        .toArrow()
        .sort_by([("label", "ascending"), ("sketch", "ascending")])
    )
    lexicon_bc.unpersist()
    labels = table["label"].to_numpy()
    n_words = table["n_words"].to_numpy()
    scores = pc.list_flatten(table["scores"]).to_numpy()
    bounds = lengths_to_bounds(pc.list_value_length(table["scores"]).to_numpy())

    clean_scores = scores[labels[bounds_to_run_ids(bounds)] == _CLEAN]
    null_dist = NullDistribution(
        rate=(len(clean_scores) + 1) / (n_words[labels == _CLEAN].sum() + 1),
        decay=(len(clean_scores) + 1) / (clean_scores.sum() + 1),
    )
    evidence = np.log1p(
        run_sums(null_dist.surprise(scores, n_words[bounds_to_run_ids(bounds)]), bounds)
    )
    return ToxicityModel(
        lexicon,
        null_dist,
        *_fit_logistic_regression(evidence, labels, class_weights[labels]),
    )


def _fit_logistic_regression(
    evidence: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> list[float]:
    """Return the intercept and slope, fitted by Newton's method with a weak Gaussian prior."""
    prior_mean, precision = np.array([-4.0, 2.0]), 0.1
    features = np.column_stack([np.ones(len(evidence)), evidence])
    coef = np.zeros(2)
    for _ in range(30):
        probs = _sigmoid(features @ coef)
        gradient = features.T @ (weights * (probs - labels)) + precision * (
            coef - prior_mean
        )
        hessian = (
            features.T * weights * probs * (1 - probs)
        ) @ features + precision * np.eye(2)
        coef -= np.linalg.solve(hessian, gradient)
    return coef.tolist()


def _logit(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability) - np.log1p(-probability)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
