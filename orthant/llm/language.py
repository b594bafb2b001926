"""Language identification with a nearest-centroid classifier.

Each text is represented as an L2-normalized TF-IDF vector of hashed character n-grams. Spherical
k-means fits several centroids per language to cover different scripts and genres, and the centroid
with the highest cosine similarity determines the prediction. A text is rejected if that similarity
is too low. Short texts score low against every centroid, so the threshold depends on the number of
distinct n-grams in the text.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orthant.llm.arrays import lengths_to_bounds, find_run_bounds, bounds_to_run_ids
from orthant.llm.batches import add_kernel_columns, broadcast_model, chunk_text_batches
from orthant.llm.columns import column, in_hash_sample, text_or_empty

UNDETERMINED = "und"

_FEATURE_BITS = 16
_N_FEATURES = 1 << _FEATURE_BITS
# Caps the size of the broadcast model at 256 MB.
_MAX_CENTROIDS = 1024
_MIN_EXAMPLES_PER_CENTROID = 25
_ITERATIONS = 8
# Odd hash multipliers for the current, previous and next letter.
_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


@dataclass(frozen=True)
class Vectors:
    """Sparse vectors in CSR format. Row ``i`` spans entries ``bounds[i]:bounds[i + 1]``."""

    features: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_ngrams(cls, texts: pa.Array) -> "Vectors":
        """Count hashed letter n-grams of length 1 to 3, treating word boundaries as a letter."""
        decoded = [
            text.decode(errors="replace")
            for text in texts.cast("large_binary").to_pylist()
        ]
        code_points = np.frombuffer(
            " ".join(["", *decoded, ""]).encode("utf-32-le"), np.uint32
        )
        letters = _letter_table(code_points)[code_points]
        row_ids = np.repeat(
            np.arange(len(decoded), dtype=np.uint32), [len(t) + 1 for t in decoded]
        )
        positions = np.flatnonzero(letters)
        row_ids = row_ids[positions] << np.uint32(_FEATURE_BITS)
        hashes = np.zeros(len(positions), np.uint32)
        keys = []
        for offset, multiplier in zip((0, -1, 1), _MULTIPLIERS):
            hashes = (hashes + letters[positions + offset]) * multiplier
            keys.append(row_ids | hashes >> np.uint32(32 - _FEATURE_BITS))
        keys = np.sort(np.concatenate(keys))
        run_bounds = find_run_bounds(keys)
        keys = keys[run_bounds[:-1]]
        bounds = np.searchsorted(
            keys >> _FEATURE_BITS, np.arange(len(texts) + 1, dtype=np.uint32)
        )
        return cls(
            keys.astype(np.uint16), np.diff(run_bounds).astype(np.float32), bounds
        )

    @classmethod
    def stack(cls, parts: list["Vectors"]) -> "Vectors":
        """Concatenate the vectors of all ``parts``, preserving order."""
        columns = zip(*((part.features, part.weights, part.sizes) for part in parts))
        features, weights, sizes = map(np.concatenate, columns)
        return cls(features, weights, lengths_to_bounds(sizes))

    @property
    def sizes(self) -> np.ndarray:
        """The number of stored entries in each vector."""
        return np.diff(self.bounds)

    def tf_idf(self, idf: np.ndarray) -> "Vectors":
        """Convert the counts to L2-normalized sublinear TF-IDF weights."""
        weights = (1 + np.log(self.weights)) * idf[self.features]
        non_empty = self.sizes > 0
        norms = np.sqrt(np.add.reduceat(weights * weights, self.bounds[:-1][non_empty]))
        return Vectors(
            self.features,
            weights / np.repeat(norms, self.sizes[non_empty]),
            self.bounds,
        )

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix with one row per feature."""
        product = np.zeros((len(self.sizes), matrix.shape[1]), np.float32)
        for row, (start, end) in enumerate(
            zip(self.bounds.tolist(), self.bounds[1:].tolist())
        ):
            product[row] = self.weights[start:end] @ matrix.take(
                self.features[start:end], axis=0
            )
        return product


@dataclass(frozen=True)
class LanguageModel:
    """Unit-norm centroids, stored as columns, with the language and spread of each.

    For a text in the language with ``m`` distinct n-grams, the expected cosine similarity to its
    nearest centroid is about ``sqrt(m / (m + spread))``.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    spreads: np.ndarray

    def predict(self, texts: pa.Array, min_closeness: float) -> tuple[np.ndarray, ...]:
        """Return the predicted language, cosine similarity and rejection flag for each text."""
        if not self.languages:
            return (
                [UNDETERMINED] * len(texts),
                np.zeros(len(texts)),
                np.ones(len(texts), bool),
            )
        vectors = Vectors.of_ngrams(texts).tf_idf(self.idf)
        similarities = vectors.times(self.centroids)
        nearest = similarities.argmax(axis=1)
        scores = np.minimum(similarities.max(axis=1), 1)
        expected_scores = np.sqrt(
            vectors.sizes / (vectors.sizes + self.spreads[nearest])
        )
        is_empty = vectors.sizes == 0
        predictions = np.where(
            is_empty, UNDETERMINED, np.array(self.languages, object)[nearest]
        )
        return (
            predictions,
            scores.astype(float),
            is_empty | (scores < min_closeness * expected_scores),
        )


def fit_language_model(
    docs: DataFrame,
    *,
    centroids_per_language: int = 4,
    max_examples: int = 2000,
    text_col: str = "text",
    language_col: str = "lang",
) -> LanguageModel:
    """Fit a language identification model on the labels in ``language_col``.

    Rows with a null label or no letters are ignored, and document frequencies are computed over all
    remaining rows. If none remain, the model predicts ``und`` for every text.

    :param max_examples: maximum number of distinct texts to cluster per language, sampled by hash.
    """
    labelled = docs.select(
        column(language_col).cast("string").alias("language"),
        text_or_empty(text_col).alias("text"),
    ).filter(F.col("language").isNotNull() & F.col("text").rlike(r"\p{L}"))
    labelled = labelled.withColumn("key", F.xxhash64("text"))
    max_languages = _MAX_CENTROIDS // centroids_per_language
    label_counts = labelled.groupBy("language").agg(
        F.count("*"), F.approx_count_distinct("key")
    )
    label_counts = label_counts.take(max_languages + 1)
    if len(label_counts) > max_languages:
        raise ValueError(f"{language_col} names more than {max_languages} languages")
    if not label_counts:
        return LanguageModel(
            np.ones(_N_FEATURES), np.zeros((_N_FEATURES, 0)), [], np.zeros(0)
        )

    idf = _compute_idf(labelled, sum(n_rows for _, n_rows, _ in label_counts))
    sample_fractions = F.map_from_arrays(
        F.lit([language for language, _, _ in label_counts]),
        F.lit([max_examples / max(n_texts, 1) for _, _, n_texts in label_counts]),
    )
    clusters = (
        labelled.filter(
            in_hash_sample(F.col("key"), sample_fractions[F.col("language")])
        )
        .dropDuplicates(["language", "key"])
        .groupBy("language")
        .applyInArrow(
            lambda table: _fit_spherical_kmeans(
                table.sort_by("key")[:max_examples], idf, centroids_per_language
            ),
            "language string, centroid binary, spread double",
        )
    )
    languages, centroids, spreads = zip(*sorted(clusters.collect()))
    centroids = np.column_stack(
        [np.frombuffer(centroid, np.float32) for centroid in centroids]
    )
    return LanguageModel(idf, centroids, list(languages), np.array(spreads))


def identify_language(
    docs: DataFrame,
    model: LanguageModel,
    *,
    min_closeness: float = 0.2,
    text_col: str = "text",
) -> DataFrame:
    """Add the predicted language ``lang_pred``, cosine similarity ``score`` and ``rejected`` flag.

    A text that is null or has no letters is labelled ``und`` with score 0 and rejected. Ties go to
    the language that sorts first. Texts are never truncated. Each row is returned once with its
    other columns; existing columns with the output names are overwritten. No shuffle is required.

    :param min_closeness: reject texts scoring below this fraction of the expected cosine similarity
        for their length.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)
    return add_kernel_columns(
        docs,
        [text_or_empty(text_col)],
        lambda texts: model_broadcast.value.predict(texts, min_closeness),
        "lang_pred string, score double, rejected boolean",
    )


def drop_rejected(
    docs: DataFrame, model: LanguageModel, *, text_col: str = "text"
) -> DataFrame:
    """Return the rows of ``docs`` not rejected by ``identify_language``, keeping all columns."""
    packed = docs.select(
        column(text_col).alias("text"), F.struct("*").alias("document")
    )
    return identify_language(packed, model).filter("NOT rejected").select("document.*")


def _letter_table(code_points: np.ndarray) -> np.ndarray:
    """Build a lookup table for ``code_points`` that maps letters to lowercase and the rest to 0."""
    table = np.zeros(code_points.max() + 1, np.uint32)
    table[code_points] = 1
    present = np.flatnonzero(table)
    table[present] = [
        ord(c.lower()[0]) if c.isalpha() else 0 for c in map(chr, present)
    ]
    return table


def _compute_idf(labelled: DataFrame, n_texts: int) -> np.ndarray:
    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_N_FEATURES, np.int64)
        for chunk in chunk_text_batches(batches):
            counts += np.bincount(
                Vectors.of_ngrams(chunk["text"]).features, minlength=_N_FEATURES
            )
        yield pa.record_batch(
            [np.flatnonzero(counts), counts[counts > 0]], ["feature", "count"]
        )

    partial_counts = labelled.select("text").mapInArrow(
        count_features, "feature long, count long"
    )
    totals = (
        partial_counts.groupBy("feature").agg(F.sum("count").alias("count")).toArrow()
    )
    doc_frequencies = np.zeros(_N_FEATURES)
    doc_frequencies[totals["feature"].to_numpy()] = totals["count"].to_numpy()
    return (1 + np.log((1 + n_texts) / (1 + doc_frequencies))).astype(np.float32)


def _fit_spherical_kmeans(
    examples: pa.Table, idf: np.ndarray, max_centroids: int
) -> pa.Table:
    """Fit spherical k-means on one language's examples, which are assumed to be in random order."""
    chunks = chunk_text_batches(examples.to_batches())
    vectors = Vectors.stack(
        [Vectors.of_ngrams(chunk["text"]).tf_idf(idf) for chunk in chunks]
    )
    n_centroids = max(
        1, min(max_centroids, len(examples) // _MIN_EXAMPLES_PER_CENTROID)
    )
    assignments = np.arange(len(examples)) % n_centroids
    row_ids = bounds_to_run_ids(vectors.bounds)
    for _ in range(_ITERATIONS):
        flat_indices = assignments[row_ids] * _N_FEATURES + vectors.features
        sums = np.bincount(flat_indices, vectors.weights, n_centroids * _N_FEATURES)
        sums = sums.reshape(n_centroids, -1)[np.unique(assignments)].astype(np.float32)
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
        similarities = vectors.times(np.ascontiguousarray(centroids.T))
        assignments = similarities.argmax(axis=1)
    scores = np.maximum(similarities.max(axis=1), 1e-3)
    spread = max(1.0, float(np.median(vectors.sizes * (1 / scores**2 - 1))))
    language = examples["language"][0].as_py()
    return pa.Table.from_pylist(
        [
            {"language": language, "centroid": row.tobytes(), "spread": spread}
            for row in centroids
        ]
    )
