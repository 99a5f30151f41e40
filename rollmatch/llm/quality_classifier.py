"""Ordinal regression of graded quality ratings on hashed text features.

The model is McCullagh's cumulative logit ("Regression Models for Ordinal Data", 1980). A single weight
vector scores each text, ordered thresholds divide the score range into grades, and

    P(grade above the k-th) = sigmoid(score - thresholds[k]).

All grades therefore share the same weights, and the cumulative probabilities are monotonic in the grade.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from rollmatch.llm.arrays import splitmix64, segment_ids, segment_value_counts
from rollmatch.llm.documents import iter_text_blocks, with_text_results
from rollmatch.llm.fitting import minimize, sigmoid
from rollmatch.llm.sampling import SampleBounds, collect_sample
from rollmatch.llm.words import Words

# Smoothing term added to the word count when computing frequencies, so very short texts give a weak signal.
_PSEUDO_WORDS = 8

# Word shapes preserve punctuation and map everything else to runs of "a", "A" and "0".
_SHAPES = bytes.maketrans(
    (string.ascii_lowercase + string.ascii_uppercase + string.digits).encode()
    + bytes(range(128, 256)),
    b"a" * 26 + b"A" * 26 + b"0" * 10 + b"a" * 128,
)

# Shingle sizes for the repetition features. Repeats are upweighted because the ridge penalty would
# otherwise favour the many word features over these few.
_REPEAT_SIZES = (2, 4)
_REPEAT_WEIGHT = 9


@dataclass(frozen=True)
class _Features:
    """Sparse feature matrix in coordinate (COO) format, with one row per text."""

    n_rows: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, words: Words, n_features: int) -> "_Features":
        """Compute each text's square-root relative frequencies of words, word shapes and repeated shingles."""
        char_classes = np.frombuffer(words.data.translate(_SHAPES), np.uint8)
        shapes = Words(
            [char_classes[1:][char_classes[1:] != char_classes[:-1]].tobytes()]
        )
        parts = []
        for hashes in (words.hashes, splitmix64(shapes.hashes)):
            columns, counts, bounds = segment_value_counts(
                (hashes % n_features).astype(np.int32), words.bounds
            )
            parts.append((segment_ids(np.diff(bounds)), columns, counts))
        for column, size in enumerate(_REPEAT_SIZES):
            shingles, bounds = words.shingles(size)
            repeats = _REPEAT_WEIGHT * np.diff(
                bounds - segment_value_counts(shingles, bounds)[2]
            )
            parts.append(
                (
                    np.arange(len(repeats)),
                    np.full(len(repeats), column, np.int32),
                    repeats,
                )
            )
        rows, columns, counts = map(np.concatenate, zip(*parts))
        values = np.sqrt(counts / (words.counts[rows] + _PSEUDO_WORDS))
        return cls(
            len(words.counts), rows.astype(np.int32), columns, values.astype(np.float32)
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.n_rows)

    def transposed_times(self, vector: np.ndarray, n_columns: int) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], n_columns)


@dataclass(frozen=True)
class OrdinalModel:
    """Fitted model: the observed `grades` (ascending), the `thresholds` between them, and the shared `weights`."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def tails(self, words: Words) -> np.ndarray:
        """Return the tail probability P(grade >= g) for each text and each grade g."""
        scores = _Features.of(words, len(self.weights)).times(self.weights)
        return sigmoid(scores[:, None] - np.append(-np.inf, self.thresholds))


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    bounds: SampleBounds = SampleBounds(),
    n_features: int = 2**18,
    ridge: float = 0.1,
) -> OrdinalModel:
    """Fit the model to `ratings` (doc_id, grade), where higher grades are better.

    Uses L2-penalized maximum likelihood on a sample of the rated documents, limited by `bounds`.
    Ratings containing nulls are ignored, and a text counts once for each distinct rating it has.
    """
    texts, labels = collect_sample(docs, ratings.select("doc_id", "grade"), bounds)
    grades, levels = np.unique(np.array(labels, float), return_inverse=True)
    weights = np.zeros(n_features, np.float32)
    if len(grades) < 2:
        return OrdinalModel(grades, np.empty(0), weights)

    features, is_active = _training_features(texts, n_features)
    thresholds, weights[is_active] = _maximize_likelihood(features, levels, ridge)
    return OrdinalModel(grades, thresholds, weights)


def _training_features(
    texts: list[bytes], n_features: int
) -> tuple[list[_Features], np.ndarray]:
    """Return per-block feature matrices with unused columns removed, and a mask of the retained columns."""
    features = [
        _Features.of(Words(texts[block]), n_features)
        for block in iter_text_blocks(pa.array(texts))
    ]
    is_active = np.zeros(n_features, bool)
    for block in features:
        is_active[block.columns] = True
    column_mapping = np.cumsum(is_active) - 1
    for block in features:
        block.columns[:] = column_mapping[block.columns]
    return features, is_active


def _maximize_likelihood(
    features: list[_Features], levels: np.ndarray, ridge: float
) -> tuple[np.ndarray, ...]:
    """Fit the thresholds and weights. Threshold gaps are fitted in log space to keep the thresholds ordered."""
    n_thresholds = levels.max()
    n_columns = max(block.columns.max() for block in features) + 1

    def get_threshold_steps(params: np.ndarray) -> np.ndarray:
        return np.append(params[0], np.exp(np.clip(params[1:n_thresholds], -20, 6)))

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        steps = get_threshold_steps(params)
        weights = params[n_thresholds:]
        edges = np.concatenate([[-np.inf], np.cumsum(steps), [np.inf]])
        scores = np.concatenate([block.times(weights) for block in features])
        low = edges[levels] - scores
        high = edges[levels + 1] - scores
        losses = (
            np.logaddexp(0, low)
            + np.logaddexp(0, -high)
            - np.log(-np.expm1(low - high))
        )
        gap_term = 1 / np.expm1(high - low)
        grad_low = sigmoid(low) + gap_term
        grad_high = -sigmoid(-high) - gap_term
        grad_thresholds = (
            np.bincount(levels, grad_high)[:-1] + np.bincount(levels, grad_low)[1:]
        )
        grad_steps = np.cumsum(grad_thresholds[::-1])[::-1] * np.append(1, steps[1:])
        block_grads = zip(
            features,
            np.split(
                grad_low + grad_high, np.cumsum([block.n_rows for block in features])
            ),
        )
        grad_weights = ridge * weights - sum(
            block.transposed_times(grad, n_columns) for block, grad in block_grads
        )
        return losses.sum() + ridge / 2 * (weights @ weights), np.append(
            grad_steps, grad_weights
        )

    cumulative_probs = np.cumsum(np.bincount(levels))[:-1] / len(levels)
    log_odds = np.log(cumulative_probs / (1 - cumulative_probs))
    best_params = minimize(
        objective,
        np.concatenate([log_odds[:1], np.log(np.diff(log_odds)), np.zeros(n_columns)]),
    )
    return np.cumsum(get_threshold_steps(best_params)), best_params[n_thresholds:]


def grade_documents(
    docs: DataFrame, model: OrdinalModel, min_grade: float, min_probability: float = 0.5
) -> DataFrame:
    """Add `expected_grade`, `tail_probability` (P(grade >= `min_grade`)) and `kept` to every row.

    A row is kept if its tail probability is at least `min_probability`. Text that is null or has no words
    gets the lowest grade and a tail probability of 0, and is not kept. A model fitted on no ratings
    predicts a null grade and keeps every text that has words. Rows are scored independently on their
    full text, so duplicates are preserved and empty input produces empty output. Existing columns with
    the three output names are replaced; all others pass through.
    """

    def grade(texts: list[bytes]) -> tuple:
        words = Words(texts)
        has_words = words.counts > 0
        if not len(model.grades):
            return [None] * len(texts), has_words.astype(float), has_words
        tail_probs = model.tails(words)
        tail_probs[~has_words, 1:] = 0
        pass_prob = (
            tail_probs[:, model.grades >= min_grade].max(axis=1, initial=0) * has_words
        )
        return (
            tail_probs @ np.diff(model.grades, prepend=0),
            pass_prob,
            has_words & (pass_prob >= min_probability),
        )

    return with_text_results(
        docs, grade, "expected_grade double, tail_probability double, kept boolean"
    )


def drop_low_quality(
    docs: DataFrame, model: OrdinalModel, min_grade: float, min_probability: float = 0.5
) -> DataFrame:
    """Return the rows that `grade_documents` marks as `kept`, preserving the input columns."""
    rows = docs.select("text", struct("*").alias("row"))
    return (
        grade_documents(rows, model, min_grade, min_probability)
        .filter("kept")
        .select("row.*")
    )
