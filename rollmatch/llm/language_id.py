"""Language identification using averaged hashed subword embeddings.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2016): character
n-grams are hashed into an embedding table, a text is represented by their mean, and a linear softmax
classifier predicts the language. A holdout set is then used to calibrate the probabilities and choose
the confidence threshold below which a prediction is rejected.
"""

import string
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
from numpy.random import Generator
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rollmatch.llm.documents import with_text_results
from rollmatch.llm.sampling import SampleBounds, collect_sample

UNDETERMINED = "und"

_LONGEST_SUBWORD = 4
_NOT_LETTERS = bytes(
    byte for byte in range(128) if chr(byte) not in string.ascii_letters
)
_BLANK_OUT = bytes.maketrans(_NOT_LETTERS, b" " * len(_NOT_LETTERS))

# Long texts are embedded in chunks of this many characters to bound memory usage.
_STRETCH = 2**14

# Length range, in characters, of training and calibration excerpts, so the model also learns short texts.
# An excerpt is extended by up to `_LONGEST_WORD` characters on each side to reach a word boundary.
_EXCERPT_LENGTHS = (4, 400)
_LONGEST_WORD = 20

# Confidence scales with the subword count, capped at this value.
_ENOUGH_SUBWORDS = 1000


@dataclass(frozen=True)
class TrainingConfig:
    """Model size, SGD hyperparameters, and the target precision of accepted predictions."""

    buckets: int = 2**18
    dimensions: int = 16
    steps_per_language: int = 5_000
    learning_rate: float = 1.0
    precision: float = 0.99
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. Logits are scaled by `sharpness * subwords ** length_power` before the softmax."""

    languages: tuple[str, ...]
    embeddings: np.ndarray
    output: np.ndarray
    sharpness: float = 1.0
    length_power: float = 0.0
    reject_below: float = 0.5

    def logits(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the raw logits and subword count of each text."""
        sums = np.zeros((len(texts), self.embeddings.shape[1]))
        counts = np.zeros(len(texts))
        for row, text in enumerate(texts):
            padded = f" {text} "
            for start in range(0, len(padded), _STRETCH):
                chunk = padded[start : start + _STRETCH + _LONGEST_SUBWORD - 1]
                buckets = _subword_buckets(chunk, len(self.embeddings), _STRETCH)
                sums[row] += np.ones(len(buckets), np.float32) @ self.embeddings.take(
                    buckets, axis=0
                )
                counts[row] += len(buckets)
        return sums / np.maximum(counts, 1)[:, None] @ self.output, counts

    def probabilities(self, logits: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return calibrated language probabilities."""
        scale = (
            self.sharpness * np.clip(counts, 1, _ENOUGH_SUBWORDS) ** self.length_power
        )
        return _softmax(logits * scale[:, None])


def fit_language_model(
    docs: DataFrame,
    label: str = "lang",
    bounds: SampleBounds = SampleBounds(),
    training: TrainingConfig = TrainingConfig(),
) -> LanguageModel:
    """Fit a classifier for the languages in column `label` on a sample of `docs` limited by `bounds`.

    The sample is balanced across languages. Rows with no id, no label or no letters are ignored.
    Every fifth text of each language is held out for calibration.
    """
    labels = docs.select("doc_id", col(label).cast("string"))
    texts_by_language: dict[str, list[str]] = {}
    for text, language in zip(*collect_sample(docs, labels, bounds, per_label=True)):
        if _has_letter(normalized := _normalize_text(text)):
            texts_by_language.setdefault(language, []).append(normalized)
    languages = tuple(sorted(texts_by_language))
    holdout = [texts_by_language[language][4::5] for language in languages]
    for texts in texts_by_language.values():
        del texts[4::5]

    rng = np.random.default_rng(training.seed)
    model = LanguageModel(
        languages,
        *_train_sgd([texts_by_language[name] for name in languages], training, rng),
    )
    return (
        _calibrate(model, holdout, training.precision, rng) if any(holdout) else model
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, its calibrated probability `score`, and a `rejected` flag for low confidence.

    A null text or one without letters is labeled `und`, scores 0 and is rejected, as is every text if the
    model has no languages. Ties are broken alphabetically. Each row is scored independently on its full
    text, so duplicate rows are preserved and empty input gives empty output. Other columns pass through
    unless they share a name with one of the three output columns.
    """

    def predict_batch(raw_texts: list[bytes]) -> tuple:
        texts = [_normalize_text(text) for text in raw_texts]
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if valid_rows := [
            row
            for row, text in enumerate(texts)
            if model.languages and _has_letter(text)
        ]:
            probs = model.probabilities(
                *model.logits([texts[row] for row in valid_rows])
            )
            predictions[valid_rows] = np.array(model.languages, object)[
                probs.argmax(axis=1)
            ]
            scores[valid_rows] = probs.max(axis=1)
        return predictions, scores, scores < model.reject_below

    return with_text_results(
        docs, predict_batch, "lang_pred string, score double, rejected boolean"
    )


def _normalize_text(text: bytes) -> str:
    """Lowercase the text and replace each non-letter ASCII character with a space."""
    return text.translate(_BLANK_OUT).decode(errors="replace").lower()


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def _subword_buckets(
    text: str, buckets: int, start_limit: int | None = None
) -> np.ndarray:
    """Return the hash buckets of character n-grams that lie within one word and its surrounding spaces."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    is_letter = code_points != ord(" ")
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    ngram_hashes = []
    for size in range(1, _LONGEST_SUBWORD + 1):
        hashes = (
            (hashes[:-1] ^ (hashes[:-1] >> 15)) + code_points[size - 1 :]
        ) * np.uint32(0x9E3779B1)
        if size <= 2:
            is_valid = is_letter[: len(hashes)] | is_letter[size - 1 :]
        else:
            is_valid = (is_valid[:-1] if size > 3 else True) & is_letter[size - 2 : -1]
        ngram_hashes.append(hashes[:start_limit][is_valid[:start_limit]])
    return np.concatenate(ngram_hashes).astype(np.int64) * buckets >> 32


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _sample_excerpt(text: str, rng: Generator) -> str:
    """Sample an excerpt of log-uniform length from a random position in the text."""
    min_length, max_length = _EXCERPT_LENGTHS
    length = int(min_length * (max_length / min_length) ** rng.random())
    start = int(rng.random() * max(len(text) - length, 0))
    stop = start + length
    left_context = text[max(start - _LONGEST_WORD, 0) : start]
    right_context = text[stop : stop + _LONGEST_WORD]
    return (
        left_context.rpartition(" ")[2]
        + text[start:stop]
        + right_context.partition(" ")[0]
    )


def _train_sgd(
    texts: list[list[str]], training: TrainingConfig, rng: Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Train embeddings and output weights by stochastic gradient descent, visiting languages round-robin.

    Embeddings are initialized to zero, so unseen subwords do not favor any language.
    """
    embeddings = np.zeros((training.buckets, training.dimensions), np.float32)
    output_weights = rng.standard_normal((training.dimensions, len(texts)), np.float32)
    total_steps = training.steps_per_language * len(texts)
    for step in range(total_steps):
        text_idx, language_idx = divmod(step, len(texts))
        excerpt = _sample_excerpt(
            texts[language_idx][text_idx % len(texts[language_idx])], rng
        )
        buckets, counts = np.unique(
            _subword_buckets(f" {excerpt} ", training.buckets), return_counts=True
        )
        bucket_weights = (counts / max(counts.sum(), 1)).astype(np.float32)
        mean_embedding = bucket_weights @ embeddings[buckets]
        gradient = _softmax(mean_embedding @ output_weights)
        gradient[language_idx] -= 1
        gradient *= training.learning_rate * (1 - step / total_steps)
        embeddings[buckets] -= np.outer(bucket_weights, output_weights @ gradient)
        output_weights -= np.outer(mean_embedding, gradient) / training.dimensions
    return embeddings, output_weights


def _calibrate(
    model: LanguageModel, holdout: list[list[str]], precision: float, rng: Generator
) -> LanguageModel:
    """Fit the temperature, then the lowest confidence threshold at which accepted predictions reach `precision`."""
    labels = np.repeat(np.arange(len(holdout)), [len(texts) for texts in holdout])
    logits, counts = model.logits(
        [_sample_excerpt(text, rng) for texts in holdout for text in texts]
    )
    # Platt's target smoothing prevents overconfidence when the holdout set has no errors.
    smoothing = 1 / (len(labels) + 2)
    targets = np.eye(len(holdout))[labels] * (1 - smoothing) + smoothing / len(holdout)

    def cross_entropy(candidate: LanguageModel) -> float:
        return -(
            targets * np.log(candidate.probabilities(logits, counts) + 1e-300)
        ).sum()

    param_grid = product(np.geomspace(0.005, 5, 31), np.linspace(0, 0.8, 9))
    model = min(
        (
            replace(model, sharpness=scale, length_power=power)
            for scale, power in param_grid
        ),
        key=cross_entropy,
    )

    probs = model.probabilities(logits, counts)
    confidence_order = np.argsort(-probs.max(axis=1), kind="stable")
    cumulative_correct = np.cumsum((probs.argmax(axis=1) == labels)[confidence_order])
    cutoff_rows = confidence_order[
        cumulative_correct >= precision * np.arange(1, len(labels) + 1)
    ]
    threshold = probs[cutoff_rows].max(axis=1).min(initial=1.0)
    return replace(model, reject_below=float(np.clip(threshold, 0.5, precision)))
