"""Language identification using averaged subword embeddings and a linear softmax (based on Joulin et al., 2016).

The model is trained by stochastic gradient descent on a bounded sample and then broadcast. Part of the sample
is held out to calibrate the probabilities and to choose the confidence threshold for rejecting predictions.
"""

from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from numpy.random import Generator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import (
    GOLDEN_RATIO_64,
    sliding_uint64,
    group_sums,
    group_member_indices,
    sizes_to_offsets,
)
from skyledger.llm.batches import broadcast, map_chunks
from skyledger.llm.corpus import (
    balanced_sample,
    training_sample,
    sanitize_text,
    with_struct_fields,
)
from skyledger.llm.stretches import iter_text_chunks
from skyledger.llm.words import SPACE_BYTE, split_unicode_words, append_terminator

UNDETERMINED = "und"

# Subwords are byte n-grams of these lengths, taken from a word padded with a space on each side.
SUBWORD_BYTES = (2, 3, 4, 5)

_BUCKET_BITS = 18
_DIMENSIONS = 8
_PASSAGES_PER_STEP = 64
_CALIBRATION_PASSAGES = 4000

# Training passages vary in length up to this many words, so the model learns both short and long texts.
_MAX_PASSAGE_LENGTH = 48


@dataclass(frozen=True)
class TrainingConfig:
    """Sample size limits and training hyperparameters."""

    max_rows: int = 4000
    max_bytes: int = 8 << 20
    steps_per_language: int = 200
    learning_rate: float = 0.3
    # Target precision of the accepted predictions on held-out passages.
    precision: float = 0.95
    seed: int = 0


class _SubwordFeatures:
    """Texts as sequences of dictionary-encoded words, with hashed subwords for each distinct word."""

    def __init__(self, texts: pa.Array) -> None:
        words = split_unicode_words(texts, "L")
        encoded = words.strings().dictionary_encode()
        self.words = encoded.indices.to_numpy()
        self.text_offsets = words.offsets
        data, self.offsets = append_terminator(encoded.dictionary, SPACE_BYTE)
        windows = sliding_uint64(np.append(np.uint8(SPACE_BYTE), data))[:-1].copy()
        remaining_bytes = (
            np.repeat(self.offsets[1:], np.diff(self.offsets))
            - np.arange(len(data))
            + 1
        )
        # One row per subword size and one column per byte position. Bucket 0 is padding where a subword doesn't fit.
        self.buckets = np.empty((len(SUBWORD_BYTES), len(data)), np.int32)
        for row, size in enumerate(SUBWORD_BYTES):
            hashed = (
                windows & np.uint64(256**size - 1)
            ) * GOLDEN_RATIO_64 >> np.uint64(64 - _BUCKET_BITS)
            self.buckets[row] = (hashed + np.uint64(1)) * (remaining_bytes >= size)

    def summed_embeddings(
        self, embeddings: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's embedding sum and subword count. The sum for each distinct word is computed once."""
        word_sums = group_sums(
            sum(embeddings.take(row, axis=0) for row in self.buckets), self.offsets
        )
        counts = group_sums(
            group_sums((self.buckets > 0).sum(axis=0), self.offsets)[self.words],
            self.text_offsets,
        )
        return group_sums(word_sums.take(self.words, axis=0), self.text_offsets), counts

    def passages(
        self, text_idx: np.ndarray, rng: Generator
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample one passage from each given text. Return the concatenated buckets and the count per passage."""
        word_counts = np.diff(self.text_offsets)[text_idx]
        lengths = np.minimum(
            (_MAX_PASSAGE_LENGTH ** rng.random(len(text_idx))).astype(int), word_counts
        )
        passage_idx, position = group_member_indices(lengths)
        words = self.words[
            (self.text_offsets[text_idx] + rng.integers(word_counts - lengths + 1))[
                passage_idx
            ]
            + position
        ]
        word_idx, position = group_member_indices(
            self.offsets[words + 1] - self.offsets[words]
        )
        buckets = self.buckets[:, self.offsets[words][word_idx] + position].T
        return buckets[buckets > 0], np.bincount(
            passage_idx[word_idx], (buckets > 0).sum(axis=1)
        ).astype(int)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


class LanguageModel:
    """Embeddings, softmax weights and calibration parameters, fitted to a table with `text` and `label` columns."""

    def __init__(
        self, examples: pa.Table, settings: TrainingConfig = TrainingConfig()
    ) -> None:
        encoded_labels = examples["label"].combine_chunks().dictionary_encode()
        rng = np.random.default_rng(settings.seed)
        self.languages = encoded_labels.dictionary.to_pylist() or [UNDETERMINED]
        # Unseen subwords keep a zero embedding, which dilutes the evidence for every language.
        self._embeddings = np.zeros((2**_BUCKET_BITS + 1, _DIMENSIONS), np.float32)
        self._weights = rng.normal(size=(_DIMENSIONS, len(self.languages)))
        self._sharpness = 1.0
        self._growth = 0.0
        self._longest = 1
        self.min_score = 1.0
        subwords = _SubwordFeatures(examples["text"].combine_chunks())
        labels = encoded_labels.indices.to_numpy()
        nonempty_idx = np.flatnonzero(np.diff(subwords.text_offsets))
        if nonempty_idx.size:
            nonempty_idx = nonempty_idx[np.argsort(labels[nonempty_idx], kind="stable")]
            is_holdout = (
                group_member_indices(np.bincount(labels[nonempty_idx]))[1] % 8 == 7
            )
            self._descend(subwords, labels, nonempty_idx[~is_holdout], settings, rng)
            calibration_idx = rng.choice(
                nonempty_idx[is_holdout] if is_holdout.any() else nonempty_idx,
                _CALIBRATION_PASSAGES,
            )
            self._calibrate(
                *subwords.passages(calibration_idx, rng),
                labels[calibration_idx],
                settings.precision
            )

    def _means(self, buckets: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return (
            group_sums(self._embeddings.take(buckets, axis=0), sizes_to_offsets(counts))
            / counts[:, None]
        )

    def _descend(
        self,
        subwords: _SubwordFeatures,
        labels: np.ndarray,
        train_idx: np.ndarray,
        settings: TrainingConfig,
        rng: Generator,
    ) -> None:
        """Minimise cross-entropy with mini-batch SGD, decaying the learning rate linearly to zero."""
        for learning_rate in np.linspace(
            settings.learning_rate, 0, settings.steps_per_language * len(self.languages)
        ):
            batch = rng.choice(train_idx, _PASSAGES_PER_STEP)
            buckets, counts = subwords.passages(batch, rng)
            means = self._means(buckets, counts)
            errors = _softmax(means @ self._weights)
            errors[np.arange(len(batch)), labels[batch]] -= 1
            updates = (
                -learning_rate * errors @ self._weights.T / counts[:, None]
            ).astype(np.float32)
            for dimension, update in enumerate(updates.T):
                np.add.at(
                    self._embeddings[:, dimension], buckets, np.repeat(update, counts)
                )
            self._weights -= learning_rate * means.T @ errors / np.sqrt(len(batch))

    def _probabilities(
        self, means: np.ndarray, counts: np.ndarray, scale: float, exponent: float
    ) -> np.ndarray:
        """Return class probabilities. Confidence grows with subword count, up to the longest calibration passage."""
        inverse_temperature = scale * np.minimum(counts, self._longest) ** exponent
        return _softmax(
            np.einsum("td,dl->tl", means, self._weights) * inverse_temperature[:, None]
        )

    def _calibrate(
        self,
        buckets: np.ndarray,
        counts: np.ndarray,
        labels: np.ndarray,
        precision: float,
    ) -> None:
        """Fit the temperature by maximum likelihood, then pick the lowest score threshold that meets `precision`."""
        means, self._longest = self._means(buckets, counts), counts.max()

        def log_likelihood(scaling: tuple[float, float]) -> float:
            return np.log(
                self._probabilities(means, counts, *scaling)[
                    np.arange(len(labels)), labels
                ]
                + 1e-12
            ).sum()

        self._sharpness, self._growth = max(
            product(np.geomspace(0.02, 4, 24), (0, 0.25, 0.5, 0.75)), key=log_likelihood
        )
        probabilities = self._probabilities(
            means, counts, self._sharpness, self._growth
        )
        order = np.argsort(-probabilities.max(axis=1))
        cumulative_correct = np.cumsum((probabilities.argmax(axis=1) == labels)[order])
        accepted = order[cumulative_correct >= precision * np.arange(1, len(order) + 1)]
        self.min_score = max(probabilities[accepted].max(axis=1).min(initial=1.0), 0.5)

    def predict(self, texts: pa.Array) -> dict:
        """Return `lang_pred`, `score` and `rejected` for each non-null text."""
        sums = np.zeros((len(texts), _DIMENSIONS))
        counts = np.zeros(len(texts), np.int64)
        for chunk in iter_text_chunks(texts):
            chunk_sums, chunk_counts = _SubwordFeatures(chunk.texts).summed_embeddings(
                self._embeddings
            )
            sums[chunk.rows] += chunk_sums
            counts[chunk.rows] += chunk_counts
        probabilities = self._probabilities(
            sums / np.maximum(counts, 1)[:, None], counts, self._sharpness, self._growth
        )
        has_prediction = (counts > 0) & (self.languages != [UNDETERMINED])
        best_idx = np.where(has_prediction, probabilities.argmax(axis=1) + 1, 0)
        scores = probabilities.max(axis=1) * has_prediction
        languages = pa.array([UNDETERMINED, *self.languages])
        return {
            "lang_pred": languages.take(best_idx),
            "score": scores,
            "rejected": scores < self.min_score,
        }


def train_language_model(
    docs: DataFrame,
    text: str = "text",
    language: str = "lang",
    settings: TrainingConfig = TrainingConfig(),
) -> LanguageModel:
    """Train a model on a sample balanced across languages, within the size limits in `settings`.

    Rows with no language label or no letters are ignored, and duplicate rows count once.
    """
    examples = docs.select(
        sanitize_text(text).alias("text"), F.col(language).cast("string").alias("label")
    )
    sampled = balanced_sample(examples, "text", settings.max_rows)
    return LanguageModel(
        training_sample(sampled, settings.max_rows, settings.max_bytes), settings
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add or replace the `lang_pred`, `score` (the predicted probability) and `rejected` columns.

    Rejected rows still report the most likely language; ties go to the one the model lists first. Null texts, texts
    without letters, and all texts if the model had no training examples, get `und` with score 0 and are rejected.
    Each row is classified independently on its full text, so duplicates are preserved and empty input gives empty output.
    """
    broadcast_model = broadcast(docs.sparkSession, model)
    schema = "lang_pred string, score double, rejected boolean"
    return with_struct_fields(
        docs,
        map_chunks(
            lambda texts: broadcast_model.value.predict(texts),
            sanitize_text(text),
            schema,
        ),
    )
