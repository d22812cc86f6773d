"""A toxicity classifier that uses counterfactual logit pairing to reduce identity-term bias (after Garg et al., 2019).

The model is a sparse logistic regression over words and word stems. Each labelled sentence that contains an
identity term is paired with copies that substitute other terms, and any score difference is penalised. The model
is trained on a bounded sample and then broadcast, so the corpus is scored in one scan without a shuffle.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import islice, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import HashSet, distinct_pairs, mix64
from skyledger.llm.batches import broadcast, map_chunks, iter_chunks
from skyledger.llm.corpus import (
    balanced_sample,
    training_sample,
    sanitize_text,
    with_struct_fields,
)
from skyledger.llm.stretches import iter_text_chunks
from skyledger.llm.words import Words, split_unicode_words
from skyledger.plans.scratch import materialize

# Lower-case identity terms. Terms on the same line can be substituted for each other.
IDENTITY_TERMS = (
    "gay lesbian bisexual queer transgender trans straight heterosexual homosexual",
    "muslim christian jewish hindu buddhist sikh catholic atheist",
    "muslims christians jews hindus buddhists sikhs catholics atheists",
    "black white asian african european arab latino hispanic indian chinese mexican american",
    "women men girls boys gays lesbians immigrants refugees foreigners",
    "woman man girl boy immigrant refugee foreigner",
    "female male nonbinary deaf blind disabled autistic elderly young",
)

# Prefix lengths, in bytes, used as word stems.
STEM_BYTES = (5, 6, 7)

# Length normalization: a feature's value is 0.5 at one occurrence per this many words, after adding this
# many words to the text length for smoothing.
_WORDS_PER_OCCURRENCE = 200

THRESHOLD = 0.5

_SENTENCE_END = re.compile(r"[.!?\n]+")


@dataclass(frozen=True)
class TrainingConfig:
    """Sample size limits and training hyperparameters."""

    max_rows: int = 12_000
    max_bytes: int = 32 << 20
    # Training uses the features most strongly associated with the label.
    max_features: int = 1000
    identity_terms: Sequence[str] = IDENTITY_TERMS
    max_swaps: int = 50_000
    # Penalty on the squared log-odds difference of a counterfactual pair, relative to the loss of one example.
    counterfactual_weight: float = 4.0
    lasso: float = 0.03
    ridge: float = 0.001
    steps: int = 400


def _features(words: Words) -> Iterator[np.ndarray]:
    """Yield an array of per-word hashes for each feature type."""
    yield words.hashes()
    prefixes = words.heads()
    for size in STEM_BYTES:
        yield mix64(prefixes & np.uint64(256**size - 1))


class _SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a column vector."""
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        """Multiply the transposed matrix by a column vector."""
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])


def _build_feature_matrix(texts: pa.Array, features: HashSet) -> _SparseMatrix:
    """Build a text-by-feature matrix of saturating, length-normalized term frequencies between 0 and 1."""
    chunk_counts = [np.zeros((2, 0), int)]
    lengths = np.zeros(len(texts), int)
    width = max(len(features.hashes), 1)
    for chunk in iter_text_chunks(texts):
        words = split_unicode_words(chunk.texts)
        word_idx, feature_idx = np.hstack(
            [features.find(hashes) for hashes in _features(words)]
        )
        chunk_counts.append(
            np.unique(
                (chunk.rows.start + words.text_of(word_idx)) * width + feature_idx,
                return_counts=True,
            )
        )
        lengths[chunk.rows] += words.counts
    cells, counts = np.hstack(chunk_counts)
    unique_cells, inverse = np.unique(cells, return_inverse=True)
    (text_idx, feature_idx), term_freqs = np.divmod(unique_cells, width), np.bincount(
        inverse, counts
    )
    values = term_freqs / (term_freqs + 1 + lengths[text_idx] / _WORDS_PER_OCCURRENCE)
    return _SparseMatrix(
        text_idx, feature_idx, values, (len(texts), len(features.hashes))
    )


def _iter_document_frequencies(
    texts: pa.Array, mask: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield feature hashes and document frequencies for the texts selected by `mask`, one chunk at a time."""
    for chunk in iter_chunks(texts):
        words = split_unicode_words(chunk.filter(mask[: len(chunk)]))
        mask = mask[len(chunk) :]
        text_idx = np.tile(
            np.repeat(np.arange(len(words.counts)), words.counts), 1 + len(STEM_BYTES)
        )
        yield np.unique(
            distinct_pairs(text_idx, np.concatenate(list(_features(words))))[1],
            return_counts=True,
        )


def _select_features(texts: pa.Array, labels: np.ndarray, limit: int) -> np.ndarray:
    """Select the features most significantly overrepresented in toxic texts."""
    toxic_counts = list(_iter_document_frequencies(texts, labels == 1))
    features = np.unique(
        np.concatenate(
            [np.zeros(0, np.uint64), *(hashes for hashes, _ in toxic_counts)]
        )
    )
    feature_set = HashSet(features)

    def sum_frequencies(
        chunk_counts: Iterable[tuple[np.ndarray, np.ndarray]],
    ) -> np.ndarray:
        sums = np.zeros(len(features), int)
        for hashes, counts in chunk_counts:
            hash_idx, feature_idx = feature_set.find(hashes)
            sums[feature_idx] += counts[hash_idx]
        return sums

    toxic_freqs = sum_frequencies(toxic_counts)
    total_freqs = toxic_freqs + sum_frequencies(
        _iter_document_frequencies(texts, labels == 0)
    )
    prior = (labels.sum() + 1) / (len(labels) + 2)
    rate = toxic_freqs / (total_freqs + 1)
    log_likelihood_ratio = total_freqs * (
        rate * np.log(rate / prior) + (1 - rate) * np.log((1 - rate) / (1 - prior))
    )
    return features[rate > prior][
        np.argsort(-log_likelihood_ratio[rate > prior], kind="stable")[:limit]
    ]


def generate_counterfactuals(
    texts: pa.Array, identity_terms: Sequence[str], limit: int
) -> tuple[pa.Array, pa.Array]:
    """Generate up to `limit` pairs of an original sentence and a copy with its identity terms swapped.

    Swaps are assigned round-robin, so every sentence gets one before any gets a second.
    """
    term_groups = {
        term: terms for terms in map(str.split, identity_terms) for term in terms
    }
    pattern = re.compile(rf"\b(?:{'|'.join(map(re.escape, term_groups))})\b")
    matched = (
        texts.filter(pc.match_substring_regex(texts, pattern.pattern, ignore_case=True))
        if term_groups
        else texts[:0]
    )
    sentences = [
        part
        for text in matched.to_pylist()
        for part in _SENTENCE_END.split(text.lower())
    ]
    sentences = list(filter(pattern.search, dict.fromkeys(sentences)))

    def swap_terms(sentence: str, offset: int) -> str:
        def get_replacement(match: re.Match) -> str:
            alternatives = [
                term for term in term_groups[match[0]] if term != match[0]
            ] or [match[0]]
            return alternatives[offset % len(alternatives)]

        return pattern.sub(get_replacement, sentence)

    offsets = range(max(map(len, term_groups.values()), default=1) - 1)
    swaps = list(islice(product(offsets, enumerate(sentences)), limit))
    originals = pa.array([sentence for _, (_, sentence) in swaps], pa.string())
    return originals, pa.array(
        [swap_terms(sentence, offset + i) for offset, (i, sentence) in swaps],
        pa.string(),
    )


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _fit(
    features: _SparseMatrix,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    deltas: _SparseMatrix,
    settings: TrainingConfig,
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and a bias by accelerated projected gradient descent.

    `deltas` holds the feature differences of the counterfactual pairs.
    """

    def curvature(
        matrix: _SparseMatrix, row_weights: np.ndarray | float, bias: float
    ) -> np.ndarray:
        abs_matrix = matrix._replace(values=np.abs(matrix.values))
        return abs_matrix.transposed_times(
            row_weights * (abs_matrix.times(np.ones(matrix.shape[1])) + bias)
        )

    # Each coordinate's step size is the inverse of a bound on the loss curvature, which keeps updates stable.
    bounds = (
        curvature(features, sample_weights / 4, 1)
        + curvature(deltas, settings.counterfactual_weight, 0)
        + settings.ridge
    )
    bounds = np.append(
        bounds,
        1 + sample_weights @ (features.times(np.ones(features.shape[1])) + 1) / 4,
    )
    params = np.append(
        np.zeros(features.shape[1]),
        np.log((sample_weights @ labels + 0.5) / (sample_weights @ (1 - labels) + 1)),
    )
    lookahead = params
    for step in range(settings.steps):
        weights, bias = lookahead[:-1], lookahead[-1]
        errors = sample_weights * (_logistic(features.times(weights) + bias) - labels)
        gradient = (
            features.transposed_times(errors)
            + settings.lasso
            + settings.ridge * weights
        )
        gradient += settings.counterfactual_weight * deltas.transposed_times(
            deltas.times(weights)
        )
        next_params = lookahead - np.append(gradient, errors.sum()) / bounds
        np.maximum(next_params[:-1], 0, out=next_params[:-1])
        lookahead = next_params + step / (step + 3) * (next_params - params)
        params = next_params
    return params[:-1], params[-1]


class ToxicityModel:
    """A classifier trained on a table of `text` and `label`. `toxic_rate` reweights classes to correct sampling bias."""

    def __init__(
        self,
        examples: pa.Table,
        settings: TrainingConfig = TrainingConfig(),
        toxic_rate: float | None = None,
    ) -> None:
        texts = examples["text"].combine_chunks()
        labels = examples["label"].to_numpy()
        originals, counterfactuals = generate_counterfactuals(
            texts, settings.identity_terms, settings.max_swaps
        )
        features = HashSet(
            np.sort(_select_features(texts, labels, settings.max_features))
        )
        before = _build_feature_matrix(originals, features)
        after = _build_feature_matrix(counterfactuals, features)
        deltas = _SparseMatrix(
            *map(np.append, before[:3], after._replace(values=-after.values)[:3]),
            before.shape,
        )
        sample_weights = np.ones(len(labels))
        if toxic_rate is not None:
            sample_weights = (
                np.where(labels, toxic_rate, 1 - toxic_rate)
                * len(labels)
                / np.bincount(labels)[labels]
            )
        weights, self._bias = _fit(
            _build_feature_matrix(texts, features),
            labels,
            sample_weights,
            deltas,
            settings,
        )
        self._features = HashSet(features.hashes[weights > 0])
        self._weights = weights[weights > 0]

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each non-null text is toxic."""
        return _logistic(
            _build_feature_matrix(texts, self._features).times(self._weights)
            + self._bias
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    settings: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train a model on a sample of the documents labelled 0 or 1 in `labels.toxic`, bounded by `settings`.

    Null IDs and other label values are ignored, duplicate rows count once, and a text with both labels counts
    towards both classes. A model trained without toxic examples never predicts toxicity.
    """
    valid_labels = labels.filter(F.col("toxic").try_cast("int").isin(0, 1))
    valid_labels = valid_labels.select(
        F.col(id_col).alias("id"), F.col("toxic").cast("int").alias("label")
    )
    valid_labels = materialize(
        valid_labels.distinct().join(
            docs.select(F.col(id_col).alias("id")).distinct(), "id"
        )
    )
    sampled_labels = (
        balanced_sample(valid_labels, "id", settings.max_rows)
        .orderBy(F.xxhash64("id"), "label")
        .limit(settings.max_rows)
    )
    examples = docs.select(
        F.col(id_col).alias("id"), sanitize_text(text_col).alias("text")
    ).join(F.broadcast(sampled_labels), "id")
    sample = training_sample(examples, settings.max_rows, settings.max_bytes)
    return ToxicityModel(sample, settings, valid_labels.agg(F.avg("label")).first()[0])


def _predict_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str) -> Column:
    broadcast_model = broadcast(docs.sparkSession, model)

    def predict_batch(texts: pa.Array) -> dict:
        scores = broadcast_model.value.score(texts)
        return {"score": scores, "predicted": (scores >= THRESHOLD).astype(np.int32)}

    return map_chunks(
        predict_batch, sanitize_text(text_col), "score double, predicted int"
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add `score` and `predicted` (1 if score >= 0.5) for each full text, replacing existing columns with these names.

    Null and empty texts get the model's minimum score. Rows are scored independently, so duplicate rows and
    nulls in other columns are preserved, and empty input produces empty output.
    """
    return with_struct_fields(docs, _predict_toxicity(docs, model, text_col))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Filter out rows that `score_toxicity` predicts to be toxic, leaving the rest unchanged."""
    return docs.filter(_predict_toxicity(docs, model, text_col)["predicted"] == 0)
