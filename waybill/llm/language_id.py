"""Language identification from character n-grams.

The model is a multinomial logistic regression on hashed TF-IDF features. It is trained with FTRL-Proximal
(McMahan et al., "Ad Click Prediction: a View from the Trenches", 2013), whose L1 penalty leaves most weights
at exactly zero. Probabilities are then calibrated by temperature scaling on a holdout set.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.llm.arrays import Ragged
from waybill.llm.documents import draw_sample, with_struct_fields
from waybill.llm.sparse import SPARSE_ROW_TYPE, SparseRows, document_frequencies
from waybill.llm.text import SPACE, chunked_udf, normalize_letters, make_struct_array

UNDETERMINED = "und"
MAX_LANGUAGES = 256
MAX_NGRAM = 4
FEATURE_BITS = 17
FEATURES = 1 << FEATURE_BITS

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CALIBRATE_EVERY = 5
_TEMPERATURES = np.geomspace(0.05, 20, 241)


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL hyperparameters. The per-coordinate learning rate is ``rate / (smoothing + norm of past gradients)``."""

    rate: float = 1.0
    smoothing: float = 0.05
    l1: float = 0.02
    l2: float = 0.01
    epochs: int = 3
    batch_size: int = 16

    def fit(
        self, examples: SparseRows, labels: np.ndarray, n_classes: int
    ) -> np.ndarray:
        """Fit and return one row of weights per class. Each step updates only the features present in its batch."""
        linear_terms, squared_grads = np.zeros((2, n_classes, FEATURES), np.float32)
        rng = np.random.default_rng(0)
        order = np.concatenate(
            [rng.permutation(len(examples)) for _ in range(self.epochs)]
        )
        for start in range(0, len(order), self.batch_size):
            batch_indices = order[start : start + self.batch_size]
            batch = examples.take(batch_indices)
            active_features, columns = np.unique(
                batch.columns.values, return_inverse=True
            )
            batch = SparseRows(Ragged(columns, batch.columns.offsets), batch.values)
            old_sum_sq = squared_grads[:, active_features]
            weights = self._weights(linear_terms[:, active_features], old_sum_sq)

            errors = np.exp(_log_softmax(_logits(batch, weights)))
            errors[labels[batch_indices], np.arange(len(batch_indices))] -= 1
            gradient = np.array(
                [batch.transposed_times(row, len(active_features)) for row in errors]
            )
            squared_grads[:, active_features] = new_sum_sq = old_sum_sq + gradient**2
            linear_terms[:, active_features] += (
                gradient
                - (np.sqrt(new_sum_sq) - np.sqrt(old_sum_sq)) / self.rate * weights
            )
        return self._weights(linear_terms, squared_grads)

    def _weights(
        self, linear_terms: np.ndarray, squared_grads: np.ndarray
    ) -> np.ndarray:
        """Return the weights that minimise the cumulative linearised loss plus the elastic-net penalty."""
        soft_thresholded = np.sign(linear_terms) * np.maximum(
            np.abs(linear_terms) - self.l1, 0
        )
        return -soft_thresholded / (
            (self.smoothing + np.sqrt(squared_grads)) / self.rate + self.l2
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier with ``FEATURES`` weights per language, regardless of corpus size."""

    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, texts: pa.Array) -> pa.Array:
        features = _tf_idf(_count_ngrams(texts), self.idf)
        probs = np.zeros((1 + len(self.languages), len(features)))
        if self.languages:
            language_probs = np.exp(
                _log_softmax(_logits(features, self.weights) / self.temperature)
            )
            probs[1:] = language_probs * (features.columns.lengths > 0)
        labels = pa.array([UNDETERMINED, *self.languages])
        return make_struct_array(
            lang_pred=labels.take(probs.argmax(axis=0)), lang_score=probs.max(axis=0)
        )


def train_language_model(
    docs: DataFrame, max_examples: int = 4_000, config: FtrlConfig = FtrlConfig()
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``.

    Rows with a null language or no letters are excluded. Duplicate rows are not removed.

    Document frequencies are computed over all remaining rows. The weights are fitted on a sample of at most
    ``max_examples`` untruncated texts, half of which is allocated equally across languages so that rare ones
    are represented. With no training examples, the model has no languages.
    """
    labelled = docs.select("doc_id", "text", "lang").where(
        F.isnotnull("lang") & _has_letter()
    )
    lang_counts = dict(labelled.groupBy("lang").count().head(MAX_LANGUAGES + 1))
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    frequencies, n_docs = document_frequencies(
        labelled, _sanitize_text(), _count_ngrams, FEATURES
    )
    idf = (1 + np.log((1 + n_docs) / (1 + frequencies))).astype(np.float32)

    fractions = {
        lang: max_examples / 2 * (1 / n_docs + 1 / (len(lang_counts) * count))
        for lang, count in lang_counts.items()
    }
    fraction = F.create_map(
        *(F.lit(value) for entry in fractions.items() for value in entry)
    )[F.col("lang")]
    ngram_counts = chunked_udf(
        lambda texts: _count_ngrams(texts).to_arrow(), SPARSE_ROW_TYPE
    )(_sanitize_text())
    columns = {"lang": F.col("lang"), "counts": ngram_counts}
    sample = draw_sample(
        labelled, fraction if fractions else 0.0, max_examples, columns
    ).toArrow()

    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    examples = _tf_idf(SparseRows.of_arrow(sample["counts"]), idf)
    is_holdout = np.zeros(len(labels), bool)
    for label in range(len(languages)):
        is_holdout[
            np.flatnonzero(labels == label)[_CALIBRATE_EVERY - 1 :: _CALIBRATE_EVERY]
        ] = True
    weights = config.fit(
        examples.take(~is_holdout), labels[~is_holdout], len(languages)
    )
    temperature = fit_temperature(
        _logits(examples.take(is_holdout), weights), labels[is_holdout]
    )
    return LanguageModel(tuple(languages), idf, weights, temperature)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of each row's full text, and its probability ``lang_score``.

    Texts that are null or have no letters get ``und`` and 0, as do all texts if the model has no languages.
    Ties go to the language that sorts first. Rows are scored independently, so no shuffle is needed.
    """
    return with_struct_fields(
        docs,
        chunked_udf(model.predict, "struct<lang_pred: string, lang_score: double>")(
            _sanitize_text()
        ),
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises cross-entropy for ``logits`` (classes by examples), or 1 if empty.

    Labels are smoothed with one pseudo-count per class to avoid overconfidence on a perfectly classified sample.
    """
    if not len(labels):
        return 1.0
    targets = np.ones_like(logits)
    targets[labels, np.arange(len(labels))] += len(labels)
    return float(
        min(
            _TEMPERATURES,
            key=lambda temperature: -(
                targets * _log_softmax(logits / temperature)
            ).sum(),
        )
    )


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _sanitize_text() -> Column:
    return F.when(_has_letter(), F.make_valid_utf8("text"))


def _count_ngrams(texts: pa.Array) -> SparseRows:
    """Count hashed n-grams of letters and single spaces. Two spaces separate texts, so no n-gram spans two texts."""
    characters = normalize_letters(texts)
    code_points = characters.values
    row_ids = characters.row_numbers(np.uint32)
    hashes = code_points * _HASH_MULTIPLIER
    is_valid = code_points != SPACE
    rows, features = [], []
    for length in range(1, MAX_NGRAM + 1):
        rows.append(row_ids[: len(hashes)][is_valid])
        features.append(hashes[is_valid] >> (32 - FEATURE_BITS))
        hashes = (hashes[:-1] ^ code_points[length:]) * _HASH_MULTIPLIER
        is_valid = (
            is_valid[:-1] | is_valid[1:]
            if length == 1
            else is_valid[:-1] & is_valid[1:]
        )
    return SparseRows.counting(
        np.concatenate(rows), np.concatenate(features), len(texts), FEATURES
    )


def _tf_idf(counts: SparseRows, idf: np.ndarray) -> SparseRows:
    """Return L2-normalised TF-IDF rows with sublinear term frequencies."""
    values = (1 + np.log(counts.values)) * idf.take(counts.columns.values)
    values /= np.repeat(
        np.sqrt(counts.row_sums(values**2)).astype(np.float32), counts.columns.lengths
    )
    return SparseRows(counts.columns, values)


def _logits(features: SparseRows, weights: np.ndarray) -> np.ndarray:
    return np.array([features.times(class_weights) for class_weights in weights])


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=0)
    return shifted - np.log(np.exp(shifted).sum(axis=0))
