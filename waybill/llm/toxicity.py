"""Toxicity scoring with a positive-unlabelled (PU) classifier.

Moderation labels toxic documents but rarely clean ones. Given the class prior (the fraction of toxic documents),
the loss on clean text can still be estimated as the loss on all text minus the contribution of toxic text. A
flexible model can overfit and drive that estimate below zero, so training reverses its gradient when that happens
(Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator", 2017).

The features are *cue terms*: words and stems that are far more frequent in confirmed documents than in the corpus.
"""

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.llm.arrays import GOLDEN_GAMMA, Ragged, hash_spans
from waybill.llm.documents import draw_sample
from waybill.llm.sparse import SPARSE_ROW_TYPE, SparseRows, document_frequencies
from waybill.llm.text import SPACE, chunked_udf, normalize_letters
from waybill.sources.scratch import Scratch

STEM_LENGTHS = range(3, 9)

# Feature selection thresholds: a term's log-likelihood ratio against chance, and its estimated precision.
MIN_EVIDENCE = 4.0
MIN_PRECISION = 0.5

# Log-likelihood ratio at which a term's certainty is half its estimated precision.
_HALF_CERTAINTY_EVIDENCE = 15.0

# L1 penalty per unit of weight, as a fraction of the cost of one false negative.
_L1 = 0.02
_STEPS, _RATE = 400, 0.1


@dataclass(frozen=True)
class Vocabulary:
    """Terms indexed by 64-bit hash, each with a certainty between 0 and 1."""

    terms: pd.Index
    certainty: np.ndarray

    def __len__(self) -> int:
        return len(self.terms)

    def features(self, texts: pa.Array) -> SparseRows:
        """Build sparse features that interpolate between term presence and term density, weighted by certainty.

        A term with certainty 1 has value 1 regardless of text length. A low-certainty term may occur by chance, so
        it is weighted by density: log-scaled term frequency over the square root of the text length, normalized
        to 1 for one occurrence in fifty words.
        """
        rows, terms, word_counts = _extract_terms(texts)
        term_indices = self.terms.get_indexer(terms)
        counts = SparseRows.counting(
            rows[term_indices >= 0],
            term_indices[term_indices >= 0],
            len(texts),
            len(self),
        )
        density = (1 + np.log(counts.values)) / np.repeat(
            np.sqrt((word_counts + 50) / 100), counts.columns.lengths
        )
        certainty = self.certainty[counts.columns.values]
        return SparseRows(
            counts.columns, (certainty + (1 - certainty) * density).astype(np.float32)
        )


@dataclass(frozen=True)
class ToxicityModel:
    cues: Vocabulary
    weights: np.ndarray
    bias: float

    def predict(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            _sigmoid(self.cues.features(texts).times(self.weights) + self.bias)
        )


def train_toxicity_model(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    max_examples: int = 50_000,
    max_terms: int = 250_000,
) -> ToxicityModel:
    """Train a classifier on ``docs``, given the ``confirmed`` toxic ``doc_id``s and the toxic fraction ``prior``.

    Training samples up to ``max_examples`` documents from each of the positive and unlabelled sets. Cue terms
    are selected from the ``max_terms`` most frequent terms in the positive sample, using their corpus-wide
    document frequencies. Null, unknown and duplicate ids in ``confirmed`` are ignored. With no positive
    examples, the model classifies nothing as toxic.
    """
    if not 0 <= prior <= 1:
        raise ValueError("prior must lie between 0 and 1")
    docs = docs.select("doc_id", "text")
    positive_ids = (
        confirmed.select("doc_id").distinct().join(docs, "doc_id", "left_semi")
    )
    sampled_ids = F.broadcast(
        positive_ids.orderBy(F.xxhash64("doc_id")).limit(max_examples)
    )
    with Scratch(docs.sparkSession, "toxicity") as scratch:
        positives = scratch.stage(docs.join(sampled_ids, "doc_id", "left_semi"))
        candidates, positive_freqs = _find_frequent_terms(positives, max_terms)
        corpus_freqs, num_docs = document_frequencies(
            docs, _sanitize_text(), candidates.features, len(candidates)
        )
        cues = _select_cue_terms(
            candidates,
            positive_freqs,
            corpus_freqs * positives.count() / max(num_docs, 1),
            prior,
        )

        features = chunked_udf(
            lambda texts: cues.features(texts).to_arrow(), SPARSE_ROW_TYPE
        )(_sanitize_text())
        positive, unlabelled = (
            SparseRows.of_arrow(
                draw_sample(df, fraction, max_examples, {"cues": features}).toArrow()[
                    "cues"
                ]
            )
            for df, fraction in (
                (positives, 1.0),
                (docs, max_examples / max(num_docs, 1)),
            )
        )
    return ToxicityModel(
        cues, *fit_non_negative_pu(positive, unlabelled, prior, len(cues))
    )


def toxicity_score(model: ToxicityModel) -> Column:
    """Return the toxicity score of the full ``text``, from 0 to 1, with a decision threshold of 0.5.

    Null or empty text gets the minimum score, the same as text with no cue terms. Rows are scored
    independently, so duplicate rows get the same score and no shuffle is needed.
    """
    return chunked_udf(model.predict, "double")(_sanitize_text())


def fit_non_negative_pu(
    positive: SparseRows, unlabelled: SparseRows, prior: float, num_features: int
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and a bias with Adam, minimising the non-negative PU risk under sigmoid loss.

    The risk is ``prior * (1 - recall) + max(0, flag_rate - prior * recall)``, where ``recall`` is the mean
    score of the positive rows and ``flag_rate`` is the mean score of the unlabelled rows.
    """
    params = np.append(np.zeros(num_features), math.log(min(max(prior, 1e-3), 0.5)))
    mean, variance = np.zeros((2, num_features + 1))
    for step in range(1, _STEPS + 1 if len(positive) and len(unlabelled) else 0):
        recall, recall_gradient = _mean_score(positive, params)
        flag_rate, flag_rate_gradient = _mean_score(unlabelled, params)
        clean_risk_gradient = flag_rate_gradient - prior * recall_gradient
        if flag_rate - prior * recall >= 0:
            gradient = clean_risk_gradient - prior * recall_gradient
        else:
            gradient = -clean_risk_gradient
        gradient[:-1] += _L1 * prior / len(positive)

        mean += 0.1 * (gradient - mean)
        variance += 0.01 * (gradient**2 - variance)
        learning_rate = _RATE * (1 - step / _STEPS)
        params -= (
            learning_rate
            * mean
            / (1 - 0.9**step)
            / (np.sqrt(variance / (1 - 0.99**step)) + 1e-12)
        )
        np.maximum(params[:-1], 0, out=params[:-1])
    return params[:-1], float(params[-1])


def _mean_score(features: SparseRows, params: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the mean predicted score and its gradient with respect to ``params``."""
    scores = _sigmoid(features.times(params[:-1]) + params[-1])
    logit_gradients = scores * (1 - scores) / len(features)
    return scores.mean(), np.append(
        features.transposed_times(logit_gradients, len(params) - 1),
        logit_gradients.sum(),
    )


def _find_frequent_terms(
    docs: DataFrame, max_terms: int
) -> tuple[Vocabulary, np.ndarray]:
    """Return the most frequent terms that occur in at least two documents, and their document frequencies."""
    terms = chunked_udf(_extract_term_lists, "array<bigint>")(_sanitize_text())
    doc_freqs = (
        docs.select(F.explode(F.array_distinct(terms)).alias("term"))
        .groupBy("term")
        .count()
    )
    top_terms = (
        doc_freqs.where(F.col("count") > 1)
        .orderBy(F.desc("count"), "term")
        .limit(max_terms)
        .toArrow()
    )
    return (
        Vocabulary(pd.Index(top_terms["term"].to_numpy()), np.zeros(len(top_terms))),
        top_terms["count"].to_numpy(),
    )


def _select_cue_terms(
    candidates: Vocabulary, observed: np.ndarray, expected: np.ndarray, prior: float
) -> Vocabulary:
    """Select the terms that occur in far more positive documents than expected by chance."""
    llr = observed * np.log(observed / expected) - (observed - expected)
    precision = np.minimum(prior * observed / expected, 1)
    is_cue = (llr >= MIN_EVIDENCE) & (precision >= max(MIN_PRECISION, prior))
    return Vocabulary(
        candidates.terms[is_cue],
        (precision * llr / (llr + _HALF_CERTAINTY_EVIDENCE))[is_cue],
    )


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index and hash of every word and stem (proper prefix), plus each row's word count."""
    characters = normalize_letters(texts)
    starts, lengths, offsets = characters.runs(characters.values != SPACE)
    rows = Ragged(starts, offsets).row_numbers()
    term_batches = [(rows, hash_spans(characters.values, starts, lengths))]
    stem_hashes = np.zeros(len(starts), np.uint64)
    for length in range(1, STEM_LENGTHS.stop):
        word_indices = np.flatnonzero(lengths > length)
        starts = starts[word_indices]
        lengths = lengths[word_indices]
        rows = rows[word_indices]
        stem_hashes = (
            stem_hashes[word_indices] + characters.values[starts + length - 1]
        ) * GOLDEN_GAMMA
        if length in STEM_LENGTHS:
            term_batches.append((rows, stem_hashes))
    rows, terms = map(np.concatenate, zip(*term_batches))
    return rows, terms.view(np.int64), np.diff(offsets)


def _extract_term_lists(texts: pa.Array) -> pa.Array:
    rows, terms, _ = _extract_terms(texts)
    row_order = np.argsort(rows, kind="stable")
    return Ragged(
        terms[row_order], np.searchsorted(rows[row_order], np.arange(len(texts) + 1))
    ).to_lists()


def _sanitize_text() -> Column:
    return F.make_valid_utf8("text")


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
