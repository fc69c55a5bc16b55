"""Toxicity classification with multiple-instance learning: a document is toxic if any of its sentences is."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlake.llm.arrays import (
    lengths_to_bounds,
    byte_strings,
    list_array,
    parent_indices,
    reduce_segments,
    run_start_mask,
    string_bytes,
    struct_array,
)
from chatterlake.llm.sampling import Sample, draw_sample, text_reference
from chatterlake.llm.tasks import map_texts, iter_text_slices
from chatterlake.llm.words import build_byte_class, split_unicode_words, find_byte_runs
from chatterlake.operators.joins import skew_join

# Prefix lengths for approximate stemming, since inflected forms of a word share a prefix.
STEM_BYTES = (4, 6, 8)
# Prior log-odds that a sentence is toxic.
PRIOR_BIAS = -7.0
# Only features above MIN_WEIGHT after the first fit are refitted, with the L1 penalty scaled by RELAXED_PENALTY.
MIN_WEIGHT = 1.0
RELAXED_PENALTY = 0.2

_TRAINING_SLICE_BYTES = 256 << 10
_SENTENCE_END = build_byte_class(rb"[.!?\n]")
_OUTPUT_SCHEMA = (
    "score double, offending array<struct<start int, sentence string, score double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """Sentence-level logistic model: P(toxic) = sigmoid(`bias` + sum of the `weights` of its hashed `features`).

    A sentence with no known features has probability 0. Otherwise long documents would score high on length alone.
    """

    features: np.ndarray
    weights: np.ndarray
    bias: float


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 20_000,
    max_bytes: int = 32 << 20,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
) -> ToxicityModel:
    """Train a sentence-level model from document-level `labels` (1 = toxic, 0 = clean), joined on `key`.

    The model is fitted on a class-balanced sample of at most `max_rows` untruncated texts and `max_bytes` bytes,
    reweighted to the true class distribution. Null labels and labels with no matching document are ignored, and
    labels are deduplicated. If either class has no examples, the model classifies nothing as toxic.
    """
    references = documents.select(F.col(key).alias("id"), text_reference(text))
    doc_labels = labels.select(
        F.col(key).alias("id"), F.col(label).cast("boolean").alias("label")
    ).distinct()
    return fit_noisy_or(
        draw_sample(
            documents,
            text,
            skew_join(references, doc_labels, "id"),
            max_rows,
            max_bytes,
        )
    )


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    sentence_threshold: float = 0.5,
    *,
    text: str = "text",
) -> DataFrame:
    """Add `score`, the probability that at least one sentence is toxic, and the `offending` sentences.

    A sentence ends after a run of periods, exclamation marks, question marks or line feeds. `offending` lists the
    sentences that score at least `sentence_threshold`, each with its zero-based character offset in `start`.

    Null and empty texts score 0, as do texts of any length with no known features. Scoring is deterministic and
    texts are not truncated. Input columns are preserved, except that existing `score` and `offending` columns are
    overwritten. Empty input returns an empty DataFrame.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> pa.StructArray:
        sentences, bounds = split_sentences(texts)
        feature_counts, columns = _lookup_known_features(
            sentences, broadcast_model.value.features
        )
        logits = broadcast_model.value.bias + reduce_segments(
            broadcast_model.value.weights[columns], lengths_to_bounds(feature_counts)
        )
        # Convert to hazards, -log(1 - p), so that the noisy-OR becomes a sum.
        hazards = np.logaddexp(0, logits) * (feature_counts > 0)
        offending = np.flatnonzero(-np.expm1(-hazards) >= sentence_threshold)
        starts = lengths_to_bounds(pc.utf8_length(sentences).to_numpy())
        offending_structs = struct_array(
            start=(
                starts[offending] - starts[bounds[parent_indices(bounds)[offending]]]
            ).astype(np.int32),
            sentence=sentences.take(offending),
            score=-np.expm1(-hazards[offending]),
        )
        return struct_array(
            score=1 - np.exp(-reduce_segments(hazards, bounds)),
            offending=list_array(offending_structs, np.searchsorted(offending, bounds)),
        )

    return map_texts(documents, text, score_batch, _OUTPUT_SCHEMA)


def split_sentences(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into sentences without dropping characters, and return the sentences and per-text offsets."""
    data, offsets = string_bytes(texts)
    boundaries = np.union1d(offsets, find_byte_runs(data, _SENTENCE_END)[1])
    return byte_strings(data, boundaries, pa.string()), np.searchsorted(
        boundaries, offsets
    )


def extract_sentence_features(sentences: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return integer features for each word and its shorter stems, and the per-sentence offsets into them."""
    words = split_unicode_words(sentences)
    features = np.column_stack(
        [words.hashes(), *[words.prefixes(size) for size in STEM_BYTES]]
    )
    present = words.lengths[:, None] > (0, *STEM_BYTES)
    return features[present], lengths_to_bounds(present.sum(axis=1))[words.bounds]


def fit_noisy_or(sample: Sample, min_llr: float = 4.0) -> ToxicityModel:
    """Maximize the likelihood of the document labels, where P(toxic) = 1 - prod(1 - P(sentence is toxic)).

    Weights are non-negative so that benign words cannot offset toxic ones. An L1 penalty, higher for features with
    a lower log-likelihood ratio (LLR), lets toxic words explain away those that merely co-occur with them. It also
    shrinks the selected weights, so those are refitted with a smaller penalty (the relaxed lasso).
    """
    features, llr, log_odds = _select_candidate_features(
        sample.texts, sample.labels.astype(bool), min_llr
    )
    if not len(features):
        return ToxicityModel(features, np.zeros(0), PRIOR_BIAS)
    sentence_counts, feature_counts, columns = map(
        np.concatenate,
        zip(
            *[
                _build_sparse_features(texts, features)
                for texts in iter_text_slices(sample.texts, _TRAINING_SLICE_BYTES)
            ]
        ),
    )
    bounds = lengths_to_bounds(sentence_counts)
    rows = parent_indices(lengths_to_bounds(feature_counts))
    penalties = min_llr / llr

    weights, bias = _optimize_with_adam(
        sample, bounds, rows, columns, log_odds, PRIOR_BIAS, penalties
    )
    selected = weights > MIN_WEIGHT
    entry_mask = selected[columns]
    weights, bias = _optimize_with_adam(
        sample,
        bounds,
        rows[entry_mask],
        columns[entry_mask],
        weights * selected,
        bias,
        RELAXED_PENALTY * penalties,
    )
    return ToxicityModel(features[weights > 0], weights[weights > 0], bias)


def _optimize_with_adam(
    sample: Sample,
    bounds: np.ndarray,
    rows: np.ndarray,
    columns: np.ndarray,
    weights: np.ndarray,
    bias: float,
    penalties: np.ndarray,
    steps: int = 200,
    lr: float = 0.3,
) -> tuple[np.ndarray, float]:
    """Optimize `weights` and `bias` with Adam (Kingma and Ba, 2015), decaying the learning rate linearly to zero.

    `rows` and `columns` are the COO indices of the sparse sentence-by-feature matrix. `bounds` holds the sentence
    offsets of each document.
    """
    unique_rows, row_indices = np.unique(rows, return_inverse=True)
    doc_indices = np.searchsorted(bounds, unique_rows, "right") - 1
    is_toxic = sample.labels.astype(bool)
    sample_weights = sample.weights / sample.weights.min()

    def compute_gradient(weights: np.ndarray, bias: float) -> np.ndarray:
        hazards = np.logaddexp(0, bias + np.bincount(row_indices, weights[columns]))
        # The lower bound acts as a leak probability for toxic labels that no sentence explains.
        totals = np.clip(np.bincount(doc_indices, hazards, len(is_toxic)), 1e-4, 50)
        logit_grad = (sample_weights * np.where(is_toxic, -1 / np.expm1(totals), 1))[
            doc_indices
        ] * -np.expm1(-hazards)
        weight_grad = (
            np.bincount(columns, logit_grad[row_indices], len(weights)) + penalties
        )
        return np.append(weight_grad, logit_grad.sum() + bias - PRIOR_BIAS)

    params = np.append(weights, bias)
    moment1 = np.zeros_like(params)
    moment2 = np.zeros_like(params)
    for step in range(1, steps + 1):
        grad = compute_gradient(params[:-1], params[-1])
        moment1 = 0.9 * moment1 + 0.1 * grad
        moment2 = 0.99 * moment2 + 0.01 * grad**2
        params -= (
            lr
            * (1 - step / steps)
            * moment1
            / (1 - 0.9**step)
            / (np.sqrt(moment2 / (1 - 0.99**step)) + 1e-8)
        )
        params[:-1] = np.maximum(params[:-1], 0)
    return params[:-1], params[-1]


def _select_candidate_features(
    texts: pa.Array, is_toxic: np.ndarray, min_llr: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the features overrepresented in toxic texts, with their log-likelihood ratios and log-odds."""

    def count_doc_freqs(batch: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        features, bounds = extract_sentence_features(batch)
        sorted_docs = (np.sort(doc) for doc in np.split(features, bounds[1:-1]))
        return np.unique(
            np.concatenate([doc[run_start_mask(doc)] for doc in sorted_docs]),
            return_counts=True,
        )

    def iter_doc_freqs(mask: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield document frequencies one slice at a time to avoid holding every text's features in memory."""
        for batch in iter_text_slices(texts, _TRAINING_SLICE_BYTES):
            yield count_doc_freqs(batch.filter(mask[: len(batch)]))
            mask = mask[len(batch) :]

    def sum_counts(
        counts: Iterable[tuple[np.ndarray, np.ndarray]],
    ) -> tuple[np.ndarray, int]:
        totals = np.zeros(len(features), np.int32)
        grand_total = 0
        for batch_features, doc_freqs in counts:
            start = np.searchsorted(features, batch_features)
            end = np.searchsorted(features, batch_features, "right")
            totals[start[start < end]] += doc_freqs[start < end]
            grand_total += doc_freqs.sum()
        return totals, grand_total

    features = np.zeros(0, np.uint64)
    for batch_features, _ in iter_doc_freqs(is_toxic):
        features = np.sort(np.concatenate([features, batch_features]), kind="stable")
        features = features[run_start_mask(features)]
    (toxic_freqs, toxic_total), (clean_freqs, clean_total) = sum_counts(
        iter_doc_freqs(is_toxic)
    ), sum_counts(iter_doc_freqs(~is_toxic))
    expected = (toxic_total + 1) / (toxic_total + clean_total + 2)
    observed = toxic_freqs / (toxic_freqs + clean_freqs)
    llr = toxic_freqs * np.log(observed / expected) + clean_freqs * np.log(
        np.maximum(1 - observed, 1e-12) / (1 - expected)
    )
    log_odds = np.log(
        (toxic_freqs + 0.5) / (clean_freqs + 0.5) * (1 - expected) / expected
    )
    is_candidate = (observed > expected) & (llr >= min_llr)
    return features[is_candidate], llr[is_candidate], log_odds[is_candidate]


def _build_sparse_features(
    texts: pa.Array, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sentence counts per text, known-feature counts per sentence, and the feature indices in `vocabulary`."""
    sentences, bounds = split_sentences(texts)
    return np.diff(bounds), *_lookup_known_features(sentences, vocabulary)


def _lookup_known_features(
    sentences: pa.Array, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    features, bounds = extract_sentence_features(sentences)
    columns = pc.index_in(features, pa.array(vocabulary)).fill_null(-1).to_numpy()
    match_indices = np.flatnonzero(columns >= 0)
    return np.diff(np.searchsorted(match_indices, bounds)), columns[match_indices]
