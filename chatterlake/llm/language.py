"""Language identification using averaged subword embeddings and a linear softmax classifier (Joulin et al., 2017)."""

from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlake.llm.arrays import (
    lengths_to_bounds,
    parent_indices,
    concat_ranges,
    reduce_segments,
    string_bytes,
    struct_array,
)
from chatterlake.llm.sampling import Sample, draw_sample, text_reference
from chatterlake.llm.tasks import map_texts
from chatterlake.llm.words import GOLDEN_RATIO, split_unicode_words

UNDETERMINED = "und"

MAX_SUBWORD_LENGTH = 4
BUCKET_BITS = 19
# Padding bucket for subwords that would extend past the end of a word. It does not contribute to sums or counts.
_NO_SUBWORD = 1 << BUCKET_BITS


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier. Each row of `vectors` is a bucket's embedding, seen-in-training flag and non-padding flag.

    The logits for n subwords are their mean embedding times `weights`, scaled by `sharpness` * n ** `growth`.
    """

    languages: np.ndarray
    vectors: np.ndarray
    weights: np.ndarray
    sharpness: float = 1.0
    growth: float = 0.0
    min_confidence: float = 0.0

    def probabilities(self, vector_sums: np.ndarray) -> np.ndarray:
        """Return the per-language probabilities for each row of summed `vectors`."""
        subword_counts = np.maximum(vector_sums[:, -1:], 1)
        logits = (vector_sums[:, :-2, None] * self.weights).sum(axis=1)
        return _softmax(logits * self.sharpness * subword_counts ** (self.growth - 1))


class Subwords:
    """Hashed character n-grams for a batch of texts, computed once per distinct word."""

    def __init__(self, texts: pa.Array):
        words = split_unicode_words(texts)
        encoded = words.strings().dictionary_encode()
        self.words = encoded.indices.to_numpy()
        self.bounds = words.bounds

        delimited_words = pc.binary_join_element_wise("<", encoded.dictionary, ">", "")
        chars = np.frombuffer(
            string_bytes(delimited_words)[0].tobytes().decode().encode("utf-32-le"),
            "<u4",
        )
        char_bounds = lengths_to_bounds(pc.utf8_length(delimited_words).to_numpy())
        remaining_chars = np.repeat(char_bounds[1:], np.diff(char_bounds)) - np.arange(
            len(chars)
        )
        hashes = np.zeros(len(chars), np.uint64)
        buckets = np.empty((len(chars), MAX_SUBWORD_LENGTH), np.int32)
        for offset in range(MAX_SUBWORD_LENGTH):
            hashes = (hashes + np.roll(chars, -offset)) * GOLDEN_RATIO
            buckets[:, offset] = np.where(
                remaining_chars > offset, hashes >> (64 - BUCKET_BITS), _NO_SUBWORD
            )
        self.buckets = buckets.ravel()
        self.bucket_bounds = char_bounds * MAX_SUBWORD_LENGTH

    def sums(
        self, vectors: np.ndarray, words: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        """Sum the subword `vectors` over each segment of `words` delimited by `bounds`."""
        word_sums = (
            reduce_segments(column[self.buckets], self.bucket_bounds)
            for column in vectors.T
        )
        return np.column_stack(
            [
                reduce_segments(column.astype(float)[words], bounds)
                for column in word_sums
            ]
        )

    def snippets(
        self, text_ids: np.ndarray, max_words: int, rng: np.random.Generator
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample one span of log-uniform length from each given text. Return the word IDs and span bounds."""
        word_counts = np.diff(self.bounds)[text_ids]
        lengths = np.minimum(
            np.ceil(max_words ** rng.random(len(text_ids))).astype(int), word_counts
        )
        starts = self.bounds[text_ids] + rng.integers(word_counts - lengths + 1)
        return self.words[concat_ranges(starts, lengths)], lengths_to_bounds(lengths)


def train_language_model(
    documents: DataFrame,
    *,
    max_rows: int = 5_000,
    max_bytes: int = 4 << 20,
    precision: float = 0.99,
    text: str = "text",
    label: str = "lang",
) -> LanguageModel:
    """Train a language classifier on the `label` column and tune its confidence threshold for the target `precision`.

    The model is fitted on a sample of at most `max_rows` untruncated texts and `max_bytes` bytes, balanced across
    languages; allow about 1 MB per language. Rows with no label or no words are skipped. A model with no usable
    training data predicts `UNDETERMINED` for every text.
    """
    labelled_df = documents.select(
        text_reference(text), F.col(label).cast("string").alias("label")
    )
    return fit_languages(
        draw_sample(documents, text, labelled_df, max_rows, max_bytes), precision
    )


def identify_language(
    documents: DataFrame,
    model: LanguageModel,
    min_familiarity: float = 0.5,
    *,
    text: str = "text",
) -> DataFrame:
    """Add the predicted `language` of each full text, its calibrated `confidence` and an `accepted` flag.

    A prediction is rejected if its confidence is below the model's threshold, or if the fraction of the text's
    subwords seen in training is below `min_familiarity`, as happens with an unknown script.

    Texts that are null, empty or contain no letters are `UNDETERMINED` with confidence 0. Ties are broken
    alphabetically, and identical texts get identical results. Input columns are preserved unless they share a name
    with one of the three output columns, which overwrite them. Empty input returns an empty DataFrame.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def predict_batch(texts: pa.Array) -> pa.StructArray:
        local_model = broadcast_model.value
        subwords = Subwords(texts)
        vector_sums = subwords.sums(
            local_model.vectors, subwords.words, subwords.bounds
        )
        probabilities = local_model.probabilities(vector_sums)
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        language = np.where(
            has_letter,
            local_model.languages[probabilities.argmax(axis=1)],
            UNDETERMINED,
        )
        confidence = probabilities.max(axis=1) * (language != UNDETERMINED)
        has_vocab_coverage = vector_sums[:, -2] >= min_familiarity * vector_sums[:, -1]
        accepted = (
            has_vocab_coverage
            & (confidence > 0)
            & (confidence >= local_model.min_confidence)
        )
        return struct_array(language=language, confidence=confidence, accepted=accepted)

    return map_texts(
        documents,
        text,
        predict_batch,
        "language string, confidence double, accepted boolean",
    )


def fit_languages(sample: Sample, precision: float) -> LanguageModel:
    """Fit a model on `sample`, holding out every eighth text of each language for calibration."""
    subwords = Subwords(sample.texts)
    rng = np.random.default_rng(0)
    text_ids = np.flatnonzero(np.diff(subwords.bounds))
    if not len(text_ids):
        return LanguageModel(
            np.array([UNDETERMINED]),
            np.zeros((_NO_SUBWORD + 1, 3), np.float32),
            np.zeros((1, 1)),
        )
    languages, labels = np.unique(sample.labels[text_ids], return_inverse=True)
    is_holdout = np.zeros(len(text_ids), bool)
    for label in range(len(languages)):
        is_holdout[np.flatnonzero(labels == label)[7::8]] = True

    model = _train_sgd(
        subwords, text_ids[~is_holdout], labels[~is_holdout], languages, rng
    )
    if not is_holdout.any():
        return model
    calibration_indices = rng.choice(np.flatnonzero(is_holdout), 4_000)
    vector_sums = subwords.sums(
        model.vectors, *subwords.snippets(text_ids[calibration_indices], 500, rng)
    )
    return _calibrate(model, vector_sums, labels[calibration_indices], precision)


def _train_sgd(
    subwords: Subwords,
    text_ids: np.ndarray,
    labels: np.ndarray,
    languages: np.ndarray,
    rng: np.random.Generator,
    embedding_dim: int = 16,
    batch_size: int = 32,
    steps_per_language: int = 250,
    embedding_lr: float = 2.0,
    weight_lr: float = 0.002,
) -> LanguageModel:
    """Minimize cross-entropy on random snippets using SGD, with learning rates that decay linearly to zero."""
    embeddings = np.zeros((_NO_SUBWORD + 1, embedding_dim), np.float32)
    seen = np.zeros(_NO_SUBWORD + 1, np.float32)
    weights = rng.standard_normal((embedding_dim, len(languages)))
    buckets_per_word = np.diff(subwords.bucket_bounds)
    for lr_scale in np.linspace(
        1, 0, steps_per_language * len(languages), endpoint=False
    ):
        batch = rng.integers(len(text_ids), size=batch_size)
        words, bounds = subwords.snippets(text_ids[batch], 50, rng)
        bucket_ids = subwords.buckets[
            concat_ranges(subwords.bucket_bounds[words], buckets_per_word[words])
        ]
        buckets, columns = np.unique(
            bucket_ids[bucket_ids != _NO_SUBWORD], return_inverse=True
        )
        flat_indices = (
            np.repeat(parent_indices(bounds), buckets_per_word[words])[
                bucket_ids != _NO_SUBWORD
            ]
            * len(buckets)
            + columns
        )
        counts = np.bincount(flat_indices, minlength=batch_size * len(buckets)).reshape(
            batch_size, -1
        )
        frequencies = counts / counts.sum(axis=1, keepdims=True)

        mean_embeddings = frequencies @ embeddings[buckets]
        logit_grads = _softmax(mean_embeddings @ weights)
        logit_grads[np.arange(batch_size), labels[batch]] -= 1
        embeddings[buckets] -= (
            lr_scale * embedding_lr * (frequencies.T @ (logit_grads @ weights.T))
        )
        weights -= lr_scale * weight_lr * (mean_embeddings.T @ logit_grads)
        seen[buckets] = 1

    # Project the embeddings onto the subspace the softmax uses, which has at most one dimension per language.
    basis, weights = np.linalg.qr(weights)
    is_subword = np.arange(_NO_SUBWORD + 1) != _NO_SUBWORD
    vectors = np.column_stack([embeddings @ basis.astype(np.float32), seen, is_subword])
    return LanguageModel(languages, np.asfortranarray(vectors), weights)


def _calibrate(
    model: LanguageModel, vector_sums: np.ndarray, labels: np.ndarray, precision: float
) -> LanguageModel:
    """Fit length-dependent temperature scaling (Guo et al., 2017) and pick the lowest threshold meeting `precision`."""

    def log_loss(candidate: LanguageModel) -> float:
        return -np.log(
            candidate.probabilities(vector_sums)[np.arange(len(labels)), labels] + 1e-4
        ).sum()

    grid = product(np.geomspace(0.01, 10, 19), (0, 0.25, 0.5, 0.75, 1))
    model = min(
        (
            replace(model, sharpness=sharpness, growth=growth)
            for sharpness, growth in grid
        ),
        key=log_loss,
    )

    probabilities = model.probabilities(vector_sums)
    confidence_order = np.argsort(-probabilities.max(axis=1), kind="stable")
    is_correct = (probabilities.argmax(axis=1) == labels)[confidence_order]
    valid_cutoffs = np.flatnonzero(
        np.cumsum(is_correct) >= precision * np.arange(1, len(is_correct) + 1)
    )
    threshold = (
        probabilities[confidence_order[valid_cutoffs[-1]]].max()
        if len(valid_cutoffs)
        else 1.0
    )
    # A calibrated confidence above `precision` is sufficient, even if no calibration example scored that low.
    return replace(model, min_confidence=min(threshold, precision))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
