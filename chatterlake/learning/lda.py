"""Latent Dirichlet allocation using online variational Bayes, following Hoffman, Blei and Bach (2010).

Priors, learning rates and random sampling match `pyspark.ml.clustering.LDA`, so the same seed gives the same topics.
That class processes one document at a time, which is slow for millions of short documents. Here each task processes
blocks of similar-length documents, and runs inference only once for a document that was sampled multiple times.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkContext, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEARNING_OFFSET = 0.1
LEARNING_DECAY = 0.51
# Convergence threshold for the mean absolute change in a document's topic weights.
TOLERANCE = 1e-3
BLOCK_TERMS = 1 << 14


def fit_lda(
    documents: DataFrame, vocabulary: list[int], topics: int, passes: int, seed: int
) -> np.ndarray:
    """Fit LDA and return the term-topic matrix, where `[v, t]` is the weight of `vocabulary[v]` in topic t.

    Each document needs a non-empty array of distinct `terms` and their `counts`. Cache `documents`, as every pass
    reads it.
    """
    sc = documents.sparkSession.sparkContext
    num_partitions = documents.rdd.getNumPartitions()
    indexed_docs = documents.select(
        "terms", "counts", F.monotonically_increasing_id().alias("number")
    )
    rng = sc._jvm.java.util.Random(seed)
    weights = (
        _init_random_weights(sc, [rng.nextLong()], topics * len(vocabulary))
        .reshape(topics, -1)
        .T
    )
    alpha = np.full(topics, 1 / topics)
    num_updates = 0
    for _ in range(passes):
        sampled_docs = indexed_docs.sample(True, 1.0, rng.nextLong())
        if sampled_docs.isEmpty():
            continue
        base_seed = rng.nextLong()
        num_updates = num_updates + 1
        initial_gammas = _init_random_weights(
            sc, range(base_seed, base_seed + num_partitions), topics
        )
        exp_elog_beta = np.ascontiguousarray(
            _exp_digamma(weights) / _exp_digamma(weights.sum(axis=0))
        )
        expected_counts, mean_elog_theta = _run_e_step(
            sampled_docs, vocabulary, exp_elog_beta, alpha, initial_gammas
        )
        learning_rate = (LEARNING_OFFSET + num_updates) ** -LEARNING_DECAY
        weights = (1 - learning_rate) * weights + learning_rate * (
            expected_counts + 1 / topics
        )
        new_alpha = alpha + learning_rate * _newton_step(alpha, mean_elog_theta)
        alpha = new_alpha if np.all(new_alpha > 0) else alpha
    return weights


def _run_e_step(
    documents: DataFrame,
    vocabulary: list[int],
    exp_elog_beta: np.ndarray,
    alpha: np.ndarray,
    initial_gammas: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the expected term-topic counts and the expected log topic proportions averaged over documents."""
    term_index = np.zeros(max(vocabulary) + 1, dtype=int)
    term_index[vocabulary] = range(len(vocabulary))
    broadcast_model = documents.sparkSession.sparkContext.broadcast(
        (term_index, exp_elog_beta)
    )
    num_topics = len(alpha)

    def compute_partition_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        (local_term_index, local_exp_elog_beta), initial_gamma = (
            broadcast_model.value,
            initial_gammas[TaskContext.get().partitionId()],
        )
        # Sufficient statistics per topic: expected term counts, then summed log proportions, then the document count.
        stats = np.zeros((num_topics, len(local_exp_elog_beta) + 2))
        for batch in batches:
            for terms, counts, sample_counts in _iter_padded_blocks(batch):
                terms = local_term_index[terms]
                block = local_exp_elog_beta[terms]
                gamma = _infer_topic_weights(block, counts, alpha, initial_gamma)
                exp_elog_theta = _exp_digamma(gamma)
                ratios = _count_likelihood_ratios(
                    block, counts * sample_counts[:, None], exp_elog_theta
                )
                for topic in range(num_topics):
                    np.add.at(
                        stats[topic],
                        terms.ravel(),
                        (ratios * exp_elog_theta[:, [topic]]).ravel(),
                    )
                stats[:, -2] += sample_counts @ (
                    _digamma(gamma) - _digamma(gamma.sum(axis=1, keepdims=True))
                )
                stats[:, -1] += sample_counts.sum()
        yield pa.record_batch({"topic": np.arange(num_topics), "sums": list(stats)})

    def sum_topic_stats(group: pa.Table) -> pa.Table:
        return pa.table(
            {
                "topic": group["topic"][:1],
                "sums": [sum(row.values.to_numpy() for row in group["sums"])],
            }
        )

    schema = "topic long, sums array<double>"
    try:
        topic_stats = (
            documents.mapInArrow(compute_partition_stats, schema)
            .groupBy("topic")
            .applyInArrow(sum_topic_stats, schema)
            .toArrow()
        )
    finally:
        broadcast_model.destroy()
    totals = np.column_stack(
        [row.values.to_numpy() for row in topic_stats.sort_by("topic")["sums"]]
    )
    return totals[:-2] * exp_elog_beta, totals[-2] / totals[-1]


def _iter_padded_blocks(
    batch: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield blocks of deduplicated documents as (terms, zero-padded term counts, per-document sample counts)."""
    _, doc_indices, sample_counts = np.unique(
        batch["number"].to_numpy(), return_index=True, return_counts=True
    )
    terms, counts = (batch[name].flatten().to_numpy() for name in ("terms", "counts"))
    lengths = batch["terms"].value_lengths().to_numpy()
    offsets = (np.cumsum(lengths) - lengths)[doc_indices]
    lengths = lengths[doc_indices]
    remaining = np.argsort(-lengths, kind="stable")
    while len(remaining):
        positions = np.arange(lengths[remaining[0]])
        block, remaining = np.split(remaining, [max(BLOCK_TERMS // len(positions), 1)])
        mask = positions < lengths[block, None]
        flat_indices = offsets[block, None] + positions * mask
        yield terms[flat_indices], np.where(
            mask, counts[flat_indices], 0.0
        ), sample_counts[block]


def _infer_topic_weights(
    exp_elog_beta: np.ndarray,
    counts: np.ndarray,
    alpha: np.ndarray,
    initial_gamma: np.ndarray,
) -> np.ndarray:
    """Infer topic weights (gamma) for a block, taking each document's first iterate that meets `TOLERANCE`."""
    gamma = np.tile(initial_gamma, (len(counts), 1))
    final_gamma, doc_indices, active = (
        np.empty_like(gamma),
        np.arange(len(counts)),
        np.ones(len(counts), dtype=bool),
    )
    while len(doc_indices):
        exp_elog_theta = _exp_digamma(gamma)
        prev_gamma = gamma
        gamma = (
            alpha
            + exp_elog_theta
            * (
                _count_likelihood_ratios(exp_elog_beta, counts, exp_elog_theta)[:, None]
                @ exp_elog_beta
            )[:, 0]
        )
        converged = active & ~(
            np.abs(gamma - prev_gamma).sum(axis=1) > TOLERANCE * len(alpha)
        )
        if converged.any():
            final_gamma[doc_indices[converged]] = gamma[converged]
            active &= ~converged
            # Copying the block costs as much as an iteration, so converged documents are removed in batches.
            if np.count_nonzero(active) < 0.8 * len(doc_indices):
                exp_elog_beta, counts, gamma, doc_indices, active = [
                    array[active]
                    for array in (exp_elog_beta, counts, gamma, doc_indices, active)
                ]
    return final_gamma


def _count_likelihood_ratios(
    exp_elog_beta: np.ndarray, counts: np.ndarray, exp_elog_theta: np.ndarray
) -> np.ndarray:
    """Divide each term count in a block by the likelihood of that term in its document."""
    return counts / (exp_elog_beta @ exp_elog_theta[:, :, None])[:, :, 0]


def _newton_step(alpha: np.ndarray, mean_elog_theta: np.ndarray) -> np.ndarray:
    """Compute the Newton step for fitting the Dirichlet prior `alpha` to `mean_elog_theta`, as in Minka (2000)."""
    gradient = mean_elog_theta - _digamma(alpha) + _digamma(alpha.sum())
    curvature = _trigamma(alpha)
    correction = (gradient / curvature).sum() / (
        (1 / curvature).sum() - 1 / _trigamma(alpha.sum())
    )
    return (gradient - correction) / curvature


def _init_random_weights(
    sc: SparkContext, seeds: Iterable[int], size: int
) -> np.ndarray:
    """Sample a row of `size` gamma-distributed initial weights per seed, with mean 1 and standard deviation 0.1."""
    mersenne_twister = sc._jvm.org.apache.commons.math3.random.MersenneTwister
    stats = sc._jvm.breeze.stats
    gamma_dist = stats.distributions.Gamma
    rand_basis = stats.distributions.RandBasis
    rows = [
        gamma_dist(100.0, 0.01, rand_basis(mersenne_twister(seed)))
        .sample(size)
        .mkString(" ")
        for seed in seeds
    ]
    return np.array([np.fromstring(row, sep=" ") for row in rows])


def _digamma(x: np.ndarray) -> np.ndarray:
    return np.log(x + 5.5) + _digamma_remainder(x)


def _exp_digamma(x: np.ndarray) -> np.ndarray:
    return (x + 5.5) * np.exp(_digamma_remainder(x))


def _digamma_remainder(x: np.ndarray) -> np.ndarray:
    """Approximate digamma(x) - log(x + 5.5).

    Evaluates the asymptotic series at x + 6 and subtracts 1/x + ... + 1/(x + 5), combined into one fraction.
    """
    z, u = 1 / np.square(x + 5.5), x * (x + 5)
    series = z * (
        1 / 24
        + z * (-7 / 960 + z * (31 / 8064 + z * (-127 / 30720 + z * (511 / 67584))))
    )
    return series - (x + 2.5) * (u * (6 * u + 40) + 48) / (u * (u * (u + 10) + 24))


def _trigamma(x: np.ndarray) -> np.ndarray:
    y = x + 50
    return (
        sum((x + shift) ** -2 for shift in range(50))
        + 1 / y
        + y**-2 / 2
        + y**-3 / 6
        - y**-5 / 30
    )
