"""Shared inference for mixture models in which words are conditionally independent given the class."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def class_probabilities(
    features: Column, log_probs: np.ndarray, log_priors: np.ndarray | float = 0.0
) -> Column:
    """Return the class posteriors for an array of feature indices. `log_probs[c, f]` is log P(feature f | class c)."""

    @F.arrow_udf("array<double>")
    def posterior(docs: pa.Array) -> pa.Array:
        row_ids = pc.list_parent_indices(docs).to_numpy()
        feature_ids = docs.flatten().to_numpy()
        logits = (
            np.column_stack(
                [
                    np.bincount(row_ids, log_p[feature_ids], len(docs))
                    for log_p in log_probs
                ]
            )
            + log_priors
        )
        unnormalized = np.exp(logits - logits.max(axis=1, keepdims=True))
        probs = unnormalized / unnormalized.sum(axis=1, keepdims=True)
        return pa.ListArray.from_arrays(
            np.arange(len(docs) + 1, dtype=np.int32) * len(log_probs), probs.ravel()
        )

    return posterior(features)
