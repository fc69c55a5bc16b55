"""Hamming-distance self-join of signatures using multi-index hashing (Norouzi, Punjani and Fleet, 2012).

A signature is a sequence of 16-bit symbols. The distance between two signatures is the number of differing positions.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatterlake.llm.linking import BLOCK_BYTES, OverlapCriterion, link_groups
from chatterlake.operators.joins import shuffle_join
from chatterlake.sources.scratch import materialize

SYMBOL_DTYPE = np.dtype("<u2")


@dataclass(frozen=True)
class MultiIndex:
    """Index parameters for joining signatures of `chunks` * `chunk_length` symbols within `max_distance`.

    Two chunks match if they differ in at most `chunk_errors` positions. A mismatch takes at least one more error, so
    by the pigeonhole principle two signatures within `max_distance` match in at least `sure_chunks` chunks.
    """

    chunks: int
    chunk_length: int
    chunk_errors: int
    max_distance: int

    def __post_init__(self):
        if self.sure_chunks < 1 or not 0 <= self.chunk_errors < self.chunk_length:
            raise ValueError(f"{self} cannot find every pair within its distance.")

    @property
    def length(self) -> int:
        return self.chunks * self.chunk_length

    @property
    def sure_chunks(self) -> int:
        return self.chunks - self.max_distance // (self.chunk_errors + 1)


def build_hamming_groups(
    signatures: DataFrame, index: MultiIndex, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Group materialized `signatures` (`node`, `signature`) by Hamming distance, returning (`group`, `node`) rows.

    Any two signatures within `index.max_distance` share a group, and every member of a group is within that
    distance of another member. The groups therefore cover all matching pairs with only a few rows per node.
    """
    chunk_keys = _build_chunk_keys(signatures, index)
    bucket_stats = chunk_keys.groupBy("key").agg(
        F.count("*").alias("size"), F.min("node").alias("leader")
    )
    # Materialize so that AQE can split a skewed join when one bucket holds much of the corpus.
    buckets = materialize(bucket_stats.filter("size > 1"))
    leaders = (
        shuffle_join(chunk_keys, buckets, "key")
        .groupBy("node")
        .agg(
            F.sort_array(
                F.collect_set(F.struct("size", "leader", "chunk")), asc=False
            ).alias("buckets")
        )
        .select(
            "node",
            F.explode(_required_bucket_leaders(F.col("buckets"), index)).alias("group"),
        )
    )
    members = shuffle_join(
        leaders, signatures.select("node", F.col("signature").alias("payload")), "node"
    )

    position_offsets = np.arange(index.length) << (8 * SYMBOL_DTYPE.itemsize)
    hamming_criterion = OverlapCriterion(
        items=lambda signature: position_offsets
        + np.frombuffer(signature, SYMBOL_DTYPE),
        needed=lambda sizes, _: sizes - index.max_distance,
    )
    links = link_groups(members, hamming_criterion, block_bytes)
    return links.select(
        F.when(F.col("cut"), F.col("group")).otherwise(F.col("root")).alias("group"),
        "node",
    ).distinct()


def _build_chunk_keys(signatures: DataFrame, index: MultiIndex) -> DataFrame:
    """Build one join `key` per `chunk` and combination of masked positions by hashing the unmasked symbols."""
    chunk_start = F.col("chunk") * index.chunk_length
    symbols = [
        F.substring(
            "signature",
            (chunk_start + position) * SYMBOL_DTYPE.itemsize + 1,
            SYMBOL_DTYPE.itemsize,
        )
        for position in range(index.chunk_length)
    ]
    symbol_subsets = combinations(symbols, index.chunk_length - index.chunk_errors)
    keys = [
        F.xxhash64("chunk", F.lit(subset_id), *subset)
        for subset_id, subset in enumerate(symbol_subsets)
    ]
    # Each signature explodes into many keys, so partitions must be smaller than the input file sizes suggest.
    num_partitions = int(
        signatures.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        signatures.repartition(num_partitions, "node")
        .withColumn("chunk", F.explode(F.sequence(F.lit(0), F.lit(index.chunks - 1))))
        .select("node", "chunk", F.explode(F.array(*keys)).alias("key"))
    )


def _required_bucket_leaders(buckets: Column, index: MultiIndex) -> Column:
    """Return the leader (minimum node ID) of each bucket a node must probe, given its shared `buckets`, largest first.

    A matching pair shares buckets in `sure_chunks` chunks and only needs to be compared in the smallest of them. Each
    node can therefore skip its largest buckets until it reaches the `sure_chunks`-th distinct chunk. This prunes the
    hot buckets caused by boilerplate text. Buckets with the same leader are then searched together.
    """
    start_pos = F.array_position(
        buckets["chunk"],
        F.get(F.array_distinct(buckets["chunk"]), index.sure_chunks - 1),
    )
    return F.array_distinct(
        F.slice(buckets["leader"], start_pos.cast("int"), F.size(buckets))
    )
