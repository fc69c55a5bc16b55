"""Near-duplicate document clustering using b-bit MinHash signatures (Li and König, 2010)."""

import math
from fractions import Fraction
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlake.llm.arrays import (
    lengths_to_bounds,
    mix64,
    reduce_segments,
    run_start_mask,
    struct_array,
)
from chatterlake.llm.columns import unwrap_rows, wrap_rows
from chatterlake.llm.hamming import SYMBOL_DTYPE, MultiIndex, build_hamming_groups
from chatterlake.llm.linking import BLOCK_BYTES, OverlapCriterion, link_groups
from chatterlake.llm.tasks import map_texts
from chatterlake.llm.words import NOT_SPACE, split_words
from chatterlake.operators.graph import connected_components
from chatterlake.operators.joins import broadcast_if_few_rows, skew_join, shuffle_join
from chatterlake.operators.ranking import first_per_key
from chatterlake.session import default_settings
from chatterlake.sources.scratch import materialize, materialize_measuring

# Every step is materialized, so its shuffle files can be removed as soon as it finishes.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def choose_index(
    similarity: float,
    num_hashes: int = 130,
    miss_rate: float = 5e-5,
    min_matching_chunks: int = 4,
) -> MultiIndex:
    """Return the index with the longest chunks that supports `similarity`, allowing one mismatch per chunk.

    The maximum Hamming distance is chosen so that the signatures of a pair exactly at the similarity threshold
    exceed it with probability at most `miss_rate`. For 0.8 this gives 26 chunks of 5 symbols and a distance of 45.
    """
    for chunk_length in range(num_hashes // min_matching_chunks, 1, -1):
        num_chunks = num_hashes // chunk_length
        length = num_chunks * chunk_length
        distance_pmf = (
            math.comb(length, d) * (1 - similarity) ** d * similarity ** (length - d)
            for d in range(length + 1)
        )
        max_distance = sum(cdf < 1 - miss_rate for cdf in accumulate(distance_pmf))
        if (
            0 < similarity <= 1
            and num_chunks - max_distance // 2 >= min_matching_chunks
        ):
            return MultiIndex(num_chunks, chunk_length, 1, max_distance)
    raise ValueError(
        f"No index of {num_hashes} hashes serves a similarity of {similarity}."
    )


def cluster_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    *,
    index: MultiIndex | None = None,
    block_bytes: int = BLOCK_BYTES,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Cluster near-duplicates, returning the integer `key`, `n_shingles`, `component_id` and `kept` for each row.

    Each text is split on ASCII whitespace, with A-Z lowercased, and represented as the set of 64-bit hashes of its
    shingles of `shingle_words` words. A shorter text forms a single shingle. Documents are linked if the Jaccard
    similarity of their sets is at least `similarity`. `component_id` is the smallest key in a document's connected
    component, and `kept` is true if that is the document's own key.

    Identical sets are deduplicated first. A Hamming join on the remaining signatures then finds every pair within
    the distance of `index` (by default `choose_index(similarity)`). Candidate pairs are verified against the full
    sets, so there are no false positives. No task holds much more than twice `block_bytes`, regardless of how many
    duplicates a text has.

    A null, empty or blank text has no shingles and no links. A row with a null key has no links and no component,
    and is kept. Rows with the same key are treated as one document and each receive its result. Texts are never
    truncated, other columns are ignored, and an empty input produces an empty result.
    """
    index = index or choose_index(similarity)
    texts = documents.select(
        F.col(key).cast("bigint").alias("node"), F.col(text).alias("text")
    )
    with default_settings(documents.sparkSession, _SHUFFLE_CLEANUP_CONF):
        sketches = materialize(_compute_signatures(texts, shingle_words, index))
        linkable = sketches.filter("node IS NOT NULL AND n_shingles > 0")
        representatives = materialize(
            linkable.groupBy("digest", "signature").agg(F.min("node").alias("node"))
        )
        exact_matches = skew_join(
            linkable.select("digest", "node"),
            representatives.selectExpr("digest", "node AS root"),
            "digest",
        )

        candidates = _with_shingle_sets(
            build_hamming_groups(representatives.drop("digest"), index, block_bytes),
            texts,
            shingle_words,
        )
        # Duplicate rows share a key and would all land in one tile. Skip this shuffle when there are none.
        if _has_duplicates(linkable.select("node", "digest")):
            candidates = candidates.distinct()
        verified_matches = link_groups(
            candidates, _jaccard_criterion(similarity), block_bytes
        )
        edges = (
            exact_matches.select("node", "root")
            .union(verified_matches.select("node", "root"))
            .filter("node != root")
        )
        components = connected_components(materialize(edges.toDF("source", "target")))

    component_id = F.coalesce("component", "node")
    return skew_join(
        sketches.select("node", "n_shingles"), components, "node", "left"
    ).select(
        F.col("node").alias(key),
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("node")).alias("kept"),
    )


def keep_one_per_class(
    documents: DataFrame,
    clusters: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the `documents` marked as kept in `clusters`. For duplicate keys, keep the row whose text sorts first."""
    key_counts = (
        clusters.filter(F.col(key).isNotNull())
        .groupBy(F.col(key).alias("node"), "kept")
        .count()
    )
    flagged_keys, metrics = materialize_measuring(
        key_counts.filter("NOT kept OR count > 1"),
        F.count("*").alias("keys"),
        F.count_if("kept").alias("repeated"),
    )
    rows = wrap_rows(documents, node=F.col(key).cast("bigint"))
    deduplicated = skew_join(
        rows,
        broadcast_if_few_rows(flagged_keys.select("node"), metrics["keys"]),
        "node",
        "left_anti",
    )
    if metrics["repeated"]:
        duplicate_key_rows = skew_join(
            rows,
            broadcast_if_few_rows(flagged_keys.filter("kept"), metrics["repeated"]),
            "node",
            "left_semi",
        )
        deduplicated = deduplicated.unionByName(
            first_per_key(
                duplicate_key_rows, ["node"], [F.col("row")[text].asc_nulls_last()]
            )
        )
    return unwrap_rows(deduplicated)


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = split_words(texts, NOT_SPACE)
    word_hashes = words.hashes()
    words_remaining = np.repeat(words.bounds[1:], np.diff(words.bounds)) - np.arange(
        len(word_hashes)
    )
    shingles = word_hashes
    for offset in range(1, shingle_words):
        shingles = mix64(shingles)
        shingles[:-offset] += word_hashes[offset:] * (
            words_remaining[:-offset] > offset
        )

    def get_distinct_shingles(start: int, end: int) -> np.ndarray:
        sorted_shingles = np.sort(
            shingles[start:end][: max(end - start - shingle_words + 1, 1)]
        )
        return sorted_shingles[run_start_mask(sorted_shingles)]

    return [
        get_distinct_shingles(start, end)
        for start, end in pairwise(words.bounds.tolist())
    ]


def minhash(sets: list[np.ndarray], length: int) -> np.ndarray:
    """Return each set's MinHash signature: the lowest 16 bits of its minimum under each of `length` hash functions."""
    shingles = np.concatenate(sets)
    bounds = lengths_to_bounds([len(items) for items in sets])
    low_bits = shingles.astype(np.uint32)
    high_bits = (shingles >> 32).astype(np.uint32)
    signatures = np.empty((len(sets), length), SYMBOL_DTYPE)
    hashes = np.empty_like(low_bits)
    for position, multiplier in enumerate(
        mix64(np.arange(1, length + 1, dtype=np.uint64)).astype(np.uint32)
    ):
        np.multiply(low_bits, multiplier, out=hashes)
        hashes += high_bits
        signatures[:, position] = reduce_segments(hashes, bounds, np.minimum)
    return signatures


def _compute_signatures(
    texts: DataFrame, shingle_words: int, index: MultiIndex
) -> DataFrame:
    def compute_sketches(batch: pa.Array) -> pa.StructArray:
        sets = shingle_sets(batch, shingle_words)
        return struct_array(
            n_shingles=pa.array([len(items) for items in sets]),
            digest=pa.array([xxhash.xxh3_128_digest(items) for items in sets]),
            signature=pa.array(
                [signature.tobytes() for signature in minhash(sets, index.length)]
            ),
        )

    return map_texts(
        texts,
        "text",
        compute_sketches,
        "n_shingles bigint, digest binary, signature binary",
    ).drop("text")


def _has_duplicates(rows: DataFrame) -> bool:
    return not rows.groupBy(*rows.columns).count().filter("count > 1").isEmpty()


def _with_shingle_sets(
    candidates: DataFrame, texts: DataFrame, shingle_words: int
) -> DataFrame:
    """Add each candidate's shingle set as `payload`. Sets are larger than texts, so only candidate sets are stored."""

    def build_payloads(batch: pa.Array) -> pa.StructArray:
        return struct_array(
            payload=pa.array(
                [items.tobytes() for items in shingle_sets(batch, shingle_words)]
            )
        )

    groups_by_node, metrics = materialize_measuring(
        candidates.groupBy("node").agg(F.collect_list("group").alias("groups")),
        F.sum(F.size("groups")).alias("memberships"),
    )
    candidate_texts = shuffle_join(
        texts,
        broadcast_if_few_rows(groups_by_node, metrics["memberships"] or 0),
        "node",
    )
    candidate_sets = map_texts(
        candidate_texts, "text", build_payloads, "payload binary"
    )
    return candidate_sets.select(F.explode("groups").alias("group"), "node", "payload")


def _jaccard_criterion(similarity: float) -> OverlapCriterion:
    """Convert a Jaccard similarity threshold to a minimum-overlap criterion.

    Sets of sizes a and b have a similarity of at least p/q if they share at least (a + b) * p / (p + q) items.
    """
    numerator, denominator = (
        Fraction(similarity).limit_denominator(10_000).as_integer_ratio()
    )
    return OverlapCriterion(
        items=lambda payload: np.frombuffer(payload, np.uint64),
        needed=lambda sizes, size: -(
            (sizes + size) * numerator // -(numerator + denominator)
        ),
    )
