"""Size-bounded sampling of labelled texts for training small classifiers."""

from collections import Counter, defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from chatterlake.llm.arrays import lengths_to_bounds, byte_strings
from chatterlake.llm.columns import text_or_empty
from chatterlake.operators.joins import broadcast_if_few_rows, skew_join
from chatterlake.sources.scratch import materialize, materialize_measuring

_FETCH_BATCHES = 8


@dataclass(frozen=True)
class Sample:
    """Distinct texts in pseudo-random order, with labels and weights (the number of labelled texts each represents)."""

    texts: pa.Array
    labels: np.ndarray
    weights: np.ndarray


def text_reference(text: str) -> Column:
    """Build a `reference` struct of hash and byte length, used in place of the full text during sampling."""
    content = _to_utf8_bytes(text)
    return F.struct(
        F.xxhash64(content).alias("hash"), F.octet_length(content).alias("bytes")
    ).alias("reference")


def draw_sample(
    documents: DataFrame, text: str, labelled: DataFrame, max_rows: int, max_bytes: int
) -> Sample:
    """Draw a roughly class-balanced sample of at most `max_rows` untruncated texts and `max_bytes` in total.

    `labelled` must contain a `text_reference` and a `label`; rows with a null label are skipped. Texts are
    deduplicated, and a rare label contributes all of its texts. The sample depends only on the texts and labels,
    and only the sampled texts are shuffled or collected.
    """
    references = materialize(
        labelled.filter("label IS NOT NULL").select("reference.*", "label").distinct()
    )
    counts, metrics = materialize_measuring(
        references.groupBy("label").count(), F.count("*").alias("labels")
    )
    counts = broadcast_if_few_rows(counts, metrics["labels"])
    rank_in_label = (F.col("hash") / 2.0**64 + 0.5) * F.col("count")
    sampled_rows, remaining_bytes = [], max_bytes
    for row in (
        skew_join(references, counts, "label")
        .orderBy(rank_in_label, "label")
        .limit(max_rows)
        .collect()
    ):
        if row.bytes <= remaining_bytes:
            sampled_rows.append(row)
            remaining_bytes -= row.bytes
    sampled_rows.sort(key=lambda row: (row.hash % 2**32, row.hash, row.label))

    samples_per_label = Counter(row.label for row in sampled_rows)
    return Sample(
        _fetch_texts(documents, text, sampled_rows),
        np.array([row.label for row in sampled_rows]),
        np.array([row["count"] / samples_per_label[row.label] for row in sampled_rows]),
    )


def _fetch_texts(documents: DataFrame, text: str, sampled_rows: list[Row]) -> pa.Array:
    """Fetch the texts for the sampled references, streaming one partition at a time into a preallocated buffer."""
    bounds = lengths_to_bounds([row.bytes for row in sampled_rows])
    starts_by_hash = defaultdict(list)
    for row, start in zip(sampled_rows, bounds):
        starts_by_hash[row.hash].append(start)
    hashes = documents.sparkSession.createDataFrame(
        pa.table({"hash": pa.array(list(starts_by_hash), pa.int64())})
    )
    contents = documents.select(
        F.xxhash64(_to_utf8_bytes(text)).alias("hash"), _to_utf8_bytes(text)
    )
    matched = contents.join(F.broadcast(hashes), "hash", "left_semi").distinct()
    buffer = np.empty(bounds[-1], np.uint8)
    for text_hash, content in matched.coalesce(_FETCH_BATCHES).toLocalIterator():
        for start in starts_by_hash[text_hash]:
            buffer[start : start + len(content)] = np.frombuffer(content, np.uint8)
    return byte_strings(buffer, bounds, pa.string())


def _to_utf8_bytes(text: str) -> Column:
    return F.make_valid_utf8(text_or_empty(text)).cast("binary")
