"""Detect benchmark contamination in a training corpus using per-shard suffix arrays (Lee et al., 2022).

A shard is a few megabytes of whole documents, as read by a task. The task builds the shard's suffix array locally
and searches it for every benchmark suffix, so the corpus is never shuffled and frequent passages cannot cause skew.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. They are compared as
text, not as hashes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatterlake.functions.columns import let
from chatterlake.llm.arrays import (
    list_array,
    parent_indices,
    concat_ranges,
    struct_array,
)
from chatterlake.llm.columns import text_or_empty, unwrap_rows, wrap_rows
from chatterlake.llm.suffix_array import (
    SEPARATOR_ID,
    Matches,
    search_suffix_array,
    build_suffix_array,
)
from chatterlake.llm.tasks import map_texts, ship_library, iter_text_slices
from chatterlake.llm.words import ALPHANUMERIC, Words, split_words
from chatterlake.operators.ranking import first_per_key
from chatterlake.sources.scratch import materialize

SHARD_BYTES = 4 << 20
# Maximum benchmark text per broadcast. A larger benchmark takes several passes over the corpus.
BLOCK_BYTES = 16 << 20

_MATCH_SCHEMA = "n_words bigint, new_spans array<struct<start bigint, end bigint>>, new_items array<string>, longest bigint"


@dataclass(frozen=True)
class _Coded:
    """Texts encoded as benchmark vocabulary IDs, each followed by a separator. Text i is `bounds[i]:bounds[i + 1]`."""

    words: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, words: Words, vocabulary: pa.Array) -> "_Coded":
        word_ids = (
            pc.add(pc.index_in(words.strings(), vocabulary), 1)
            .fill_null(SEPARATOR_ID)
            .cast(pa.int32())
            .to_numpy()
        )
        return cls(
            np.insert(word_ids, words.bounds[1:], SEPARATOR_ID),
            words.bounds + np.arange(len(words.bounds)),
        )

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1


@dataclass(frozen=True)
class _BenchmarkBlock:
    """A subset of benchmark items that are broadcast together."""

    item_ids: pa.Array
    vocabulary: pa.Array
    items: _Coded

    def search_in(
        self, texts: pa.Array
    ) -> tuple[_Coded, np.ndarray, Iterator[Matches]]:
        """Encode `texts` and return the shard, its suffix array and the matches for the items' suffixes."""
        shard = _Coded.of(split_words(texts, ALPHANUMERIC), self.vocabulary)
        suffixes = build_suffix_array(shard.words)
        return (
            shard,
            suffixes,
            search_suffix_array(shard.words, suffixes, self.items.words),
        )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_overlap_ratio: float = 0.05,
    *,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
    text: str = "text",
) -> DataFrame:
    """Annotate each document with its matches against the `benchmark` (`item_id`, `text`).

    A match is `window` or more consecutive words of an item, or the whole of a shorter item. Adds these columns:

    - `n_words` and `n_hit`: the total word count and the number of words covered by any match;
    - `spans`: the runs of matched words, as 0-based word offsets from `start` (inclusive) to `end` (exclusive);
    - `longest_match` and `item_ids`: the longest match in words, and the matching item IDs as sorted strings;
    - `contaminated`: whether the fraction of matched words is nonzero and at least `min_overlap_ratio`.

    Null or empty documents have no words and are not contaminated, and null or empty items match nothing. Items with
    a null ID still match but are not listed, and duplicate items are listed once. Texts are never truncated. All
    rows, including duplicates, keep their other columns; the new columns overwrite any with the same name. An empty
    benchmark flags no documents, and an empty corpus returns an empty result.
    """
    if window < 1:
        raise ValueError("A window must hold at least one word.")
    rows = wrap_rows(
        documents,
        spans=F.array().cast("array<struct<start bigint, end bigint>>"),
        item_ids=F.array().cast("array<string>"),
        longest_match=F.lit(0).cast("bigint"),
    )
    for block, is_last in _broadcast_benchmark_blocks(benchmark, block_bytes):
        rows = map_texts(
            rows,
            f"row.{text}",
            partial(_find_matches, block, window),
            _MATCH_SCHEMA,
            shard_bytes,
        ).select(
            "row",
            "n_words",
            _merge_spans(F.concat("spans", "new_spans")).alias("spans"),
            F.sort_array(F.array_compact(F.array_union("item_ids", "new_items"))).alias(
                "item_ids"
            ),
            F.greatest("longest_match", "longest").alias("longest_match"),
        )
        if not is_last:
            rows = materialize(rows)
            block.destroy()
    n_hit = F.aggregate(
        "spans",
        F.lit(0).cast("bigint"),
        lambda total, span: total + span["end"] - span["start"],
    )
    meets_threshold = F.col("n_hit") >= F.lit(min_overlap_ratio).cast(
        "decimal(10, 9)"
    ) * F.col("n_words")
    annotated = rows.withColumn("n_hit", n_hit).withColumn(
        "contaminated", (F.col("n_hit") > 0) & meets_threshold
    )
    return unwrap_rows(
        annotated,
        "n_words",
        "n_hit",
        "spans",
        "longest_match",
        "item_ids",
        "contaminated",
    )


def find_longest_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one occurrence of the longest exact match for each item that shares a word with the corpus.

    The result has `item_id` as a string, `match_words`, the document's integer `key`, and the word offsets of the
    match in the item (`item_start`) and in the document (`document_start`). Edge cases are handled as in
    `find_contamination`; items with the same ID, or with a null ID, are reported together.
    """
    ship_library(documents.sparkSession.sparkContext)
    texts = documents.select(
        F.col(key).cast("bigint"), F.make_valid_utf8(text_or_empty(text))
    )
    schema = "item_id string, match_words bigint, id bigint, item_start bigint, document_start bigint"
    block_matches = []
    for block, _ in _broadcast_benchmark_blocks(benchmark, block_bytes):
        block_matches.append(
            materialize(
                texts.mapInArrow(
                    partial(_iter_longer_matches, block, shard_bytes), schema
                )
            )
        )
        block.destroy()
    order = [
        F.desc("match_words"),
        F.asc_nulls_last("id"),
        "document_start",
        "item_start",
    ]
    return first_per_key(
        reduce(DataFrame.union, block_matches), ["item_id"], order
    ).withColumnRenamed("id", key)


def _broadcast_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[tuple[Broadcast, bool]]:
    """Split the benchmark into blocks of about `block_bytes` and yield `(broadcast, is_last)` for each."""
    items = benchmark.select(
        F.col("item_id").cast("string"),
        F.make_valid_utf8(text_or_empty("text")).alias("text"),
    )
    items = items.distinct()
    total_bytes = (
        items.agg(F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))).first()[0]
        or 1
    )
    num_blocks = math.ceil(total_bytes / block_bytes)
    for block_idx in range(num_blocks):
        rows = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_idx
        ).collect()
        words = split_words(
            pa.array([row.text for row in rows], pa.string()), ALPHANUMERIC
        )
        vocabulary = words.strings().unique()
        block = _BenchmarkBlock(
            pa.array([row.item_id for row in rows], pa.string()),
            vocabulary,
            _Coded.of(words, vocabulary),
        )
        yield benchmark.sparkSession.sparkContext.broadcast(
            block
        ), block_idx == num_blocks - 1


def _find_matches(shared: Broadcast, window: int, texts: pa.Array) -> pa.StructArray:
    block = shared.value
    shard, suffixes, matches = block.search_in(texts)
    item_lengths = np.diff(block.items.bounds) - 1
    match_lengths = np.zeros(len(shard.words), np.int64)
    doc_item_pairs = [np.zeros(0, np.int64)]
    for length, starts, low, high in matches:
        item_idx = block.items.text_at(starts)
        is_match = (length >= window) | (length == item_lengths[item_idx])
        # Suffixes with the same prefix share a range, so deduplicate the ranges to scan each only once.
        first, end = np.unique(np.stack([low[is_match], high[is_match]]), axis=1)
        match_lengths[suffixes[concat_ranges(first, end - first)]] = length
        if length <= window:
            first, end, item_idx = np.unique(
                np.stack([low[is_match], high[is_match], item_idx[is_match]]), axis=1
            )
            doc_idx = shard.text_at(suffixes[concat_ranges(first, end - first)])
            doc_item_pairs.append(
                doc_idx * len(item_lengths) + np.repeat(item_idx, end - first)
            )
    doc_idx, item_idx = np.divmod(
        np.unique(np.concatenate(doc_item_pairs)), max(len(item_lengths), 1)
    )

    positions = np.arange(len(match_lengths))
    is_hit = np.maximum.accumulate(positions + match_lengths) > positions
    starts, ends = np.flatnonzero(np.diff(is_hit, prepend=False)).reshape(-1, 2).T
    doc_starts = shard.bounds[shard.text_at(starts)]
    return struct_array(
        n_words=np.diff(shard.bounds) - 1,
        new_spans=list_array(
            struct_array(start=starts - doc_starts, end=ends - doc_starts),
            starts.searchsorted(shard.bounds),
        ),
        new_items=list_array(
            block.item_ids.take(item_idx),
            doc_idx.searchsorted(np.arange(len(texts) + 1)),
        ),
        longest=np.maximum.reduceat(match_lengths, shard.bounds[:-1]),
    )


def _iter_longer_matches(
    shared: Broadcast, shard_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each shard, yield the matches that are longer than this task's previous best for the same item."""
    block = shared.value
    best_lengths = np.zeros(len(block.item_ids), np.int64)
    item_by_position = parent_indices(block.items.bounds)
    for batch in batches:
        doc_ids, texts = batch.columns
        for shard_texts in iter_text_slices(texts.cast(pa.string()), shard_bytes):
            shard, suffixes, matches = block.search_in(shard_texts)
            lengths, item_pos, shard_pos = np.zeros((3, len(best_lengths)), np.int64)
            for length, starts, low, _ in matches:
                item_idx, first = np.unique(item_by_position[starts], return_index=True)
                lengths[item_idx], item_pos[item_idx], shard_pos[item_idx] = (
                    length,
                    starts[first],
                    suffixes[low[first]],
                )
            improved = np.flatnonzero(lengths > best_lengths)
            doc_idx = shard.text_at(shard_pos[improved])
            yield pa.record_batch(
                {
                    "item_id": block.item_ids.take(improved),
                    "match_words": lengths[improved],
                    "id": doc_ids.take(doc_idx),
                    "item_start": item_pos[improved] - block.items.bounds[improved],
                    "document_start": shard_pos[improved] - shard.bounds[doc_idx],
                }
            )
            best_lengths = np.maximum(best_lengths, lengths)
            doc_ids = doc_ids[len(shard_texts) :]


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. With starts and ends sorted, a start past the previous end marks a gap."""

    def merge(endpoints: Column) -> Column:
        starts = endpoints["starts"]
        ends = endpoints["ends"]
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > F.get(ends, i - 1))
        )
        merged_ends = F.filter(
            ends, lambda end, i: (i == F.size(ends) - 1) | (end < F.get(starts, i + 1))
        )
        return F.zip_with(
            merged_starts,
            merged_ends,
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    return let(
        F.struct(
            F.sort_array(spans["start"]).alias("starts"),
            F.sort_array(spans["end"]).alias("ends"),
        ),
        merge,
    )
