"""Packing documents into training sequences by minimum bin slack (Gupta and Ho, 1999; Fleszar and Hindi, 2002)."""

from collections import Counter
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlake.llm.arrays import (
    lengths_to_bounds,
    byte_strings,
    list_array,
    parent_indices,
    struct_array,
)
from chatterlake.llm.columns import unwrap_rows, wrap_rows
from chatterlake.llm.numbering import number_within, null_key_salt
from chatterlake.llm.tasks import map_texts
from chatterlake.llm.tokenizing import TOKEN_ID, encoder_for
from chatterlake.sources.scratch import materialize

# Use large slices because they contain a higher proportion of repeated words.
_SLICE_BYTES = 2 << 20
_PIECES_SCHEMA = (
    "pieces array<struct<piece int, start bigint, length bigint, ids binary>>"
)
_PLACEMENT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def tokenize_and_split(
    documents: DataFrame,
    tokenizer_file: str,
    capacity: int,
    eos_id: int,
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize each text, append `eos_id`, and split the result into pieces of at most `capacity` tokens.

    Returns one row per piece with `key`, `piece` (zero-based), `start` (token offset in the document), `length` and
    `ids` (little-endian uint32). Every piece except a document's first has exactly `capacity` tokens.
    `tokenizer_file` is a `tokenizers` JSON file, which does not need to exist on the executors.

    A null or empty text produces one piece containing only `eos_id`. Every row produces its own pieces, including
    duplicate rows and rows with a null key. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token.")
    tokenizer_json = documents.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def build_pieces(texts: pa.Array) -> pa.StructArray:
        token_ids, bounds = encoder_for(tokenizer_json.value).encode(texts)
        token_ids = np.insert(token_ids, bounds[1:], eos_id)
        bounds = bounds + np.arange(len(bounds))
        piece_bounds = lengths_to_bounds(-(np.diff(bounds) // -capacity))
        doc_idx = parent_indices(piece_bounds)
        piece_idx = np.arange(piece_bounds[-1])
        token_offsets = np.append(
            0,
            bounds[doc_idx + 1]
            - capacity * (piece_bounds[doc_idx + 1] - 1 - piece_idx),
        )
        pieces = struct_array(
            piece=(piece_idx - piece_bounds[doc_idx]).astype(np.int32),
            start=token_offsets[:-1] - bounds[doc_idx],
            length=np.diff(token_offsets),
            ids=byte_strings(token_ids, token_offsets * TOKEN_ID.itemsize, pa.binary()),
        )
        return struct_array(pieces=list_array(pieces, piece_bounds))

    texts = documents.select(F.col(key).alias("id"), F.col(text).alias("text"))
    return map_texts(texts, "text", build_pieces, _PIECES_SCHEMA, _SLICE_BYTES).select(
        F.col("id").alias(key), F.inline("pieces")
    )


def pack_pieces(pieces: DataFrame, capacity: int, *, key: str = "doc_id") -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` within that sequence, both zero-based and without gaps.

    Pieces of equal length are interchangeable, so packing is planned for the whole corpus from a histogram of piece
    lengths. The sizes of the histogram and the plan depend only on `capacity`. Each piece is then assigned a slot by
    its pseudo-random rank among pieces of the same length. If no keys are null, the ranking is independent of
    partitioning.

    Duplicate pieces get separate slots, and empty input returns an empty DataFrame. Raises `ValueError` if a length
    is not between 1 and `capacity`. Other columns are passed through, so drop `ids` to plan without shuffling the
    tokens. The two output columns overwrite any existing columns with the same names.
    """
    rows = materialize(
        wrap_rows(
            pieces,
            id=F.col(key),
            stand_in=null_key_salt(key),
            piece=F.col("piece"),
            length=F.col("length"),
        )
    )
    is_valid = F.col("length").between(1, capacity)
    length_counts = dict(
        rows.groupBy(F.when(is_valid, F.col("length"))).count().collect()
    )
    if None in length_counts:
        raise ValueError(
            f"{length_counts[None]} pieces do not have from 1 to {capacity} tokens."
        )

    placements_df = pieces.sparkSession.createDataFrame(
        _plan_placements(length_counts, capacity)
    )
    ranked_df = number_within(
        rows, sum(length_counts.values()), "length", ["id", "stand_in", "piece"], "rank"
    )
    packed_df = (
        ranked_df.join(F.broadcast(placements_df), "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .withColumn(
            "sequence_id",
            F.expr("first_sequence + (rank - first_rank) div per_sequence"),
        )
        .withColumn(
            "offset",
            F.expr("first_offset + (rank - first_rank) % per_sequence * length"),
        )
    )
    return unwrap_rows(packed_df, "sequence_id", "offset")


def assemble_sequences(packed_df: DataFrame, *, key: str = "doc_id") -> DataFrame:
    """Return one row per sequence with its concatenated `ids` and its `parts` (`offset`, `length`, key, `piece`)."""
    pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", key, "piece", "ids"))
    ).alias("pieces")
    ids = F.unhex(
        F.array_join(F.transform("pieces", lambda piece: F.hex(piece["ids"])), "")
    )
    parts = F.transform("pieces", lambda piece: piece.dropFields("ids"))
    return (
        packed_df.groupBy("sequence_id")
        .agg(pieces)
        .select("sequence_id", ids.alias("ids"), parts.alias("parts"))
    )


def minimum_slack_bins(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Pack all items in `length_counts`, yielding each bin pattern (item counts by length) and its number of bins.

    Each bin starts with the longest remaining item, which is the hardest to place, and is filled with the combination
    of other items that minimizes slack. The pattern is then repeated as often as the remaining items allow.
    """
    remaining = Counter(dict(sorted(length_counts.items(), reverse=True)))
    while remaining:
        max_length = next(iter(remaining))
        remaining[max_length] -= 1
        pattern = Counter(
            [max_length, *solve_subset_sum(remaining, capacity - max_length)]
        )
        remaining[max_length] += 1
        num_bins = min(
            remaining[length] // items_per_bin
            for length, items_per_bin in pattern.items()
        )
        for length, items_per_bin in pattern.items():
            remaining[length] -= num_bins * items_per_bin
            if not remaining[length]:
                del remaining[length]
        yield pattern, num_bins


def solve_subset_sum(length_counts: Mapping[int, int], capacity: int) -> list[int]:
    """Select the lengths from `length_counts` with the largest sum within `capacity`. Ties favor earlier entries.

    Uses dynamic programming over a bitset, where bit s is set if a subset of the items seen so far sums to s.
    """
    reachable_sums = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for length, count in length_counts.items():
        for _ in range(min(count, capacity // length)):
            history.append((length, reachable_sums))
            reachable_sums |= (reachable_sums << length) & capacity_mask
        if reachable_sums >> capacity:
            break
    target_sum = reachable_sums.bit_length() - 1
    selected = []
    for length, previous_sums in reversed(history):
        if not (previous_sums >> target_sum) & 1:
            selected.append(length)
            target_sum -= length
    return selected


def _plan_placements(length_counts: Mapping[int, int], capacity: int) -> pa.Table:
    """Build the packing plan: one row per bin pattern and piece length, mapping a range of ranks to sequence slots."""
    placements = []
    next_rank = Counter()
    sequence_id = 0
    for pattern, num_bins in minimum_slack_bins(length_counts, capacity):
        offset = 0
        for length, items_per_bin in pattern.items():
            placements.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + num_bins * items_per_bin,
                    items_per_bin,
                    sequence_id,
                    offset,
                )
            )
            next_rank[length] += num_bins * items_per_bin
            offset += length * items_per_bin
        sequence_id += num_bins
    columns = np.array(placements, np.int64).reshape(-1, len(_PLACEMENT_COLUMNS)).T
    return pa.table(dict(zip(_PLACEMENT_COLUMNS, columns)))
