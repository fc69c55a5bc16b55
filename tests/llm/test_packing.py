import math
import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from chatterlake.llm import queries
from chatterlake.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    solve_subset_sum,
    minimum_slack_bins,
    pack_pieces,
)
from chatterlake.llm.tokenizing import SegmentEncoder
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_clashing_columns


def expected_pieces(rows, capacity: int) -> Counter:
    tokenizer = Tokenizer.from_file(queries.default_tokenizer_file())
    pieces = Counter()
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece, end in enumerate(sorted(range(len(ids), 0, -capacity))):
            start = max(end - capacity, 0)
            pieces[doc_id, piece, start, end - start, zlib.crc32(ids[start:end])] += 1
    return pieces


def sequence_lengths(rows) -> list[int]:
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == lengths[row.sequence_id]
        lengths[row.sequence_id] += row.length
    assert sorted(lengths) == list(range(len(lengths)))
    return list(lengths.values())


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_segment_encoder_matches_full_text_tokenization(name):
    tokenizer_json = (
        Path(queries.default_tokenizer_file())
        .with_name(name)
        .read_text(encoding="utf-8")
    )
    encoder = SegmentEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    rng = random.Random(1)
    fragments = [
        *"    \n\n\t\r\x0b\x1c\x00\x85\xa0  　'.,1sé漢🙂—<",
        "the",
        "'ll",
        "42",
        "<|endoftext|>",
    ]
    for _ in range(20):
        texts = [
            "".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(200)
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected


def test_subset_sum_matches_brute_force():
    rng = random.Random(2)
    for _ in range(200):
        lengths, capacity = rng.choices(range(1, 40), k=rng.randint(0, 9)), rng.randint(
            0, 90
        )
        sums = (
            sum(subset)
            for size in range(len(lengths) + 1)
            for subset in combinations(lengths, size)
        )
        chosen = solve_subset_sum(Counter(lengths), capacity)
        assert sum(chosen) == max(
            total for total in sums if total <= capacity
        ) and Counter(chosen) <= Counter(lengths)


def test_minimum_slack_uses_fewer_bins_than_greedy_packing():
    assert list(minimum_slack_bins(Counter([5, 4, 4, 3, 2, 2]), 10)) == [
        ({5: 1, 3: 1, 2: 1}, 1),
        ({4: 2, 2: 1}, 1),
    ]


def test_packing_plan_stays_small_for_billions_of_pieces():
    counts = {
        length: 10**11 // (300 + length) ** 2 * length for length in range(1, 2049)
    }
    plan = list(minimum_slack_bins(counts, 2048))
    packed_counts = Counter()
    for pattern, num_bins in plan:
        packed_counts.update(
            {length: count * num_bins for length, count in pattern.items()}
        )
    assert packed_counts == counts and len(plan) < 5_000
    assert (
        sum(num_bins for _, num_bins in plan)
        < 1.001 * sum(length * count for length, count in counts.items()) / 2048
    )


def test_edge_case_documents_round_trip_through_packing(spark):
    rng = random.Random(3)
    texts = [*EDGE_CASE_TEXTS, " the" * 63, " the" * 64, prose(rng, 3_000)]
    texts += [prose(rng, rng.randint(1, 5)) for _ in range(99)]
    rows = [*enumerate(texts + ["same length"] * 60), (None, "no id"), (3, "one")]
    pieces = tokenize_and_split(
        with_clashing_columns(documents(spark, rows)),
        queries.default_tokenizer_file(),
        64,
        0,
    )
    packed_df = pack_pieces(with_clashing_columns(pieces), 64)
    packed_rows = packed_df.collect()
    assert Counter(
        (*row[:4], zlib.crc32(row.ids)) for row in packed_rows
    ) == expected_pieces(rows, 64)
    assert max(sequence_lengths(packed_rows)) == 64

    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for row in packed_rows:
        assert (
            sequences[row.sequence_id].ids[
                4 * row.offset : 4 * (row.offset + row.length)
            ]
            == row.ids
        )
        assert (row.offset, row.length, row.doc_id, row.piece) in sequences[
            row.sequence_id
        ].parts


def test_piece_exceeding_capacity_raises(spark):
    pieces = tokenize_and_split(
        documents(spark, [(0, "one two three")]),
        queries.default_tokenizer_file(),
        64,
        0,
    )
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(pieces, 2)


def test_query_sequence_count_is_near_optimal(spark, sample_inputs):
    rows = queries.packed_sequences(spark, sample_inputs).collect()
    texts = (
        queries.read_table(spark, sample_inputs, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert Counter(row[:5] for row in rows) == expected_pieces(texts, 2048)
    lengths = sequence_lengths(rows)
    assert max(lengths) == 2048 and len(lengths) <= math.ceil(sum(lengths) / 2048) + 1
