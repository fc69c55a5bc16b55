import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from chatterlake.llm import queries
from chatterlake.llm.sharding import (
    assign_shards,
    place_by_dot_product,
    add_sharding_columns,
    write_shards,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_clashing_columns


def compute_imbalance(rows, num_shards: int) -> np.ndarray:
    """Return the maximum relative deviation from the mean shard load for bytes, tokens and rows."""
    loads = np.zeros((num_shards, 3))
    for row in rows:
        loads[row.shard] += row.size, row.tokens, 1
    return np.abs(loads / loads.mean(axis=0) - 1).max(axis=0)


def assert_contiguous_slots(rows) -> None:
    sizes = Counter(row.shard for row in rows)
    assert {(row.shard, row.slot) for row in rows} == {
        (shard, slot) for shard in sizes for slot in range(sizes[shard])
    }


def shards_by_text(rows) -> dict[str, set[int]]:
    text_to_shards = defaultdict(set)
    for row in rows:
        text_to_shards[row.text].add(row.shard)
    return text_to_shards


def test_dot_product_placement_matches_load_to_remaining_capacity():
    remaining_capacity = np.array([[10, 9, 1], [10, 1, 9]])
    assert place_by_dot_product(
        np.array([[5, 1, 9], [5, 9, 1]]), remaining_capacity
    ).tolist() == [1, 0]


def test_lanes_balance_all_loads_and_colocate_duplicates(spark):
    rng = random.Random(1)
    texts = [
        f"{n} " + ("x" * rng.choice([1, 4, 12]) + " ") * int(rng.lognormvariate(3, 1))
        for n in range(4_000)
    ]
    weighted_df = add_sharding_columns(
        documents(spark, enumerate(texts + texts[:300] + texts[:1] * 200))
    )
    rows = assign_shards(weighted_df, 8, heavy_share=0.002, lane_depth=64).collect()
    assert (compute_imbalance(rows, 8) < [0.005, 0.05, 0.05]).all()
    assert all(len(shards) == 1 for shards in shards_by_text(rows).values())
    assert_contiguous_slots(rows)
    repartitioned_rows = assign_shards(
        weighted_df.repartition(3), 8, heavy_share=0.002, lane_depth=64
    ).collect()
    assert sorted(repartitioned_rows) == sorted(rows)


@pytest.mark.parametrize(
    "keys", [range(3_000), [None] * 3_000], ids=["with keys", "without keys"]
)
def test_oversized_group_is_split_across_shards(spark, keys):
    texts = ["the hot text" if i % 3 == 0 else f"text {i:07}" for i in range(3_000)]
    rows = assign_shards(
        add_sharding_columns(documents(spark, zip(keys, texts))), 16
    ).collect()
    assert (
        compute_imbalance(rows, 16)[0] < 0.01
        and len(shards_by_text(rows)["the hot text"]) > 4
    )
    assert_contiguous_slots(rows)


def test_edge_case_rows_are_assigned_slots_and_written_in_order(spark, tmp_path):
    corpus = documents(
        spark,
        [
            *enumerate(EDGE_CASE_TEXTS),
            (None, "a"),
            (7, "b"),
            (7, "b"),
            (8, "long " * 500_000),
        ],
    )
    sharded_df = assign_shards(
        add_sharding_columns(with_clashing_columns(corpus), tokens=F.col("doc_id")), 3
    )
    rows = sharded_df.drop("text").collect()
    assert len(rows) == 10 and {row["group"] for row in rows} == {"extra"}
    assert [row.size for row in rows if row.doc_id in (0, 1)] == [1, 1]
    assert_contiguous_slots(rows)

    write_shards(sharded_df, str(tmp_path / "shards"))
    for shard, count in Counter(row.shard for row in rows).items():
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(count))


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(add_sharding_columns(documents(spark, [])), 4).collect() == []


def test_query_produces_sixteen_balanced_shards(spark, sample_inputs):
    rows = queries.shards(spark, sample_inputs).collect()
    assert len(rows) == queries.read_table(spark, sample_inputs, "documents").count()
    assert (compute_imbalance(rows, 16) < [0.005, 0.05, 0.1]).all()
    assert_contiguous_slots(rows)
