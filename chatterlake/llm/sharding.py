"""Sharding by vector bin packing, using the dot-product heuristic of Panigrahy et al. (2011)."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatterlake.llm.columns import text_or_empty, unwrap_rows, wrap_rows
from chatterlake.llm.numbering import number_within, null_key_salt
from chatterlake.llm.tasks import ship_library
from chatterlake.operators.joins import skew_join
from chatterlake.sources.scratch import materialize, materialize_measuring

LOAD_COLUMNS = ("bytes", "tokens", "rows")

# A group is heavy if it has at least this fraction of any load dimension, so there are at most 60,000 heavy groups.
HEAVY_GROUP_FRACTION = 1 / 20_000
# Target number of groups per shard in each lane (a hash bucket of groups that is packed independently).
LANE_DEPTH = 256
# Number of random group orderings tried per lane.
PLACEMENT_ATTEMPTS = 4
# A group too large for one shard is split into this many parts per shard.
PARTS_PER_SHARD = 16


def add_sharding_columns(
    documents: DataFrame, tokens: Column | None = None, *, text: str = "text"
) -> DataFrame:
    """Add the columns `assign_shards` requires: `size`, `tokens` and a `group_key` shared by identical texts.

    `size` is the text's UTF-8 byte length plus one for a separator. `tokens` is an optional precomputed token
    count and defaults to the word count. Null text is treated as empty.
    """
    content = text_or_empty(text)
    word_count = F.regexp_count(content, F.lit(r"\S+"))
    return documents.withColumns(
        {
            "group_key": F.unhex(F.md5(content)),
            "size": F.octet_length(content).cast("bigint") + 1,
            "tokens": (word_count if tokens is None else tokens).cast("bigint"),
        }
    )


def assign_shards(
    documents: DataFrame,
    num_shards: int,
    *,
    key: str = "doc_id",
    heavy_share: float = HEAVY_GROUP_FRACTION,
    lane_depth: int = LANE_DEPTH,
) -> DataFrame:
    """Assign each row a `shard` and a contiguous zero-based `slot` in it, balancing bytes, tokens and rows jointly.

    Rows with the same `group_key` are co-located, unless the group exceeds a shard's byte capacity and has at
    least `num_shards` rows, in which case it is split. Heavy groups are placed first. The rest are hash-partitioned
    into lanes of a fixed target size, each of which fills its share of the remaining capacity. If the three load
    dimensions cannot all be balanced, bytes take precedence.

    Nulls in `size` and `tokens` count as 0, and null group keys form one group. Every row gets its own slot,
    including duplicates and rows with a null `key`. Documents are never split. Ties are broken by hash, so the
    result is independent of partitioning if all keys are non-null. Empty input returns an empty result. Other
    columns are passed through, so drop the text column to avoid shuffling it. Existing `shard` and `slot` columns
    are overwritten.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    df = materialize(
        wrap_rows(
            documents,
            id=F.col(key),
            stand_in=null_key_salt(key),
            group=F.xxhash64("group_key"),
            bytes=F.coalesce("size", F.lit(0)),
            tokens=F.coalesce("tokens", F.lit(0)),
            rows=F.lit(1),
        )
    )
    groups, totals, num_groups = _aggregate_group_loads(df)
    oversized = groups.filter(
        (F.col("bytes") > totals[0] / num_shards) & (F.col("rows") >= num_shards)
    ).collect()
    if oversized:
        salted_group = F.xxhash64(
            "group",
            F.pmod(F.xxhash64("id", "stand_in"), F.lit(num_shards * PARTS_PER_SHARD)),
        )
        is_oversized = F.col("group").isin([row.group for row in oversized])
        df = df.withColumn(
            "group", F.when(is_oversized, salted_group).otherwise(F.col("group"))
        )
        groups, totals, num_groups = _aggregate_group_loads(df)

    is_heavy = (
        F.greatest(
            *[F.col(load) / max(total, 1) for load, total in zip(LOAD_COLUMNS, totals)]
        )
        >= heavy_share
    )
    capacity = np.tile(np.divide(totals, num_shards), (num_shards, 1))
    heavy = materialize(_pack_lanes(groups.filter(is_heavy), 1, capacity))
    used = np.zeros_like(capacity)
    for shard, *loads in heavy.groupBy("shard").sum(*LOAD_COLUMNS).collect():
        used[shard] = loads
    light = _pack_lanes(
        groups.filter(~is_heavy),
        math.ceil(num_groups / (num_shards * lane_depth)),
        np.maximum(capacity - used, 0),
    )

    assigned = materialize(
        skew_join(
            df.drop(*LOAD_COLUMNS), heavy.union(light).select("group", "shard"), "group"
        )
    )
    return unwrap_rows(
        number_within(
            assigned, totals[2], "shard", ["id", "stand_in", "group"], "slot"
        ),
        "shard",
        "slot",
    )


def write_shards(df: DataFrame, location: str) -> None:
    """Write Parquet files to a new directory, partitioned by `shard` and sorted by `slot`."""
    df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    ).write.parquet(location, partitionBy="shard")


def place_by_dot_product(loads: np.ndarray, capacity: np.ndarray) -> np.ndarray:
    """Return a bin index for each row of `loads`, given the free `capacity` of each bin.

    Among the bins that can fit its bytes, an item is assigned to the one that maximizes the dot product of its
    load and the free capacity. If none fits, it goes to the bin with the most free bytes. Each dimension is
    normalized by the load that remains to be placed.

    The largest items are placed first, and the smallest last to fill the gaps. The rest keep their input order, so
    that bins with little row capacity can receive long items and bins with little byte capacity short ones.
    """
    order = np.argsort(
        -(loads / np.maximum(loads.sum(axis=0), 1)).sum(axis=1), kind="stable"
    )
    tail_size = max(len(loads) // 8, 8 * len(capacity))
    order[tail_size:-tail_size].sort()
    capacity = capacity.astype(float)
    remaining_load = loads.sum(axis=0) + 1.0
    bins = np.empty(len(loads), np.int32)
    for item in order:
        load = loads[item]
        spare_bytes = capacity[:, 0] - load[0]
        bins[item] = np.where(
            spare_bytes >= 0,
            np.maximum(capacity, 0) @ (load / remaining_load**2),
            spare_bytes,
        ).argmax()
        capacity[bins[item]] -= load
        remaining_load -= load
    return bins


def _aggregate_group_loads(df: DataFrame) -> tuple[DataFrame, list[int], int]:
    """Return the per-group loads, their totals, and the number of groups."""
    sums = [F.coalesce(F.sum(load), F.lit(0)).alias(load) for load in LOAD_COLUMNS]
    groups, metrics = materialize_measuring(
        df.groupBy("group").agg(*sums), *sums, F.count("*").alias("groups")
    )
    return groups, [metrics[load] for load in LOAD_COLUMNS], metrics["groups"]


def _pack_lanes(groups: DataFrame, num_lanes: int, capacity: np.ndarray) -> DataFrame:
    """Assign each group a `shard`. Each lane distributes its load across the shards in proportion to `capacity`."""
    shares = capacity / np.maximum(capacity.sum(axis=0), 1e-9)

    def pack_lane(lane_key: tuple, lane: pa.Table) -> pa.Table:
        lane = lane.sort_by("group").drop_columns("lane")
        loads = np.column_stack([lane[load].to_numpy() for load in LOAD_COLUMNS])
        rng = np.random.default_rng(lane_key[0].as_py())
        return lane.append_column(
            "shard",
            pa.array(
                _find_most_balanced_placement(loads, shares * loads.sum(axis=0), rng)
            ),
        )

    ship_library(groups.sparkSession.sparkContext)
    bucketed = groups.withColumn("lane", F.pmod("group", F.lit(max(num_lanes, 1))))
    return bucketed.groupBy("lane").applyInArrow(
        pack_lane, "group bigint, bytes bigint, tokens bigint, rows bigint, shard int"
    )


def _find_most_balanced_placement(
    loads: np.ndarray, capacity: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Return the most balanced of several placements. Each permutes both items and bins, so ties favour no bin."""

    def place_in_random_order() -> np.ndarray:
        items = rng.permutation(len(loads))
        bins = rng.permutation(len(capacity)).astype(np.int32)
        return bins[place_by_dot_product(loads[items], capacity[bins])][
            np.argsort(items)
        ]

    def compute_imbalance(bins: np.ndarray) -> float:
        bin_loads = np.column_stack(
            [np.bincount(bins, load, len(capacity)) for load in loads.T]
        )
        return (
            np.abs(bin_loads - capacity).max(axis=0) / np.maximum(loads.sum(axis=0), 1)
        ).sum()

    return min(
        (place_in_random_order() for _ in range(PLACEMENT_ATTEMPTS)),
        key=compute_imbalance,
    )
