"""Connected components by set overlap within each group, computed without enumerating all pairs."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlake.llm.arrays import lengths_to_bounds, concat_ranges, reduce_segments
from chatterlake.llm.tasks import ship_library
from chatterlake.operators.joins import broadcast_if_few_rows, skew_join
from chatterlake.sources.scratch import materialize, materialize_measuring

BLOCK_BYTES = 4 << 20
SEEDS_PER_GROUP = 16

_LINKS_PER_BATCH = 50_000
_LINK_SCHEMA = "group bigint, node bigint, root bigint, cut boolean, attached boolean"


@dataclass(frozen=True)
class OverlapCriterion:
    """The set-overlap condition for linking two members.

    `items` decodes a member's payload into an array of distinct integers. `needed` returns the minimum overlap for
    two sets of the given sizes; it must be vectorized, at least 1, and non-decreasing in both sizes.
    """

    items: Callable[[bytes], np.ndarray]
    needed: Callable[[np.ndarray, int], np.ndarray]


def link_groups(
    members: DataFrame, criterion: OverlapCriterion, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Link each group's members (`group`, `node`, `payload`) with the same connectivity as an all-pairs comparison.

    Returns (`group`, `node`, `root`) rows for nodes with at least one link. A group that fits in `block_bytes` has
    one root per connected component. Larger groups are flagged `cut` and processed in tiles, so a node may have
    several roots, all in its own component:

    1. The group is hash-partitioned into blocks, and a few seed members are replicated to every block. Members that
       reach the largest seed component are marked `attached`: they are transitively connected and need not be
       compared with each other. For a group of duplicates this pass is sufficient and takes linear time.
    2. Each block of unattached members is compared with every block of the group, so no link is missed.
    """
    members = materialize(members.withColumn("bytes", F.length("payload")))
    num_blocks = F.ceil(F.sum("bytes") / block_bytes)
    sizes = members.groupBy("group").agg(
        F.count("*").alias("size"), num_blocks.alias("blocks")
    )
    large_groups, metrics = materialize_measuring(
        sizes.filter("blocks > 1 AND size > 2"), F.count("*").alias("groups")
    )
    large_groups = broadcast_if_few_rows(large_groups, metrics["groups"])

    links = materialize(
        _link_tiles(
            _build_seeded_tiles(skew_join(members, large_groups, "group", "left")),
            criterion,
        )
    )
    if not metrics["groups"]:
        return links.drop("attached")
    attached = links.filter("attached").select("group", "node", "attached").distinct()
    large_group_members = skew_join(
        skew_join(members, large_groups, "group", "left_semi"),
        attached,
        ["group", "node"],
        "left",
    )
    return links.unionByName(
        _link_tiles(
            _build_block_pair_tiles(large_group_members, block_bytes), criterion
        )
    ).drop("attached")


def _build_seeded_tiles(members: DataFrame) -> DataFrame:
    is_split = F.col("blocks").isNotNull()
    is_seed = is_split & (F.pmod(F.xxhash64("group", "node"), "size") < SEEDS_PER_GROUP)
    block = F.pmod(F.xxhash64("node"), F.coalesce("blocks", F.lit(1)))
    tiles = F.when(is_seed, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(
        F.array(block)
    )
    return members.withColumns({"cut": is_split, "seed": is_seed}).withColumn(
        "tile", F.explode(tiles)
    )


def _build_block_pair_tiles(members: DataFrame, block_bytes: int) -> DataFrame:
    """Build one tile for each pair of a group's blocks in which at least one block holds unattached members."""
    is_unattached = F.col("attached").isNull()
    block_counts = members.groupBy("group").agg(
        F.ceil(
            F.sum(F.when(is_unattached, F.col("bytes")).otherwise(0)) / block_bytes
        ).alias("loose"),
        F.ceil(
            F.sum(F.when(is_unattached, 0).otherwise(F.col("bytes"))) / block_bytes
        ).alias("firm"),
    )
    num_unattached_blocks = F.col("loose")
    num_blocks = F.col("loose") + F.col("firm")
    block = F.when(
        is_unattached, F.pmod(F.xxhash64("node"), num_unattached_blocks)
    ).otherwise(num_unattached_blocks + F.pmod(F.xxhash64("node"), "firm"))
    paired_blocks = F.sequence(
        F.lit(0), F.when(is_unattached, num_blocks).otherwise(num_unattached_blocks) - 1
    )
    tiles = F.transform(
        paired_blocks,
        lambda other: F.least(block, other) * num_blocks + F.greatest(block, other),
    )
    return (
        skew_join(members, block_counts.filter(num_unattached_blocks > 0), "group")
        .withColumns({"cut": F.lit(True), "seed": F.lit(False)})
        .withColumn("tile", F.explode(tiles))
    )


def _link_tiles(members: DataFrame, criterion: OverlapCriterion) -> DataFrame:
    """Link the members within each tile.

    Most tiles have only two or three members, so they are streamed in sorted order to avoid one UDF call per tile.
    """

    def iter_links(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for (group, _, is_split), tile_rows in groupby(
            rows, lambda row: (row["group"], row["tile"], row["cut"])
        ):
            tile = list(tile_rows)
            if len(tile) == 1:
                continue
            sets = [criterion.items(member["payload"]) for member in tile]
            roots = connect_sets(sets, criterion)
            seed_root = None
            if seeds := [i for i, member in enumerate(tile) if member["seed"]]:
                seed_root = roots[
                    seeds[
                        np.bincount(
                            connect_sets([sets[i] for i in seeds], criterion)
                        ).argmax()
                    ]
                ]
            for i in np.flatnonzero(np.bincount(roots)[roots] > 1):
                node = tile[i]["node"]
                root = tile[roots[i]]["node"]
                yield {
                    "group": group,
                    "node": node,
                    "root": root,
                    "cut": is_split,
                    "attached": roots[i] == seed_root,
                }

    def iter_link_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        links = iter_links(batches)
        while batch_rows := list(islice(links, _LINKS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_rows)

    ship_library(members.sparkSession.sparkContext)
    return (
        members.select("group", "tile", "node", "payload", "cut", "seed")
        .repartition("group", "tile")
        .sortWithinPartitions("group", "tile", "node")
        .mapInArrow(iter_link_batches, _LINK_SCHEMA)
    )


def connect_sets(sets: list[np.ndarray], criterion: OverlapCriterion) -> np.ndarray:
    """Return, for each set, the index of the first set in its connected component.

    Each set is compared only with unvisited sets. Items that occur once are dropped first, so most pairs that
    merely share a passage can be pruned by their remaining item counts.
    """
    sizes = np.array([len(items) for items in sets])
    _, items, item_counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = item_counts[items] > 1
    shared_counts = reduce_segments(
        is_shared.astype(np.int64), lengths_to_bounds(sizes)
    )
    items, bounds = items[is_shared], lengths_to_bounds(shared_counts)

    roots = np.arange(len(sets))
    in_current = np.zeros(len(item_counts), np.int32)
    unvisited = np.flatnonzero(shared_counts >= criterion.needed(sizes, sizes.min()))
    frontier = []
    while len(unvisited):
        if not frontier:
            frontier = [unvisited[0]]
            unvisited = unvisited[1:]
        current = frontier.pop()
        min_overlaps = criterion.needed(sizes[unvisited], sizes[current])
        candidate_positions = np.flatnonzero(
            np.minimum(shared_counts[unvisited], shared_counts[current]) >= min_overlaps
        )
        candidates = unvisited[candidate_positions]
        current_items = items[bounds[current] : bounds[current + 1]]
        in_current[current_items] = 1
        overlaps = reduce_segments(
            in_current[
                items[concat_ranges(bounds[candidates], shared_counts[candidates])]
            ],
            lengths_to_bounds(shared_counts[candidates]),
        )
        in_current[current_items] = 0
        linked_positions = candidate_positions[
            overlaps >= min_overlaps[candidate_positions]
        ]
        roots[unvisited[linked_positions]] = roots[current]
        frontier.extend(unvisited[linked_positions])
        unvisited = np.delete(unvisited, linked_positions)
    return roots
