"""Exact set overlap join: find pairs of sets that share a minimum number of members."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlake.operators.joins import skew_join, shuffle_join
from chatterlake.operators.ranking import top_per_key
from chatterlake.sources.scratch import materialize

TILE_SIZE = 1_000


def find_overlapping_sets(
    memberships: DataFrame, min_shared: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return pairs `set_a` < `set_b` with `shared` >= `min_shared`, given distinct (`set_id`, `member`) rows.

    A self-join on `member` would grow quadratically for a member that is in nearly every set. Prefix filtering
    avoids this by excluding each set's suffix, its `min_shared - 1` most frequent members. The rarest member shared
    by a qualifying pair is in neither suffix, so joining on the prefixes finds every such pair (Chaudhuri et al., "A
    Primitive Operator for Similarity Joins", 2006). Suffix members are then checked for candidate pairs only.
    `memberships` is read twice.
    """
    member_frequencies = (
        memberships.groupBy("member")
        .agg(F.count("*").alias("spread"))
        .filter("spread > 1")
    )
    shared_memberships = materialize(
        skew_join(memberships, member_frequencies, "member")
    )
    most_frequent = top_per_key(
        shared_memberships,
        ["set_id"],
        [F.desc("spread"), F.desc("member")],
        min_shared,
        "place",
    )
    suffixes = materialize(
        most_frequent.groupBy("set_id")
        .agg(
            F.collect_list(F.when(F.col("place") < min_shared, F.col("member"))).alias(
                "held"
            ),
            F.max("place").alias("places"),
        )
        .filter(F.col("places") == min_shared)
        .drop("places")
    )
    probes = skew_join(shared_memberships, suffixes, "set_id").filter(
        ~F.array_contains("held", F.col("member"))
    )
    candidates = _count_shared_probes(probes, tile_size)
    for side in ("a", "b"):
        candidates = skew_join(
            candidates, suffixes.toDF(f"set_{side}", f"held_{side}"), f"set_{side}"
        )

    # Emit one row per pair with its prefix overlap count, plus one per suffix member to look up in the other set.
    lookups = candidates.selectExpr(
        "set_a",
        "set_b",
        """inline(concat(
            array(struct(set_a AS set_id, NULL AS member, meetings AS found)),
            transform(held_a, m -> struct(set_b AS set_id, m AS member, 0L AS found)),
            transform(array_except(held_b, held_a), m -> struct(set_a AS set_id, m AS member, 0L AS found))
        ))""",
    )
    return (
        skew_join(lookups, shared_memberships, ["set_id", "member"], "left")
        .groupBy("set_a", "set_b")
        .agg((F.sum("found") + F.count("spread")).alias("shared"))
        .filter(F.col("shared") >= min_shared)
    )


def _count_shared_probes(probes: DataFrame, tile_size: int) -> DataFrame:
    """Count the probe (prefix) members shared by each pair of sets.

    Sets containing a frequent member are hashed into tiles, and each pair of tiles gets its own join key, so a
    key matches about `tile_size` rows on each side regardless of the member's frequency.
    """
    tiled = probes.withColumn("tiles", F.ceil(F.col("spread") / tile_size)).withColumn(
        "tile", F.pmod(F.xxhash64("set_id"), "tiles")
    )

    def build_join_side(side: str, other_side: str) -> DataFrame:
        return tiled.select(
            "member",
            F.col("set_id").alias(f"set_{side}"),
            F.col("tile").alias(f"tile_{side}"),
            F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias(
                f"tile_{other_side}"
            ),
        )

    return (
        shuffle_join(
            build_join_side("a", "b"),
            build_join_side("b", "a"),
            ["member", "tile_a", "tile_b"],
        )
        .filter(F.col("set_a") < F.col("set_b"))
        .groupBy("set_a", "set_b")
        .agg(F.count("*").alias("meetings"))
    )
