"""Graph algorithms implemented as iterative joins.

Intermediate results are checkpointed to shared scratch storage, which truncates the plan and limits recomputation
after an executor loss to the work since the last checkpoint. A node's neighbours are never collected into one row.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlake.operators.joins import broadcast_if_few_rows, skew_join, shuffle_join
from chatterlake.sources.scratch import (
    LoopCheckpointer,
    materialize,
    materialize_measuring,
)

ROOTED = "rooted"
ORPHANED = "orphaned"
CYCLIC = "cyclic"

CHECKPOINT_INTERVAL = 5
_ALL_NODES_ID = -1


def find_roots(nodes: DataFrame) -> DataFrame:
    """Resolve the root of each `node` by following `parent` links, adding `root`, `depth` and `status`.

    A chain is rooted if it reaches a node with no parent, orphaned if it reaches a parent missing from `nodes`,
    and cyclic if it never terminates. Only rooted nodes have a root and a depth. Each iteration advances the
    unresolved nodes to their ancestor's ancestor (pointer jumping), so chains of length n take log n iterations.
    `nodes` is read several times, and its other columns are preserved.
    """
    parents = nodes.selectExpr("node AS parent", "parent IS NULL AS _is_root")
    state = skew_join(
        nodes.filter("parent IS NOT NULL"), parents, "parent", "left"
    ).select(
        *nodes.columns,
        F.col("parent").alias("root"),
        F.lit(1).cast("bigint").alias("depth"),
        F.when(F.col("_is_root"), ROOTED)
        .when(F.col("_is_root").isNull(), ORPHANED)
        .alias("status"),
        F.lit(False).alias("_reported"),
    )
    resolved_batches = []
    while True:
        state, counts = materialize_measuring(
            state,
            F.expr("count_if(status IS NOT NULL AND NOT _reported) AS settled"),
            F.expr("count_if(status IS NULL) AS open"),
        )
        # Each iteration resolves at least one node of any unresolved acyclic chain, so no progress means only cycles remain.
        if not counts["settled"] or not counts["open"]:
            break
        resolved_batches.append(state.filter("status IS NOT NULL"))
        state = _jump_pointers(state, nodes.columns, counts["open"])
    children = (
        reduce(DataFrame.unionByName, resolved_batches, state)
        .filter("NOT _reported")
        .drop("_reported")
    )

    is_rooted = F.col("status") == ROOTED
    result_columns = {
        "root": F.when(is_rooted, F.col("root")),
        "depth": F.when(is_rooted, F.col("depth").cast("int")),
        "status": F.coalesce("status", F.lit(CYCLIC)),
    }
    roots = nodes.filter("parent IS NULL").selectExpr(
        "*", "node AS root", "0 AS depth", f"'{ROOTED}' AS status"
    )
    return roots.unionByName(children.withColumns(result_columns))


def _jump_pointers(
    state: DataFrame, columns: list[str], unresolved_count: int
) -> DataFrame:
    """Advance each unresolved node's `root` pointer to the `root` of the node it points to.

    Later jumps can only reach nodes that an unresolved node currently points to. All other resolved nodes are
    pruned, so the working set shrinks with every iteration.
    """
    unresolved = state.filter("status IS NULL")
    ancestors = state.selectExpr("node AS root", "struct(root, depth, status) AS _up")
    advanced = skew_join(
        ancestors, broadcast_if_few_rows(unresolved, unresolved_count), "root"
    ).selectExpr(
        *columns, "_up.root", "depth + _up.depth AS depth", "_up.status", "_reported"
    )
    targets = broadcast_if_few_rows(
        unresolved.selectExpr("root AS node").distinct(), unresolved_count
    )
    resolved_targets = shuffle_join(
        state.filter("status IS NOT NULL"), targets, "node", "left_semi"
    )
    return advanced.unionByName(resolved_targets.withColumn("_reported", F.lit(True)))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of an undirected graph without self-loops with the smallest node in its `component`.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). These never increase the edge count and converge quickly even on long chains. Edges are always
    oriented from the larger node to the smaller one.
    """
    source = F.col("source")
    target = F.col("target")
    min_target = F.col("lowest")
    oriented_edges = edges.select(
        F.greatest(source, target).alias("source"),
        F.least(source, target).alias("target"),
    )
    max_edge_count = edges.count()
    checkpointer = LoopCheckpointer()

    def get_min_targets(df: DataFrame, node_col: str) -> DataFrame:
        return broadcast_if_few_rows(
            df.groupBy(source.alias(node_col)).agg(F.min(target).alias("lowest")),
            max_edge_count,
        )

    while True:
        # Large star: redirect each edge to the smallest neighbour of its target.
        joined = skew_join(
            oriented_edges, get_min_targets(oriented_edges, "target"), "target", "left"
        )
        redirected = joined.select(
            source,
            F.coalesce(min_target, target).alias("target"),
            min_target.isNotNull().alias("moved"),
        )
        # Small star: keep each node's edge to its smallest target and connect its other targets to that one.
        is_non_min_target = target != min_target
        oriented_edges, changes = checkpointer.materialize_measuring(
            skew_join(redirected, get_min_targets(redirected, "source"), "source")
            .groupBy(
                F.when(is_non_min_target, target).otherwise(source).alias("source"),
                min_target.alias("target"),
            )
            .agg(F.bool_or(F.col("moved") | is_non_min_target).alias("changed")),
            F.count_if("changed").alias("edges"),
        )
        if not changes["edges"]:
            break
    roots = oriented_edges.selectExpr(
        "target AS node", "target AS component"
    ).distinct()
    return oriented_edges.selectExpr(
        "source AS node", "target AS component"
    ).unionByName(roots)


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute weighted PageRank from `source`, `target` and `weight` columns. `edges` is read twice.

    Returns `weight_in`, `weight_out` and `rank` for each `node`. Ranks start at 1/N and always sum to 1: any rank
    not propagated along edges, including that of dangling nodes, is redistributed uniformly.

    A node's rank is this uniform share plus its incoming contributions. One virtual node holds the uniform share
    and propagates it on behalf of all nodes. Each iteration is therefore a single join and sum over only the nodes
    that receive contributions, with no global aggregate. Transitions are shuffled at most once between checkpoints.
    """
    endpoints = edges.selectExpr(
        "stack(2, source, 0L, weight, target, weight, 0L) AS (node, weight_in, weight_out)"
    )
    weights = endpoints.groupBy("node").agg(
        *[F.sum(column).alias(column) for column in ("weight_in", "weight_out")]
    )
    nodes, counts = materialize_measuring(
        weights.withColumn("id", F.monotonically_increasing_id()),
        F.count("*").alias("nodes"),
        F.count_if(F.col("weight_in") > 0).alias("receivers"),
    )
    node_count = max(counts["nodes"], 1)
    transitions = materialize(_build_transitions(edges, nodes, node_count, damping))
    checkpointer = LoopCheckpointer()

    state = edges.sparkSession.range(_ALL_NODES_ID, 0, numPartitions=1).withColumn(
        "amount", F.lit(1 / node_count)
    )
    for iteration in range(1, iterations + 1):
        contributions = skew_join(
            transitions, broadcast_if_few_rows(state, counts["receivers"] + 1), "id"
        )
        state = (
            contributions.groupBy("to")
            .agg(F.expr("sum(amount * share)"))
            .toDF("id", "amount")
        )
        if iteration % CHECKPOINT_INTERVAL == 0 or iteration == iterations:
            state = checkpointer.materialize(state)

    rank = state.filter(F.col("id") == _ALL_NODES_ID).select(
        "amount"
    ).scalar() + F.coalesce("amount", F.lit(0.0))
    return shuffle_join(nodes, state, "id", "left").select(
        *weights.columns, rank.alias("rank")
    )


def _build_transitions(
    edges: DataFrame, nodes: DataFrame, node_count: int, damping: float
) -> DataFrame:
    """Build the transition matrix: the `share` of its amount that node `id` sends to node `to` per iteration."""
    edges_with_target_id = skew_join(
        edges, nodes.selectExpr("node AS target", "id AS to"), "target"
    )
    edge_transitions = skew_join(
        edges_with_target_id, nodes.withColumnRenamed("node", "source"), "source"
    ).select(
        "id",
        "weight_in",
        "to",
        (damping * F.col("weight") / F.col("weight_out")).alias("share"),
    )
    teleport_prob = F.when(F.col("weight_out") > 0, 1 - damping).otherwise(1.0)
    teleports = nodes.select(
        "id",
        "weight_in",
        F.lit(_ALL_NODES_ID).alias("to"),
        (teleport_prob / node_count).alias("share"),
    )
    sender_ids = F.array_compact(
        F.array(F.lit(_ALL_NODES_ID), F.when(F.col("weight_in") > 0, F.col("id")))
    )
    return (
        edge_transitions.unionByName(teleports)
        .withColumn("id", F.explode(sender_ids))
        .groupBy("id", "to")
        .agg(F.sum("share").alias("share"))
    )
