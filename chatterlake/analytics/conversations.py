"""Reply graph analytics: threads, response times, user influence and community detection.

These jobs self-join the comments, so each one first materializes only the columns it needs.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlake.dashboard.posts import ACCOUNT_KEY, join_posts, scored
from chatterlake.functions.columns import percent
from chatterlake.functions.sentiment import count_labels
from chatterlake.functions.times import seconds_between
from chatterlake.operators.graph import (
    ROOTED,
    connected_components,
    find_roots,
    page_rank,
)
from chatterlake.operators.joins import skew_join, shuffle_join
from chatterlake.operators.median import exact_median
from chatterlake.sources.scratch import materialize


def resolve_threads(
    comments: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return each comment's thread root, depth and status (rooted, orphaned or cyclic), plus `extra_columns`."""
    nodes = materialize(
        comments.selectExpr(
            "comment_key AS node", "platform", "parent_key AS parent", *extra_columns
        )
    )
    return find_roots(nodes).withColumnsRenamed(
        {
            "node": "comment_key",
            "parent": "parent_key",
            "root": "root_key",
            "status": "thread_status",
        }
    )


def summarize_threads(comments: DataFrame) -> DataFrame:
    """Aggregate reply count, depth, participants and reply sentiment for each thread that has replies."""
    rooted_comments = resolve_threads(
        comments, ["post_key", "commenter_id", "sentiment_label", "created_at"]
    ).filter(F.col("thread_status") == ROOTED)
    is_reply = F.col("depth") > 0
    reply_only_columns = {
        name: F.when(is_reply, F.col(name))
        for name in ("sentiment_label", "created_at")
    }
    thread_stats = (
        rooted_comments.withColumns(reply_only_columns)
        .groupBy("root_key")
        .agg(
            F.count_if(is_reply).alias("thread_replies"),
            F.max("depth").alias("max_depth"),
            F.count_distinct("commenter_id").alias("participant_count"),
            *count_labels(["positive", "negative"], suffix="replies"),
            F.max("created_at").alias("last_reply_at"),
        )
        .filter("thread_replies > 0")
    )
    roots = rooted_comments.filter("depth = 0").selectExpr(
        "root_key", "post_key", "sentiment_label AS root_label"
    )
    return shuffle_join(roots, thread_stats, "root_key")


def compute_response_times(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Compute the post author's direct reply rate and median response time per account and sentiment label."""
    materialized_comments = materialize(
        comments.select(
            "comment_key",
            "parent_key",
            "post_key",
            "commenter_user_key",
            "created_at",
            "sentiment_label",
        )
    )
    group_keys = [*ACCOUNT_KEY, "sentiment_label"]
    received = join_posts(
        scored(materialized_comments), posts, [*ACCOUNT_KEY, "author_user_key"]
    ).filter("commenter_user_key != author_user_key")
    received = materialize(
        received.select("comment_key", "author_user_key", "created_at", *group_keys)
    )
    replies = materialized_comments.selectExpr(
        "parent_key AS comment_key",
        "commenter_user_key AS author_user_key",
        "created_at AS answered_at",
    )
    response_seconds = seconds_between("created_at", "answered_at")
    answered = materialize(
        skew_join(replies, received, ["comment_key", "author_user_key"])
        .groupBy("comment_key", *group_keys)
        .agg(F.min(F.when(response_seconds >= 0, response_seconds)).alias("seconds"))
    )
    counts = (
        received.select(*group_keys, F.lit(False).alias("answered"))
        .unionByName(answered.select(*group_keys, F.lit(True).alias("answered")))
        .groupBy(*group_keys)
        .agg(
            F.count_if(~F.col("answered")).alias("received_comments"),
            F.count_if("answered").alias("answered_comments"),
        )
        .withColumn(
            "answered_pct",
            percent(F.col("answered_comments"), F.col("received_comments")),
        )
    )
    return shuffle_join(
        counts,
        exact_median(answered, group_keys, "seconds", "median_response_seconds"),
        group_keys,
        "left",
    )


def influence(
    posts: DataFrame, comments: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank of users across both platforms.

    Each comment is an edge from its author to the parent comment's author, or to the post's author if no parent is found.
    """
    reply_links = _build_reply_links(comments, "post_key")
    parents = reply_links.selectExpr(
        "comment_key AS parent_key", "source AS target", "true AS has_parent"
    )
    authors = posts.select(
        "post_key",
        F.when(F.col("user_id").isNotNull(), F.col("author_user_key")).alias("author"),
    )
    replies = skew_join(
        reply_links.filter(F.col("parent_key").isNotNull()),
        parents,
        "parent_key",
        "left",
    )
    all_links = replies.unionByName(
        reply_links.filter(F.col("parent_key").isNull()), allowMissingColumns=True
    )
    target = F.when(F.col("has_parent"), F.col("target")).otherwise(F.col("author"))
    edges = materialize(
        skew_join(all_links, authors, "post_key", "left")
        .withColumn("target", target)
        .filter("source != target")
        .groupBy("platform", "source", "target")
        .agg(F.count("*").alias("weight"))
    )
    node_platforms = _explode_edge_endpoints(edges).distinct()
    return shuffle_join(
        node_platforms, page_rank(edges, iterations, damping), "node"
    ).toDF("user_key", "platform", "links_in", "links_out", "influence")


def detect_communities(comments: DataFrame) -> DataFrame:
    """Find the connected components of the mutual-reply graph, each identified by its smallest user key."""
    reply_links = _build_reply_links(comments)
    replies = skew_join(
        reply_links,
        reply_links.selectExpr("comment_key AS parent_key", "source AS target"),
        "parent_key",
    )
    is_ascending = F.col("source") < F.col("target")
    mutual_edges = materialize(
        replies.filter("source != target")
        .groupBy(
            "platform",
            F.least("source", "target").alias("low"),
            F.greatest("source", "target").alias("high"),
        )
        .agg((F.bool_or(is_ascending) & F.bool_or(~is_ascending)).alias("mutual"))
        .filter("mutual")
        .selectExpr("platform", "low AS source", "high AS target")
    )
    degrees = _explode_edge_endpoints(mutual_edges).groupBy("node", "platform").count()
    components = connected_components(mutual_edges)
    component_sizes = components.groupBy("component").agg(
        F.count("*").alias("community_size")
    )
    return skew_join(
        shuffle_join(degrees, components, "node"), component_sizes, "component"
    ).selectExpr(
        "node AS user_key",
        "platform",
        "count AS partner_count",
        "component AS community_key",
        "community_size",
    )


def _explode_edge_endpoints(edges: DataFrame) -> DataFrame:
    return edges.select(
        F.explode(F.array("source", "target")).alias("node"), "platform"
    )


def _build_reply_links(comments: DataFrame, *extra_columns: str) -> DataFrame:
    """Materialize each comment with its parent key and the commenter's user key as `source` (null if unknown)."""
    commenter_key = F.when(
        F.col("commenter_id").isNotNull(), F.col("commenter_user_key")
    ).alias("source")
    return materialize(
        comments.select(
            "comment_key", "parent_key", "platform", commenter_key, *extra_columns
        )
    )
