"""Audience analytics per account: top commenters, cohort retention and audience overlap."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatterlake.dashboard.posts import ACCOUNT_KEY, join_posts
from chatterlake.functions.columns import percent
from chatterlake.functions.sentiment import count_labels
from chatterlake.functions.text import extract_mentioned_handles
from chatterlake.functions.times import month_of
from chatterlake.operators.joins import skew_join, shuffle_join
from chatterlake.operators.overlap import find_overlapping_sets
from chatterlake.operators.ranking import top_per_key
from chatterlake.sources.scratch import materialize


def get_audience_comments(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Return comments by identified users other than the post's author, with the account's `username`."""
    identified_comments = comments.filter(F.col("commenter_id").isNotNull())
    return join_posts(
        identified_comments, posts, ["username", "author_user_key"]
    ).filter("commenter_user_key != author_user_key")


def get_top_commenters(
    audience_comments: DataFrame, users: DataFrame, n: int = 10
) -> DataFrame:
    """Return the top `n` commenters per account by comment count, breaking ties by total likes."""
    commenter_stats = audience_comments.groupBy(*ACCOUNT_KEY, "commenter_user_key").agg(
        F.count("*").alias("comment_count"),
        F.count_distinct("post_key").alias("post_count"),
        F.coalesce(F.sum("like_count"), F.lit(0)).alias("total_likes"),
        *count_labels(["positive", "negative"]),
    )
    order_by = [F.desc("comment_count"), F.desc("total_likes"), "commenter_user_key"]
    top_commenters = top_per_key(
        commenter_stats, ACCOUNT_KEY, order_by, n, "commenter_rank"
    )
    usernames = users.selectExpr(
        "user_key AS commenter_user_key", "username AS commenter_name"
    )
    return skew_join(top_commenters, usernames, "commenter_user_key", "left").select(
        *ACCOUNT_KEY,
        "commenter_rank",
        "commenter_user_key",
        "commenter_name",
        "comment_count",
        "post_count",
        "total_likes",
        "positive_count",
        "negative_count",
    )


def compute_cohort_retention(audience_comments: DataFrame) -> DataFrame:
    """Compute monthly commenter retention per account, with cohorts defined by the month of the first comment."""
    monthly_activity = (
        audience_comments.filter(F.col("created_at").isNotNull())
        .select(
            *ACCOUNT_KEY, "commenter_user_key", month_of("created_at").alias("month")
        )
        .distinct()
        .withColumn(
            "cohort_month",
            F.min("month").over(Window.partitionBy(*ACCOUNT_KEY, "commenter_user_key")),
        )
    )
    months_since = (
        F.months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    # Every member is active in the cohort's first month, so the maximum active count is the cohort size.
    cohort_size = F.max("active_commenters").over(
        Window.partitionBy(*ACCOUNT_KEY, "cohort_month")
    )
    return (
        monthly_activity.groupBy(*ACCOUNT_KEY, "cohort_month", months_since)
        .agg(F.count("*").alias("active_commenters"))
        .withColumn("cohort_size", cohort_size)
        .withColumn(
            "retention_pct", percent(F.col("active_commenters"), F.col("cohort_size"))
        )
    )


def overlap(audience_comments: DataFrame, min_shared: int = 3) -> DataFrame:
    """Return account pairs that share at least `min_shared` commenters, with their Jaccard similarity.

    User keys are platform-specific, so both accounts in a pair are always on the same platform.
    """
    account_id = F.concat_ws(":", *ACCOUNT_KEY).alias("set_id")
    memberships = materialize(
        audience_comments.select(
            account_id, F.col("commenter_user_key").alias("member")
        ).distinct()
    )
    audience_sizes = memberships.groupBy("set_id").count()
    pairs = find_overlapping_sets(memberships, min_shared)
    for side in ("a", "b"):
        pairs = skew_join(
            pairs, audience_sizes.toDF(f"set_{side}", f"audience_{side}"), f"set_{side}"
        )
    account_a = F.split("set_a", ":", 2)
    account_b = F.split("set_b", ":", 2)
    shared_count = F.col("shared")
    return pairs.select(
        account_a[0].alias("platform"),
        account_a[1].alias("username_a"),
        account_b[1].alias("username_b"),
        "audience_a",
        "audience_b",
        shared_count.alias("shared_commenters"),
        (
            shared_count / (F.col("audience_a") + F.col("audience_b") - shared_count)
        ).alias("jaccard"),
    )


def aggregate_mentions(comments: DataFrame, users: DataFrame) -> DataFrame:
    """Count comments, distinct commenters and sentiment labels per mentioned handle, with its user key if known."""
    mention_stats = (
        comments.filter(F.col("comment_text").contains("@"))
        .withColumn("handle", F.explode(extract_mentioned_handles("comment_text")))
        .groupBy("platform", "handle")
        .agg(
            F.count("*").alias("comment_count"),
            F.count_distinct("commenter_id").alias("commenter_count"),
            *count_labels(["positive", "negative"]),
        )
    )
    user_lookup = users.groupBy("platform", F.lower("username").alias("handle")).agg(
        F.min("user_key").alias("user_key")
    )
    return shuffle_join(user_lookup, mention_stats, ["platform", "handle"], "right")
