"""Engagement metrics: a post's reactions relative to its audience size."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from chatterlake.functions.columns import percent
from chatterlake.vocabulary import TIKTOK


def total(*counter_cols: str) -> Column:
    """Sum counter columns, treating nulls as 0 and using floating point to avoid integer overflow."""
    return sum((F.coalesce(column, F.lit(0)) for column in counter_cols), F.lit(0.0))


def reactions() -> Column:
    """Sum a post's likes, comments and shares. Only TikTok reports shares."""
    return total("like_count", "comment_count", "share_count")


def audience_size() -> Column:
    """Return the view count on TikTok, or the author's follower count on Instagram, which does not report views."""
    reach = F.when(F.col("platform") == TIKTOK, F.col("view_count")).otherwise(
        F.col("author_followers")
    )
    return reach.cast("double")


def engagement_rate(reaction_count: Column, reach: Column) -> Column:
    """Return reactions as a percentage of `reach`, or 0 if `reach` is null or not positive."""
    return F.coalesce(percent(reaction_count, reach), F.lit(0.0))
