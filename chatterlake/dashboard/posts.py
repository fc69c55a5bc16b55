"""Prepare posts and comments for the dashboard reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatterlake.functions.columns import unpivot_columns
from chatterlake.functions.engagement import audience_size, engagement_rate, reactions
from chatterlake.models.dates import DEFAULT_CALENDAR, Calendar
from chatterlake.operators.joins import skew_join

ACCOUNT_KEY = ("platform", "username")

COUNTERS = {"likes": "like_count", "views": "view_count", "comments": "comment_count"}
METRICS = {**COUNTERS, "engagement": "engagement_rate"}

POST_COLUMNS = (
    "post_key",
    "platform",
    "post_description",
    "post_url",
    "cover_image_url",
    "like_count",
    "comment_count",
    "view_count",
    "share_count",
    "date_day",
    "username",
    "author_followers",
    "engagement_rate",
)


def rated_posts(
    posts: DataFrame, users: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return posts in the calendar range with `date_day`, author username, follower count and engagement rate."""
    authors = users.select(
        F.col("user_key").alias("author_user_key"), "username", "author_followers"
    )
    dated_posts = posts.drop("username", "author_followers").withColumnRenamed(
        "created_date_key", "date_day"
    )
    return skew_join(
        dated_posts.filter(calendar.contains(F.col("date_day"))),
        authors,
        "author_user_key",
        "left",
    ).withColumn("engagement_rate", engagement_rate(reactions(), audience_size()))


def shown_posts(
    posts: DataFrame, users: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return the `rated_posts` visible on the dashboard. The account filter never matches a null username."""
    return rated_posts(posts, users, calendar).filter(F.col("username").isNotNull())


def join_posts(
    df: DataFrame, posts: DataFrame, post_cols: Sequence[str] = ()
) -> DataFrame:
    """Inner join comments or summary rows to `posts` on `post_key`, adding `post_cols`."""
    return skew_join(df, posts.select("post_key", *post_cols), "post_key")


def scored(comments: DataFrame) -> DataFrame:
    return comments.filter(F.col("sentiment_label").isNotNull())


def unpivot_metrics() -> Column:
    """Return a generator column that unpivots a post's metrics into (`metric`, `value`) rows."""
    return unpivot_columns(
        {name: F.col(column).cast("double") for name, column in METRICS.items()},
        "metric",
        "value",
    )
