"""User dimension, built from the most complete observation of each author and commenter."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatterlake.functions.keys import surrogate_key
from chatterlake.models.staging import STAGING_MODELS, TIKTOK_POSTS, flatten
from chatterlake.operators.ranking import first_per_key
from chatterlake.sources.warehouse import GOLD, TableSpec

USERS = TableSpec(GOLD, "dim_users", key=("user_key",))

PROFILE_COLUMNS = ("author_followers", "author_total_posts", "author_is_verified")
USER_COLUMNS = (
    "user_key",
    "native_user_id",
    "username",
    "platform",
    *PROFILE_COLUMNS,
    "last_seen_at",
)


def extract_user_observations(events: DataFrame) -> DataFrame:
    """Extract the author's dimension columns and `event_id` from each version of a post or comment."""
    columns = ["user_id", "author_username", "author_total_videos", *PROFILE_COLUMNS]
    username = F.when(F.expr(TIKTOK_POSTS.condition), F.col("username")).otherwise(
        F.col("author_username")
    )
    return flatten(events, STAGING_MODELS, columns).select(
        surrogate_key("user_id").alias("user_key"),
        F.col("user_id").alias("native_user_id"),
        username.alias("username"),
        "platform",
        "author_followers",
        F.coalesce("author_total_posts", "author_total_videos").alias(
            "author_total_posts"
        ),
        "author_is_verified",
        F.col("ingested_at").alias("last_seen_at"),
        "event_id",
    )


def get_observation_sort_keys() -> list[Column]:
    """Return sort keys that rank observations (highest first): a non-null flag per profile column, then recency."""
    not_null_flags = [F.col(column).isNotNull() for column in PROFILE_COLUMNS]
    return [*not_null_flags, F.col("last_seen_at")]


def build_user_dimension(events: DataFrame) -> DataFrame:
    """Return the highest-ranked observation for each user, breaking ties by the greatest `event_id`."""
    order_by = [
        F.desc(sort_key) for sort_key in (*get_observation_sort_keys(), "event_id")
    ]
    return first_per_key(
        extract_user_observations(events), ["user_key"], order_by
    ).select(*USER_COLUMNS)
