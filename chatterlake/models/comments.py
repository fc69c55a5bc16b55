"""Comment fact table: the latest version of each comment across both platforms."""

import sys

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlake.functions.keys import surrogate_key
from chatterlake.models.staging import COMMENT_MODELS, flatten
from chatterlake.operators.joins import shuffle_join
from chatterlake.operators.ranking import first_per_key
from chatterlake.sources.warehouse import GOLD, TableSpec

COMMENT_FACTS = TableSpec(GOLD, "fct_social_comments", key=("comment_key",))

COMMENT_FACT_COLUMNS = (
    "comment_key",
    "post_key",
    "commenter_user_key",
    "platform",
    "native_comment_id",
    "native_post_id",
    "commenter_id",
    "commenter_username",
    "comment_text",
    "created_at",
    "like_count",
    "reply_count",
    "parent_comment_id",
    "is_pinned",
    "is_liked_by_post_owner",
    "sentiment_score",
    "sentiment_label",
    "sentiment_strength",
    "sentiment_scored_at",
    "ingested_at",
)

SENTIMENT_COLUMNS = ("sentiment_score", "sentiment_label", "sentiment_strength")

# Sort key for deduplication: the comment version with the highest values is the latest.
VERSION_COLUMNS = ("ingested_at", "event_id")

_FACT_COLUMN_MAPPING = {
    "comment_id": "native_comment_id",
    "post_id": "native_post_id",
    "user_id": "commenter_id",
    "author_username": "commenter_username",
    "comment_like_count": "like_count",
}
_STAGED_COLUMNS = (
    *_FACT_COLUMN_MAPPING,
    *COMMENT_FACT_COLUMNS,
    "language",
    "parent_reply_id",
)


def get_latest_comments(events: DataFrame) -> DataFrame:
    """Return the latest ingested version of each comment, with surrogate keys but without sentiment.

    In addition to the fact columns, the result includes `event_id`, `language` and `parent_key`. On both platforms,
    `parent_key` is the key of the parent comment, or null for a top-level comment.
    """
    versions = flatten(events, COMMENT_MODELS, _STAGED_COLUMNS).withColumn(
        "comment_key", surrogate_key("comment_id")
    )
    parent_id = F.coalesce("parent_reply_id", "parent_comment_id")
    return (
        first_per_key(
            versions, ["comment_key"], [F.desc(column) for column in VERSION_COLUMNS]
        )
        .withColumns(
            {
                "post_key": surrogate_key("post_id"),
                "commenter_user_key": surrogate_key("user_id"),
                "parent_key": F.when(
                    ~parent_id.isin("", "0"), surrogate_key(parent_id)
                ),
            }
        )
        .withColumnsRenamed(_FACT_COLUMN_MAPPING)
        .drop("username")
    )


def add_placeholder_event_id(stored: DataFrame) -> DataFrame:
    """Add a maximal `event_id` to stored rows, which lack one, so only a later `ingested_at` supersedes them."""
    return stored.withColumn("event_id", F.lit(chr(sys.maxunicode)))


def with_stored_sentiment(comments: DataFrame, scores: DataFrame) -> DataFrame:
    """Left join `comments` to the score table, replacing any existing sentiment columns."""
    sentiment = scores.select(
        "comment_key",
        *SENTIMENT_COLUMNS,
        F.col("scored_at").alias("sentiment_scored_at")
    )
    return shuffle_join(
        comments.drop(*SENTIMENT_COLUMNS, "sentiment_scored_at"),
        sentiment,
        "comment_key",
        "left",
    )


def build_comment_facts(comments: DataFrame, scores: DataFrame) -> DataFrame:
    return with_stored_sentiment(comments, scores).select(*COMMENT_FACT_COLUMNS)
