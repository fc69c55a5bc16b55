"""Post fact table: the latest version of each post across both platforms."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlake.functions.keys import surrogate_key
from chatterlake.functions.times import day_of
from chatterlake.models.staging import POST_MODELS, flatten
from chatterlake.operators.ranking import first_per_key
from chatterlake.sources.warehouse import GOLD, TableSpec

POST_FACTS = TableSpec(GOLD, "fct_social_posts", key=("post_key",))

POST_FACT_COLUMNS = (
    "post_key",
    "author_user_key",
    "created_date_key",
    "native_post_id",
    "platform",
    "post_url",
    "post_description",
    "cover_image_url",
    "view_count",
    "like_count",
    "comment_count",
    "share_count",
    "favorite_count",
    "event_id",
    "ingested_at",
)


def get_post_versions(events: DataFrame) -> DataFrame:
    """Return all scraped versions of each post, with staging columns and keys."""
    return flatten(events, POST_MODELS).withColumns(
        {
            "post_key": surrogate_key("post_id"),
            "author_user_key": surrogate_key("user_id"),
            "created_date_key": day_of("created_at"),
            "native_post_id": F.col("post_id"),
        }
    )


def get_latest_posts(events: DataFrame) -> DataFrame:
    """Return the latest ingested version of each post. Nulls are not filled from older versions."""
    return first_per_key(
        get_post_versions(events),
        ["post_key"],
        [F.desc("ingested_at"), F.desc("event_id")],
    )


def build_post_facts(events: DataFrame) -> DataFrame:
    return get_latest_posts(events).select(*POST_FACT_COLUMNS)
