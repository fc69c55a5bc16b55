"""Time-series analytics over repeated scrapes, which the fact tables deduplicate to one row per key."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatterlake.functions.columns import percent
from chatterlake.functions.engagement import engagement_rate, total
from chatterlake.functions.times import month_of, seconds_between
from chatterlake.models.posts import get_post_versions
from chatterlake.models.users import extract_user_observations
from chatterlake.operators.ordering import as_of_join, with_adjacent_rows
from chatterlake.operators.ranking import first_per_key

_DELTA_COLUMNS = {
    "view_count": "views_gained",
    "like_count": "likes_gained",
    "comment_count": "comments_gained",
}


def compute_counter_growth(events: DataFrame, valid_staged: DataFrame) -> DataFrame:
    """Return each post's counters at every scrape, with deltas from the previous scrape.

    Staged rows are included because re-scrapes are never loaded into bronze. Bronze takes precedence on timestamp ties.
    """
    versions = get_post_versions(
        events.unionByName(valid_staged, allowMissingColumns=True)
    )
    dedup_order = [F.col("staged_id").isNotNull(), F.desc("event_id"), "staged_id"]
    snapshot_key = ["post_key", "ingested_at"]
    snapshots = first_per_key(versions, snapshot_key, dedup_order).select(
        *snapshot_key, *_DELTA_COLUMNS
    )
    return with_adjacent_rows(
        snapshots, "post_key", "ingested_at", list(_DELTA_COLUMNS)
    ).select(
        *snapshot_key,
        F.col("position").cast("int").alias("observation_no"),
        *_DELTA_COLUMNS,
        *[
            (F.col(counter) - F.col(f"previous.{counter}")).alias(delta_name)
            for counter, delta_name in _DELTA_COLUMNS.items()
        ],
        (seconds_between("previous.ingested_at", "ingested_at") / 3600).alias(
            "hours_elapsed"
        ),
    )


def extract_follower_snapshots(events: DataFrame) -> DataFrame:
    """Return the maximum follower count for each identified author and ingestion timestamp."""
    return (
        get_post_versions(events)
        .filter(F.col("user_id").isNotNull() & F.col("author_followers").isNotNull())
        .groupBy(
            "author_user_key",
            "platform",
            "user_id",
            F.col("ingested_at").alias("observed_at"),
        )
        .agg(F.max("author_followers").alias("followers"))
    )


def compute_monthly_followers(snapshots: DataFrame) -> DataFrame:
    """Compute each author's month-end follower count, forward-filling months without a scrape."""
    author_key = ["platform", "user_id"]
    month = F.col("month")
    author_window = Window.partitionBy(*author_key).orderBy("month")
    snapshots_with_month = snapshots.withColumn("month", month_of("observed_at"))
    month_end_snapshots = first_per_key(
        snapshots_with_month, [*author_key, "month"], [F.desc("observed_at")]
    ).withColumns(
        {
            "months_valid": F.coalesce(
                F.months_between(F.lead(month).over(author_window), month).cast("int"),
                F.lit(1),
            ),
            "earlier": F.lag("followers").over(author_window),
        }
    )
    month_offset = F.col("months_later")
    previous_followers = F.when(month_offset == 0, F.col("earlier")).otherwise(
        F.col("followers")
    )
    follower_change = F.col("followers") - previous_followers
    return month_end_snapshots.withColumn(
        "months_later", F.explode(F.sequence(F.lit(0), F.col("months_valid") - 1))
    ).select(
        *author_key,
        F.add_months(month, month_offset).alias("month_start"),
        "followers",
        (month_offset == 0).alias("observed"),
        follower_change.alias("follower_change"),
        percent(follower_change, previous_followers).alias("growth_pct"),
    )


def compute_engagement_at_publish(posts: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Compute likes and comments per 100 followers as of publish time, falling back to the next snapshot."""
    timestamped_posts = posts.filter(F.col("created_at").isNotNull()).select(
        "post_key",
        "platform",
        "author_user_key",
        "created_at",
        total("like_count", "comment_count").alias("reactions"),
    )
    follower_counts = snapshots.select("author_user_key", "observed_at", "followers")
    return as_of_join(
        timestamped_posts,
        follower_counts,
        "author_user_key",
        "created_at",
        "observed_at",
    ).select(
        "post_key",
        "platform",
        "created_at",
        "observed_at",
        F.col("followers").alias("followers_at_post"),
        engagement_rate(F.col("reactions"), F.col("followers")).alias(
            "follower_engagement_rate"
        ),
    )


def build_username_history(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of usernames, with each version valid from `valid_from` until `valid_to`."""
    observations = extract_user_observations(events).filter(
        F.col("native_user_id").isNotNull() & (F.col("username") != "")
    )
    deduplicated = first_per_key(
        observations, ["user_key", "last_seen_at"], [F.desc("event_id")]
    ).select(
        "user_key", "platform", "username", F.col("last_seen_at").alias("valid_from")
    )
    username_changes = (
        with_adjacent_rows(deduplicated, "user_key", "valid_from", ["username"])
        .filter(~F.col("username").eqNullSafe(F.col("previous.username")))
        .select(*deduplicated.columns)
    )
    return with_adjacent_rows(username_changes, "user_key", "valid_from").select(
        "user_key",
        F.col("position").cast("int").alias("version_no"),
        "platform",
        "username",
        "valid_from",
        F.col("next.valid_from").alias("valid_to"),
        F.col("next").isNull().alias("is_current"),
    )
