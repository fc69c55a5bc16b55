"""Source tests for the event tables and referential integrity tests for the gold tables."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatterlake.functions.columns import unpivot_columns, percent
from chatterlake.functions.keys import surrogate_key
from chatterlake.functions.sentiment import sum_columns
from chatterlake.functions.times import seconds_between
from chatterlake.models.dates import DEFAULT_CALENDAR, Calendar
from chatterlake.operators.joins import skew_join, shuffle_join
from chatterlake.vocabulary import PLATFORMS


def run_source_tests(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Test that `event_id` is unique and non-null and that `ingested_at` is non-null in each event table."""
    table_metrics = reduce(
        DataFrame.unionByName,
        [
            events.groupBy("event_id")
            .agg(
                F.count("*").alias("rows"),
                F.count_if(F.col("ingested_at").isNull()).alias("undated"),
            )
            .agg(
                F.lit(name).alias("table_name"),
                F.sum("rows").alias("checked_rows"),
                F.count_if(F.col("event_id").isNotNull() & (F.col("rows") > 1)).alias(
                    "unique_event_id"
                ),
                F.sum(F.when(F.col("event_id").isNull(), F.col("rows"))).alias(
                    "not_null_event_id"
                ),
                F.sum("undated").alias("not_null_ingested_at"),
            )
            for name, events in tables.items()
        ],
    )
    tests = {
        name: name
        for name in ("unique_event_id", "not_null_event_id", "not_null_ingested_at")
    }
    return _format_test_results(
        table_metrics.fillna(0).select(
            "*", unpivot_columns(tests, "test_name", "failures")
        ),
        "table_name",
    )


def run_relationship_tests(
    posts: DataFrame,
    comments: DataFrame,
    users: DataFrame,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Count orphaned fact rows per platform: those referencing a missing date, author, post or parent comment.

    Reports would silently drop these rows. The inputs are scanned several times, so materialize them first.
    """
    known_users = users.dropna(subset=["username", "native_user_id"]).select("user_key")
    replies = comments.filter(F.col("parent_comment_id").isNotNull())
    known_comments = comments.filter(F.col("native_comment_id").isNotNull()).select(
        "comment_key"
    )
    tests = {
        "post_date": posts.groupBy(
            "platform", calendar.contains(F.col("created_date_key")).alias("found")
        ).count(),
        "post_author": _count_by_foreign_key(
            posts, F.col("author_user_key"), known_users
        ),
        "comment_author": _count_by_foreign_key(
            comments, F.col("commenter_user_key"), known_users
        ),
        "comment_post": _count_by_foreign_key(
            comments, F.col("post_key"), posts.select("post_key")
        ),
        "comment_parent": _count_by_foreign_key(
            replies, surrogate_key("parent_comment_id"), known_comments
        ),
    }
    platform_test_pairs = posts.sparkSession.tvf.explode(F.lit(list(PLATFORMS))).select(
        F.col("col").alias("platform"), F.explode(F.lit(list(tests))).alias("test_name")
    )
    results = reduce(
        DataFrame.unionByName,
        [df.withColumn("test_name", F.lit(name)) for name, df in tests.items()],
    )
    totals = (
        results.withColumns(
            {
                "checked_rows": F.col("count"),
                "failures": F.when(~F.col("found"), F.col("count")),
            }
        )
        .unionByName(platform_test_pairs, allowMissingColumns=True)
        .groupBy("platform", "test_name")
        .agg(*sum_columns(["checked_rows", "failures"]))
    )
    return _format_test_results(totals, "platform")


def compute_comment_coverage(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Return collected vs. reported comment counts and maximum ingestion lag per post, including unknown posts."""
    lag_seconds = F.floor(seconds_between("created_at", "ingested_at"))
    collected_counts = comments.groupBy("post_key", "platform").agg(
        F.count("*").alias("collected"), F.max(lag_seconds).alias("max_lag_seconds")
    )
    reported_counts = posts.select(
        "post_key", "platform", "comment_count", F.lit(True).alias("known")
    )
    num_collected = F.coalesce("collected", F.lit(0))
    return shuffle_join(
        reported_counts, collected_counts, ["post_key", "platform"], "full"
    ).select(
        "post_key",
        "platform",
        F.col("known").isNotNull().alias("post_known"),
        F.col("comment_count").alias("reported_comments"),
        num_collected.alias("collected_comments"),
        percent(num_collected, F.col("comment_count")).alias("coverage_pct"),
        "max_lag_seconds",
    )


def _count_by_foreign_key(
    facts: DataFrame, foreign_key: Column, referenced_keys: DataFrame
) -> DataFrame:
    """Count `facts` per platform and foreign key, and flag whether the key is `found` in `referenced_keys`.

    Aggregating before the join avoids skew from hot keys.
    """
    key_counts = facts.groupBy("platform", foreign_key.alias("key")).count()
    key_lookup = referenced_keys.toDF("key").withColumn("target", F.lit(True))
    return skew_join(key_counts, key_lookup, "key", "left").select(
        "platform", F.col("target").isNotNull().alias("found"), "count"
    )


def _format_test_results(results: DataFrame, group_column: str) -> DataFrame:
    return results.select(
        group_column,
        "test_name",
        "checked_rows",
        "failures",
        (F.col("failures") == 0).alias("passed"),
    )
