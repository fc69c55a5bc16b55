"""Content performance analytics: hashtags, posting times, formats, languages and trending words."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatterlake.analytics.accounts import with_comment_sentiment_stats
from chatterlake.functions.columns import evaluate_once, first_non_empty, percent
from chatterlake.functions.sentiment import (
    SENTIMENT_AGG_COLUMNS,
    sum_columns,
    mean_score,
    sentiment_aggs,
)
from chatterlake.functions.text import hashtags
from chatterlake.functions.times import day_of, seconds_between, week_of
from chatterlake.operators.joins import skew_join, shuffle_join
from chatterlake.operators.median import exact_median
from chatterlake.operators.ranking import top_per_key
from chatterlake.sources.scratch import materialize
from chatterlake.vocabulary import INSTAGRAM, TIKTOK

ARRIVAL_HOURS = (1, 6, 24, 72, 168, 720)


def aggregate_by_hashtag(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Aggregate usage, likes, engagement and comment sentiment by caption hashtag, counting each once per post."""
    posts_with_hashtags = posts.withColumn(
        "hashtags", evaluate_once(hashtags("post_description"))
    )
    return (
        with_comment_sentiment_stats(posts_with_hashtags, comments)
        .withColumn("hashtag", F.explode("hashtags"))
        .groupBy("platform", "hashtag")
        .agg(
            F.count("*").alias("post_count"),
            F.count_distinct("username").alias("account_count"),
            F.sum("like_count").alias("total_likes"),
            F.avg("engagement_rate").alias("avg_engagement_rate"),
            *sum_columns(["scored_comments", "score_sum"]),
        )
        .select("*", mean_score())
        .drop("score_sum")
    )


def aggregate_by_posting_time(posts: DataFrame) -> DataFrame:
    """Aggregate likes and engagement by UTC posting weekday and hour, including the exact median engagement rate."""
    group_keys = ["platform", "iso_weekday", "hour_of_day"]
    post_metrics = materialize(
        posts.select(
            "platform",
            (F.weekday(day_of("created_at")) + 1).alias("iso_weekday"),
            F.hour("created_at").alias("hour_of_day"),
            "like_count",
            "engagement_rate",
        )
    )
    averages = post_metrics.groupBy(*group_keys).agg(
        F.count("*").alias("post_count"),
        F.avg("like_count").alias("avg_likes"),
        F.avg("engagement_rate").alias("avg_engagement_rate"),
    )
    return shuffle_join(
        averages,
        exact_median(
            post_metrics, group_keys, "engagement_rate", "median_engagement_rate"
        ),
        group_keys,
    )


def aggregate_by_calendar_week(posts: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Aggregate posting activity by ISO week from the first post to the last, including weeks with no posts."""
    daily = materialize(
        posts.groupBy("date_day").agg(
            F.count("*").alias("posts"), F.sum("like_count").alias("likes")
        )
    )
    min_date, max_date = daily.agg(F.min("date_day"), F.max("date_day")).first()
    return (
        date_dim.filter(F.col("date_day").between(min_date, max_date))
        .join(daily, "date_day", "left")
        .groupBy("iso_week_start_date", "iso_week_of_year")
        .agg(
            F.count("posts").alias("posting_days"),
            F.coalesce(F.sum("posts"), F.lit(0)).alias("post_count"),
            F.sum("likes").alias("total_likes"),
        )
    )


def compute_comment_arrival_shares(
    posts: DataFrame, comments: DataFrame, hours: Sequence[int] = ARRIVAL_HOURS
) -> DataFrame:
    """Compute, per platform, the percentage of comments whose delay after the post is under each threshold in `hours`.

    Comments that have no timestamp, have no matching post, or predate their post are excluded.
    """
    delay_hours = seconds_between("posted_at", "created_at") / 3600
    valid_comments = skew_join(
        comments, posts.selectExpr("post_key", "created_at AS posted_at"), "post_key"
    ).filter(delay_hours >= 0)
    counts = F.map_from_arrays(
        F.lit(list(hours)),
        F.array(*[F.count_if(delay_hours < threshold) for threshold in hours]),
    )
    return (
        valid_comments.groupBy("platform")
        .agg(F.count("*").alias("total"), counts.alias("counts"))
        .select(
            "platform",
            "total",
            F.explode("counts").alias("within_hours", "comment_count"),
        )
        .withColumn("comment_pct", percent(F.col("comment_count"), F.col("total")))
        .drop("total")
    )


def aggregate_by_instagram_format(posts: DataFrame) -> DataFrame:
    """Aggregate Instagram posts by type and paid partnership, with subtotal rows identified by `group_level`."""
    group_level = F.get(
        F.lit(["both", "type", "paid", "total"]), F.grouping_id().cast("int")
    )
    return (
        posts.filter(F.col("platform") == INSTAGRAM)
        .cube("post_type", "is_paid_partnership")
        .agg(
            group_level.alias("group_level"),
            F.count("*").alias("post_count"),
            F.sum("like_count").alias("total_likes"),
            F.sum("comment_count").alias("total_comments"),
            F.avg("engagement_rate").alias("avg_engagement_rate"),
        )
        .selectExpr("group_level", "* EXCEPT (group_level)")
    )


def aggregate_by_language(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Aggregate sentiment by post language and comment language. Only TikTok reports languages."""

    def language_or_unknown(column_name: str) -> Column:
        return first_non_empty(F.col(column_name), default="unknown")

    is_tiktok = F.col("platform") == TIKTOK
    comment_stats = (
        comments.filter(is_tiktok)
        .groupBy("post_key", language_or_unknown("language").alias("comment_language"))
        .agg(F.count("*").alias("total_comments"), *sentiment_aggs())
    )
    return (
        skew_join(
            comment_stats,
            posts.filter(is_tiktok).select("post_key", "language"),
            "post_key",
            "left",
        )
        .groupBy(
            language_or_unknown("language").alias("post_language"), "comment_language"
        )
        .agg(*sum_columns(["total_comments", *SENTIMENT_AGG_COLUMNS]))
        .select("*", mean_score())
        .drop("score_sum")
    )


def find_trending_words(tokenized_comments: DataFrame, n: int = 10) -> DataFrame:
    """Return the top `n` words per week by week-over-week increase in comment count."""
    weekly_counts = (
        tokenized_comments.filter(F.col("created_at").isNotNull())
        .select(
            week_of("created_at").alias("week_start"),
            F.explode(F.array_distinct("words")).alias("word"),
        )
        .groupBy("week_start", "word")
        .agg(F.count("*").alias("comment_count"))
    )
    previous_week_window = (
        Window.partitionBy("word")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    trending = (
        weekly_counts.withColumn(
            "previous_count",
            F.coalesce(F.sum("comment_count").over(previous_week_window), F.lit(0)),
        )
        .withColumn("increase", F.col("comment_count") - F.col("previous_count"))
        .filter("increase > 0")
    )
    return top_per_key(
        trending, ["week_start"], [F.desc("increase"), "word"], n, "word_rank"
    ).select(
        "week_start", "word_rank", "word", "comment_count", "previous_count", "increase"
    )
