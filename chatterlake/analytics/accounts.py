"""Performance and sentiment metrics per account. An account is identified by platform and username.

Comments are pre-aggregated per post before the join to posts, so a viral post contributes only a few rows.
Window functions run over one row per account and day.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatterlake.dashboard.performance import (
    TOP_POSTS,
    TOTAL_COLUMNS,
    SentimentProvider,
    post_total_aggs,
    with_dominant_sentiment,
)
from chatterlake.dashboard.posts import ACCOUNT_KEY, join_posts, scored
from chatterlake.functions.columns import percent
from chatterlake.functions.sentiment import (
    LABEL_COUNT_COLUMNS,
    SENTIMENT_AGG_COLUMNS,
    sum_columns,
    mean_score,
    sentiment_aggs,
)
from chatterlake.functions.times import day_of
from chatterlake.operators.joins import shuffle_join
from chatterlake.operators.ranking import top_per_key


def with_comment_sentiment_stats(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Add comment sentiment aggregates to each post; they are null for posts without comments."""
    return shuffle_join(
        posts, comments.groupBy("post_key").agg(*sentiment_aggs()), "post_key", "left"
    )


def build_account_scorecard(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Aggregate the dashboard KPIs and comment sentiment per account."""
    return (
        with_comment_sentiment_stats(posts, comments)
        .groupBy(*ACCOUNT_KEY)
        .agg(*post_total_aggs(), *sum_columns(SENTIMENT_AGG_COLUMNS))
        .select(
            *ACCOUNT_KEY,
            *TOTAL_COLUMNS,
            F.coalesce("rate", F.lit(0.0)).alias("engagement_rate"),
            "scored_comments",
            *LABEL_COUNT_COLUMNS,
            mean_score(),
        )
    )


def get_most_liked_posts(
    posts: DataFrame, sentiment_provider: SentimentProvider, n: int = TOP_POSTS
) -> DataFrame:
    """Return the top `n` posts by likes for each account, with their dominant comment sentiment."""
    top_posts = top_per_key(
        posts.dropna(subset="like_count"),
        ACCOUNT_KEY,
        [F.desc("like_count"), "post_key"],
        n,
        "post_rank",
    )
    output_columns = [
        *ACCOUNT_KEY,
        "post_rank",
        "post_key",
        "date_day",
        "like_count",
        "engagement_rate",
    ]
    return with_dominant_sentiment(
        top_posts.select(*output_columns), sentiment_provider
    ).select(*output_columns, "dominant_sentiment")


def compute_rolling_sentiment(
    posts: DataFrame, comments: DataFrame, window_days: int = 7
) -> DataFrame:
    """Compute sentiment over the trailing `window_days` days for each account and day with scored comments."""
    daily = (
        _aggregate_daily_sentiment(posts, scored(comments))
        .groupBy(*ACCOUNT_KEY, "comment_date")
        .agg(*sum_columns(SENTIMENT_AGG_COLUMNS))
    )
    rolling_window = _day_range_window(1 - window_days, 0)
    window_count = F.sum("scored_comments").over(rolling_window)
    return daily.select(
        *ACCOUNT_KEY,
        "comment_date",
        F.col("scored_comments").alias("day_comments"),
        window_count.alias("window_comments"),
        F.round(F.sum("score_sum").over(rolling_window) / window_count, 4).alias(
            "window_avg_score"
        ),
        percent(F.sum("negative_count").over(rolling_window), window_count).alias(
            "window_negative_pct"
        ),
    )


def detect_negative_spikes(
    posts: DataFrame,
    comments: DataFrame,
    baseline_days: int = 28,
    factor: int = 3,
    min_comments: int = 5,
) -> DataFrame:
    """Find days when an account's negative count reaches `min_comments` and exceeds `factor` times its baseline mean."""
    negative_count = F.col("negative_count")
    daily = (
        _aggregate_daily_sentiment(
            posts, comments.filter(F.col("sentiment_label") == "negative")
        )
        .groupBy(*ACCOUNT_KEY, "comment_date")
        .agg(
            *sum_columns(["negative_count"]),
            F.min(F.struct(-negative_count, "post_key", negative_count)).alias("top"),
        )
        .withColumn(
            "baseline_count",
            F.coalesce(
                F.sum(negative_count).over(_day_range_window(-baseline_days, -1)),
                F.lit(0),
            ),
        )
    )
    is_spike = (negative_count >= min_comments) & (
        negative_count * baseline_days > F.col("baseline_count") * factor
    )
    return daily.filter(is_spike).select(
        *ACCOUNT_KEY,
        "comment_date",
        "negative_count",
        "baseline_count",
        F.col("top.post_key").alias("top_post_key"),
        F.col("top.negative_count").alias("top_post_negative_count"),
    )


def _aggregate_daily_sentiment(posts: DataFrame, comments: DataFrame) -> DataFrame:
    timestamped = comments.filter(F.col("created_at").isNotNull())
    return join_posts(
        timestamped.groupBy("post_key", day_of("created_at").alias("comment_date")).agg(
            *sentiment_aggs()
        ),
        posts,
        ACCOUNT_KEY,
    )


def _day_range_window(start: int, end: int) -> Window:
    return (
        Window.partitionBy(*ACCOUNT_KEY)
        .orderBy(F.unix_date("comment_date"))
        .rangeBetween(start, end)
    )
