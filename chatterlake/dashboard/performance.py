"""Post performance reports. All expect posts as returned by `shown_posts`."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatterlake.dashboard.posts import COUNTERS, POST_COLUMNS, unpivot_metrics
from chatterlake.functions.columns import unpivot_columns, percent
from chatterlake.functions.display import (
    MISSING_PLACEHOLDER,
    format_compact_number,
    html_snippet,
    platform_label,
    truncate_text,
    teaser,
)
from chatterlake.functions.engagement import audience_size, reactions
from chatterlake.operators.joins import broadcast_if_few_rows, shuffle_join
from chatterlake.operators.ranking import top_per_key
from chatterlake.sources.scratch import materialize_measuring
from chatterlake.vocabulary import UNSCORED

TOP_POSTS = 10

# Takes a DataFrame of `post_key` values and returns the `aggregate_post_sentiment` output for those posts.
SentimentProvider = Callable[[DataFrame], DataFrame]

_KPI_METRICS = ("views", "likes", "comments")
TOTAL_COLUMNS = ("total_posts", *(f"total_{metric}" for metric in _KPI_METRICS))


def post_total_aggs() -> list[Column]:
    """Return aggregates for one platform's posts: `TOTAL_COLUMNS` and `rate`, a nullable ratio of sums."""
    return [
        F.count("*").alias("total_posts"),
        *[F.sum(COUNTERS[metric]).alias(f"total_{metric}") for metric in _KPI_METRICS],
        percent(F.sum(reactions()), F.sum(audience_size())).alias("rate"),
    ]


def compute_kpis(posts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute totals, their compact labels and the unweighted mean of the non-null platform engagement rates."""
    return (
        posts.groupBy(*by, "platform")
        .agg(*post_total_aggs())
        .groupBy(*by)
        .agg(
            *[F.sum(column).alias(column) for column in TOTAL_COLUMNS],
            F.coalesce(F.avg("rate"), F.lit(0.0)).alias("blended_engagement_rate"),
        )
        .filter("total_posts > 0")
        .withColumns(
            {
                f"{metric}_label": format_compact_number(F.col(f"total_{metric}"))
                for metric in _KPI_METRICS
            }
        )
    )


def compute_daily_trend(posts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum each metric (including engagement rate) by day and platform, and find each group's top post."""
    value = F.col("value")
    ranking_struct = F.struct(
        -value, "post_key", teaser(F.col("post_description"), 60).alias("teaser")
    )
    group_cols = [*by, "metric", "date_day", "platform"]
    return (
        posts.select("*", unpivot_metrics())
        .groupBy(*group_cols)
        .agg(
            F.coalesce(F.sum(value), F.lit(0.0)).alias("metric_value"),
            F.count("*").alias("post_count"),
            F.min(F.when(value.isNotNull(), ranking_struct)).alias("top"),
        )
        .withColumns(
            {
                "top_post_key": F.col("top.post_key"),
                "top_post": F.coalesce("top.teaser", F.lit(MISSING_PLACEHOLDER)),
            }
        )
        .drop("top")
    )


def compute_platform_shares(posts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each platform's share of each metric.

    Counters are summed. Engagement is averaged per platform, and its overall value is the mean of those averages.
    """
    is_rate = F.col("metric") == "engagement"
    per_platform = (
        posts.select(*by, "platform", unpivot_metrics())
        .groupBy(*by, "metric", "platform")
        .agg(
            F.when(is_rate, F.avg("value"))
            .otherwise(F.coalesce(F.sum("value"), F.lit(0.0)))
            .alias("metric_value")
        )
    )
    metric_window = Window.partitionBy(*by, "metric")
    value = F.col("metric_value")
    total = F.sum(value).over(metric_window)
    return per_platform.select(
        *by,
        "metric",
        "platform",
        platform_label(),
        value,
        F.try_divide(value * 100, total).alias("share_pct"),
        F.when(is_rate, F.avg(value).over(metric_window))
        .otherwise(total)
        .alias("overall_value"),
    )


def build_scatter_points(posts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build one scatter plot point per post: likes against engagement rate, sized by comment count."""
    return posts.select(
        *by,
        "post_key",
        "platform",
        "username",
        "like_count",
        "engagement_rate",
        F.greatest("comment_count", F.lit(1)).alias("point_size"),
        truncate_text(F.col("post_description"), 72).alias("short_description"),
    )


def rank_top_posts(
    posts: DataFrame,
    get_sentiment: SentimentProvider,
    by: Sequence[str] = (),
    n: int = TOP_POSTS,
) -> DataFrame:
    """Return the top `n` posts by each counter, with their dominant comment sentiment."""
    unpivoted = posts.select(
        *by, *POST_COLUMNS, unpivot_columns(COUNTERS, "rank_by", "value")
    ).dropna(subset="value")
    top_posts = top_per_key(
        unpivoted, [*by, "rank_by"], [F.desc("value"), "post_key"], n, "post_rank"
    )
    return with_dominant_sentiment(top_posts, get_sentiment).select(
        *by,
        "rank_by",
        "post_rank",
        "post_key",
        "platform",
        "post_url",
        "cover_image_url",
        "like_count",
        "comment_count",
        "view_count",
        "dominant_sentiment",
        html_snippet(F.col("post_description"), 200).alias("snippet"),
    )


def with_dominant_sentiment(
    posts: DataFrame, get_sentiment: SentimentProvider
) -> DataFrame:
    """Add `dominant_sentiment`. The posts are materialized first so that only their comments need scoring."""
    materialized_posts, stats = materialize_measuring(
        posts, F.count("*").alias("posts")
    )
    post_sentiment = get_sentiment(
        broadcast_if_few_rows(materialized_posts.select("post_key"), stats["posts"])
    )
    post_sentiment = broadcast_if_few_rows(
        post_sentiment.select("post_key", "dominant_sentiment"), stats["posts"]
    )
    return shuffle_join(materialized_posts, post_sentiment, "post_key", "left").fillna(
        {"dominant_sentiment": UNSCORED}
    )
