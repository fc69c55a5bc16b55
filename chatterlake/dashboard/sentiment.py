"""Comment sentiment reports, mostly derived from the daily sentiment summary."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatterlake.dashboard.posts import join_posts, scored
from chatterlake.functions.columns import unpivot_columns, percent
from chatterlake.functions.display import html_snippet, platform_label
from chatterlake.functions.sentiment import (
    LABEL_COUNT_COLUMNS,
    sum_columns,
    sentiment_label,
    sentiment_aggs,
)
from chatterlake.operators.joins import shuffle_join
from chatterlake.operators.ranking import first_per_key
from chatterlake.vocabulary import SENTIMENT_LABELS

_COUNT_COLUMNS = ("scored_comments", *LABEL_COUNT_COLUMNS)


def aggregate_label_totals(summary: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the count and percentage of scored comments per label. An empty summary yields no rows."""
    return (
        summary.select(*by, _unpivot_label_counts(), "scored_comments")
        .groupBy(*by, "sentiment_label")
        .agg(*sum_columns(["label_count", "scored_comments"]))
        .withColumn("label_pct", F.coalesce(_label_share(), F.lit(0.0)))
    )


def count_daily_labels(summary: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the comments with each sentiment label by comment date."""
    return (
        summary.dropna(subset="comment_date")
        .groupBy(*by, "comment_date")
        .agg(*sum_columns(LABEL_COUNT_COLUMNS))
    )


def aggregate_platform_sentiment(
    posts: DataFrame, comments: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the mean comment score for each platform's posts and the corresponding sentiment label."""
    post_sentiment = scored(comments).groupBy("post_key").agg(*sentiment_aggs())
    mean_score = F.sum("score_sum") / F.sum("scored_comments")
    return (
        join_posts(post_sentiment, posts, [*by, "platform"])
        .groupBy(*by, "platform")
        .agg(
            platform_label(),
            *sum_columns(["scored_comments"]),
            F.round(mean_score, 3).alias("avg_sentiment_score"),
            sentiment_label(mean_score).alias("score_band"),
        )
    )


def aggregate_post_sentiment(summary: DataFrame) -> DataFrame:
    """Roll up the daily summary to one row per post.

    `dominant_sentiment` is the mode of the daily values, with ties broken alphabetically.
    """
    return summary.groupBy("post_key").agg(
        F.count("*").alias("summary_days"),
        *sum_columns(_COUNT_COLUMNS),
        F.mode("dominant_sentiment", deterministic=True).alias("dominant_sentiment"),
    )


def get_top_post_per_label(
    posts: DataFrame, post_sentiment: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the post with the highest comment count for each label, using `aggregate_post_sentiment` output."""
    label_counts = (
        shuffle_join(posts, post_sentiment, "post_key")
        .select("*", _unpivot_label_counts())
        .filter("label_count > 0")
    )
    return first_per_key(
        label_counts, [*by, "sentiment_label"], [F.desc("label_count"), "post_key"]
    ).select(
        *by,
        "sentiment_label",
        "post_key",
        "platform",
        "post_url",
        "cover_image_url",
        "label_count",
        "scored_comments",
        _label_share().alias("label_pct"),
        html_snippet(F.col("post_description"), 150, escaped_breaks=True).alias(
            "snippet"
        ),
    )


def _unpivot_label_counts() -> Column:
    return unpivot_columns(
        dict(zip(SENTIMENT_LABELS, LABEL_COUNT_COLUMNS)),
        "sentiment_label",
        "label_count",
    )


def _label_share() -> Column:
    return percent(F.col("label_count"), F.col("scored_comments"))
