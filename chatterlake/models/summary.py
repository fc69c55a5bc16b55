"""Sentiment summary fact table: comment volume, sentiment and engagement per post and day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlake.functions.columns import percent
from chatterlake.functions.sentiment import (
    LABEL_COUNT_COLUMNS,
    dominant_sentiment,
    mean_score,
    sentiment_aggs,
)
from chatterlake.functions.times import day_of
from chatterlake.sources.warehouse import GOLD, TableSpec
from chatterlake.vocabulary import SENTIMENT_LABELS, SENTIMENT_STRENGTHS

SUMMARY = TableSpec(
    GOLD, "fct_comment_sentiment_summary", key=("post_key", "platform", "comment_date")
)


def build_sentiment_summary(comments: DataFrame) -> DataFrame:
    """Aggregate comments by post and creation date. Comments without a timestamp are grouped under a null date.

    Percentages and the mean include only scored comments. The like-weighted score divides by the likes of all
    comments, so unscored comments with likes bias it towards 0.
    """
    strength_conditions = {
        f"{name}_sentiment_count": F.col("sentiment_strength") == name
        for name in SENTIMENT_STRENGTHS
    }
    likes = F.coalesce("like_count", F.lit(0))
    totals = comments.groupBy(
        "post_key", "platform", day_of("created_at").alias("comment_date")
    ).agg(
        F.count("*").alias("total_comments"),
        *sentiment_aggs(),
        *[
            F.count_if(condition).alias(name)
            for name, condition in strength_conditions.items()
        ],
        F.sum(F.col("sentiment_score") * likes).alias("liked_score_sum"),
        F.sum("like_count").alias("total_comment_likes"),
        F.sum("reply_count").alias("total_replies"),
    )
    scored_count = F.col("scored_comments")
    return totals.select(
        *SUMMARY.key,
        "total_comments",
        "scored_comments",
        (F.col("total_comments") - scored_count).alias("pending_score_count"),
        *LABEL_COUNT_COLUMNS,
        *[
            F.round(percent(F.col(f"{name}_count"), scored_count), 2).alias(
                f"{name}_pct"
            )
            for name in SENTIMENT_LABELS
        ],
        mean_score(),
        F.round(F.try_divide("liked_score_sum", "total_comment_likes"), 4).alias(
            "like_weighted_sentiment_score"
        ),
        *strength_conditions,
        "total_comment_likes",
        "total_replies",
        dominant_sentiment(*map(F.col, LABEL_COUNT_COLUMNS)).alias(
            "dominant_sentiment"
        ),
    )
