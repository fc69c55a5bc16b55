"""Build score table rows using any scorer."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlake.functions.sentiment import sentiment_label, sentiment_strength
from chatterlake.functions.text import has_text
from chatterlake.functions.times import timestamp_literal, utc_now
from chatterlake.sources.warehouse import SILVER, TableSpec

# Takes rows with `comment_key` and `comment_text` and adds `sentiment_score`, between -1 and 1.
Scorer = Callable[[DataFrame], DataFrame]

SCORES = TableSpec(SILVER, "int_comments_sentiment", key=("comment_key",))

_COMMENT_COLUMNS = (
    "comment_key",
    "platform",
    "comment_text",
    "created_at",
    "ingested_at",
)


def with_sentiment_labels(scored: DataFrame) -> DataFrame:
    score = F.col("sentiment_score")
    return scored.withColumns(
        {
            "sentiment_label": sentiment_label(score),
            "sentiment_strength": sentiment_strength(score),
        }
    )


def score_comments(
    comments: DataFrame, scorer: Scorer, scored_at: datetime | None = None
) -> DataFrame:
    """Build score table rows for current comments. Blank comments are dropped before scoring."""
    non_blank_comments = comments.filter(has_text("comment_text")).select(
        *_COMMENT_COLUMNS
    )
    return with_sentiment_labels(scorer(non_blank_comments)).withColumn(
        "scored_at", timestamp_literal(scored_at or utc_now())
    )


def with_computed_sentiment(comments: DataFrame, scorer: Scorer) -> DataFrame:
    """Add sentiment columns to `comments`, scanning it twice. Blank comments bypass the scorer and get nulls."""
    is_non_blank = has_text("comment_text")
    scored = with_sentiment_labels(scorer(comments.filter(is_non_blank)))
    return scored.unionByName(comments.filter(~is_non_blank), allowMissingColumns=True)
