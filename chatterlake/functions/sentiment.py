"""Labels and aggregations derived from sentiment scores between -1 and 1."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from chatterlake.vocabulary import SENTIMENT_LABELS, UNSCORED

# Absolute score thresholds separating neutral from positive or negative, and moderate from strong.
NEUTRAL_THRESHOLD = 0.2
STRONG_THRESHOLD = 0.6

LABEL_COUNT_COLUMNS = tuple(f"{label}_count" for label in SENTIMENT_LABELS)
SENTIMENT_AGG_COLUMNS = ("scored_comments", *LABEL_COUNT_COLUMNS, "score_sum")


def sentiment_label(score: Column) -> Column:
    """Label a score as positive, negative or neutral; null for a null score. Boundary values are neutral."""
    return (
        F.when(score > NEUTRAL_THRESHOLD, "positive")
        .when(score < -NEUTRAL_THRESHOLD, "negative")
        .when(score.isNotNull(), "neutral")
    )


def sentiment_strength(score: Column) -> Column:
    """Label a score as strong, moderate or weak; null for a null score."""
    magnitude = F.abs(score)
    return (
        F.when(magnitude >= STRONG_THRESHOLD, "strong")
        .when(magnitude >= NEUTRAL_THRESHOLD, "moderate")
        .when(magnitude >= 0, "weak")
    )


def dominant_sentiment(positive: Column, neutral: Column, negative: Column) -> Column:
    """Return the most frequent label, or `UNSCORED` if all counts are 0. Ties resolve to positive, then neutral."""
    return (
        F.when(positive + neutral + negative == 0, UNSCORED)
        .when(positive >= F.greatest(neutral, negative), "positive")
        .when(negative > neutral, "negative")
        .otherwise("neutral")
    )


def count_labels(
    labels: Sequence[str] = SENTIMENT_LABELS, suffix: str = "count"
) -> list[Column]:
    """Return aggregates named `<label>_<suffix>` that count the rows with each `sentiment_label`."""
    return [
        F.count_if(F.col("sentiment_label") == label).alias(f"{label}_{suffix}")
        for label in labels
    ]


def sentiment_aggs() -> list[Column]:
    """Return the comment aggregates in `SENTIMENT_AGG_COLUMNS`, which can be rolled up with `sum_columns`."""
    return [
        F.count("sentiment_score").alias("scored_comments"),
        *count_labels(),
        F.sum("sentiment_score").alias("score_sum"),
    ]


def sum_columns(columns: Sequence[str]) -> list[Column]:
    """Return aggregates that sum each column, keeping its name and defaulting to 0 when there are no values."""
    return [F.coalesce(F.sum(column), F.lit(0)).alias(column) for column in columns]


def mean_score() -> Column:
    """Compute the mean score from the sentiment aggregates, rounded to 4 decimals; null if no comments are scored."""
    return F.round(F.try_divide("score_sum", "scored_comments"), 4).alias(
        "avg_sentiment_score"
    )
