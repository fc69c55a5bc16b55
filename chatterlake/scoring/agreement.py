"""Evaluate a scorer against human-labeled comments."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatterlake.functions.columns import percent
from chatterlake.functions.keys import surrogate_key
from chatterlake.functions.text import extract_words
from chatterlake.operators.joins import shuffle_join
from chatterlake.operators.ranking import first_per_key
from chatterlake.scoring.lexicon import make_lexicon_scorer
from chatterlake.sources.scratch import materialize_measuring
from chatterlake.vocabulary import SENTIMENT_LABELS


def get_majority_labels(human_labels: DataFrame) -> DataFrame:
    """Return `comment_key` and `reviewed_label` for comments where one label has strictly the most votes.

    Only each reviewer's latest label counts, so an unsure label withdraws their earlier vote.
    """
    keyed_labels = human_labels.withColumn("comment_key", surrogate_key("comment_id"))
    vote_counts = (
        first_per_key(
            keyed_labels,
            ["comment_key", "reviewer_id"],
            [F.desc("labeled_at"), F.desc("label_id")],
        )
        .groupBy("comment_key")
        .agg(
            *[
                F.count_if(F.col("human_label") == label).alias(label)
                for label in SENTIMENT_LABELS
            ]
        )
    )
    majority_exprs = [
        F.when(
            F.col(label)
            > F.greatest(*[other for other in SENTIMENT_LABELS if other != label]),
            label,
        )
        for label in SENTIMENT_LABELS
    ]
    return vote_counts.select(
        "comment_key", F.coalesce(*majority_exprs).alias("reviewed_label")
    ).dropna()


def get_reviewed_comments(comments: DataFrame, human_labels: DataFrame) -> DataFrame:
    """Return the comments that have a majority label, adding it as `reviewed_label`."""
    return shuffle_join(comments, get_majority_labels(human_labels), "comment_key")


def build_confusion_matrix(reviewed_comments: DataFrame) -> DataFrame:
    """Build a confusion matrix of human vs. predicted labels per platform, with row and column percentages."""
    cell_counts = (
        reviewed_comments.filter(F.col("sentiment_label").isNotNull())
        .groupBy("platform", "reviewed_label", "sentiment_label")
        .agg(F.count("*").alias("comment_count"))
    )
    count = F.col("comment_count")
    return cell_counts.withColumns(
        {
            pct_column: percent(
                count, F.sum(count).over(Window.partitionBy("platform", label_column))
            )
            for pct_column, label_column in {
                "pct_of_reviewed": "reviewed_label",
                "pct_of_scored": "sentiment_label",
            }.items()
        }
    )


def find_missing_terms(
    reviewed_comments: DataFrame,
    lexicon: DataFrame,
    min_z: float = 3.5,
    min_effect: float = 0.25,
    min_comments: int = 5,
) -> DataFrame:
    """Find words missing from the lexicon whose comments are labeled clearly more positive or negative than predicted.

    Human labels are encoded as 1, 0 or -1 and linearly regressed on the lexicon scores. `effect` is the mean residual
    of the comments containing a word, and `z_score` is that mean in standard errors. Both must reach their thresholds,
    because even a negligible effect is significant in a large enough sample. A word must also appear in at least
    `min_comments` comments, since a single outlier can exceed both thresholds.
    """
    encoded_label = F.when(F.col("reviewed_label") == "positive", 1).when(
        F.col("reviewed_label") == "negative", -1
    )
    labeled_texts = reviewed_comments.select(
        "comment_key", "comment_text", encoded_label.otherwise(0).alias("verdict")
    )
    scored_texts = make_lexicon_scorer(lexicon)(labeled_texts).fillna(
        {"sentiment_score": 0.0}
    )
    tokenized_texts, metrics = materialize_measuring(
        scored_texts.select(
            F.array_distinct(extract_words("comment_text")).alias("words"),
            "verdict",
            "sentiment_score",
        ),
        F.avg("verdict").alias("verdict"),
        F.avg("sentiment_score").alias("score"),
        F.var_pop("verdict").alias("variance"),
        F.covar_pop("verdict", "sentiment_score").alias("covariance"),
        F.regr_slope("verdict", "sentiment_score").alias("slope"),
    )
    fit = {name: value or 0.0 for name, value in metrics.items()}
    residual = (
        F.col("verdict")
        - fit["verdict"]
        - fit["slope"] * (F.col("sentiment_score") - fit["score"])
    )
    residual_stddev = math.sqrt(
        max(fit["variance"] - fit["slope"] * fit["covariance"], 0)
    )
    candidate_terms = (
        tokenized_texts.select(
            F.explode("words").alias("term"), "verdict", residual.alias("effect")
        )
        .groupBy("term")
        .agg(
            F.count("*").alias("comment_count"),
            F.avg("verdict").alias("mean_verdict"),
            F.avg("effect").alias("effect"),
        )
        .withColumn(
            "z_score",
            F.try_divide(
                F.col("effect") * F.sqrt("comment_count"), F.lit(residual_stddev)
            ),
        )
        .filter(
            (F.abs("z_score") >= min_z)
            & (F.abs("effect") >= min_effect)
            & (F.col("comment_count") >= min_comments)
        )
    )
    return shuffle_join(candidate_terms, lexicon, "term", "left_anti")
