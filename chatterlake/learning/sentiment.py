"""A sentiment scorer trained on human labels.

Uses naive Bayes on the distinct words and emoji of a text, so training is a count aggregation. Feature hashing
bounds the model size without dropping any tokens.
"""

import logging

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterlake.functions.sentiment import sentiment_label
from chatterlake.functions.text import has_text, extract_words_and_emoji
from chatterlake.learning.mixtures import class_probabilities
from chatterlake.operators.joins import shuffle_join
from chatterlake.scoring.agreement import get_majority_labels
from chatterlake.scoring.scores import Scorer
from chatterlake.sources.scratch import materialize_measuring
from chatterlake.vocabulary import SENTIMENT_LABELS

log = logging.getLogger(__name__)

NUM_FEATURES = 1 << 20
# Sentinel feature appended to every example, so that its counts give the class sizes.
_EXAMPLE_COUNT_INDEX = NUM_FEATURES


def train_model(examples: DataFrame, model_path: str) -> None:
    """Train a model to predict `reviewed_label` from `comment_text`. Write it to `model_path`, which must not exist."""
    occurrences = examples.select(
        "reviewed_label",
        F.explode(F.array_append(_hash_features(), _EXAMPLE_COUNT_INDEX)).alias(
            "feature"
        ),
    )
    counts = [
        F.count_if(F.col("reviewed_label") == label).alias(label)
        for label in SENTIMENT_LABELS
    ]
    occurrences.groupBy("feature").agg(*counts).write.parquet(model_path)


def load_scorer(model_path: str) -> Scorer:
    """Load a saved model and return a scorer that computes P(positive) - P(negative) for each text."""
    model = SparkSession.active().read.parquet(model_path).toArrow()
    counts = np.zeros((len(SENTIMENT_LABELS), NUM_FEATURES + 1), np.float32)
    counts[:, model["feature"].to_numpy()] = [
        model[label].to_numpy() for label in SENTIMENT_LABELS
    ]
    counts, class_sizes = counts[:, :NUM_FEATURES], counts[:, _EXAMPLE_COUNT_INDEX]
    # Apply Laplace smoothing to the features seen in training. Unseen features do not affect the score.
    seen = counts.any(axis=0)
    log_probs = np.zeros_like(counts)
    smoothed = counts[:, seen] + 1
    log_probs[:, seen] = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    log_priors = np.log(
        class_sizes, out=np.full_like(class_sizes, -np.inf), where=class_sizes > 0
    )
    p_positive, p_negative = (
        F.col("_shares")[SENTIMENT_LABELS.index(label)]
        for label in ("positive", "negative")
    )

    def score(comments: DataFrame) -> DataFrame:
        classified = comments.withColumn(
            "_shares", class_probabilities(_hash_features(), log_probs, log_priors)
        )
        return classified.select(
            *comments.columns, (p_positive - p_negative).alias("sentiment_score")
        )

    return score


def train_and_score(
    comments: DataFrame, labels: DataFrame, model_path: str
) -> tuple[DataFrame, float | None]:
    """Train on 75% of the labelled comments and score every non-blank comment with the saved model.

    Also returns the accuracy on the 25% test split, which is held out by the first digit of `comment_key`. If there
    are no training examples, every score is 0.
    """
    data_split = (
        F.when(F.col("reviewed_label").isNull(), "unlabeled")
        .when(F.col("comment_key") < "4", "test")
        .otherwise("train")
    )
    is_train = F.col("data_split") == "train"
    is_test = F.col("data_split") == "test"
    non_blank = comments.filter(has_text("comment_text")).select(
        "comment_key", "platform", "comment_text"
    )
    dataset, sizes = materialize_measuring(
        shuffle_join(
            non_blank, get_majority_labels(labels), "comment_key", "left"
        ).withColumn("data_split", data_split),
        F.count_if(is_train).alias("train"),
    )
    if sizes["train"]:
        train_model(dataset.filter(is_train), model_path)
        scored = load_scorer(model_path)(dataset)
    else:
        scored = dataset.withColumn("sentiment_score", F.lit(0.0))
    result = scored.drop("comment_text").withColumn(
        "sentiment_label", sentiment_label(F.col("sentiment_score"))
    )
    is_correct = (F.col("sentiment_label") == F.col("reviewed_label")).cast("double")
    accuracy = result.filter(is_test).agg(F.avg(is_correct)).first()[0]
    log.info(
        "Sentiment model trained on %d comments; accuracy on the test comments: %s",
        sizes["train"],
        accuracy,
    )
    return result, accuracy


def _hash_features() -> Column:
    tokens = F.coalesce(extract_words_and_emoji("comment_text"), F.array())
    return F.array_distinct(
        F.transform(tokens, lambda token: F.pmod(F.hash(token), F.lit(NUM_FEATURES)))
    )
