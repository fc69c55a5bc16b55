"""Topic modeling of comments with latent Dirichlet allocation (LDA).

Individual comments are too short to train on, so each post's comments are pooled into one document, as Mehrotra
et al. (2013) do for short messages. Each comment is then assigned its maximum-likelihood topic.
Feature hashing keeps the model size fixed without dropping any words.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatterlake.functions.sentiment import (
    LABEL_COUNT_COLUMNS,
    mean_score,
    sentiment_aggs,
)
from chatterlake.learning.lda import fit_lda
from chatterlake.learning.mixtures import class_probabilities
from chatterlake.operators.joins import shuffle_join
from chatterlake.operators.ranking import top_per_key
from chatterlake.sources.scratch import materialize

NUM_FEATURES = 1 << 15


def fit_topics(
    comments: DataFrame, topics: int = 24, passes: int = 12, seed: int = 1
) -> np.ndarray:
    """Fit LDA on the `words` of all comments. Element `[t, f]` of the result is P(feature f | topic t)."""
    occurrences = comments.select(
        "post_key", F.explode(F.transform("words", _hash_feature)).alias("feature")
    )
    # Log-scale term frequencies to bound document size and keep viral posts from dominating.
    sublinear_tf = F.struct(
        "feature", (F.floor(F.log2("count")).cast("int") + 1).alias("count")
    )
    documents = (
        occurrences.groupBy("post_key", "feature")
        .count()
        .repartition(comments.sparkSession.sparkContext.defaultParallelism, "post_key")
        .groupBy("post_key")
        .agg(F.collect_list(sublinear_tf).alias("used"))
        .sortWithinPartitions("post_key")
        .selectExpr("used.feature AS terms", "used.count AS counts")
        .persist()
    )
    feature_probs = np.full((topics, NUM_FEATURES), 1 / NUM_FEATURES)
    try:
        # Fit on observed features only: the others would just add the prior's weight to every topic.
        # Feature order determines the random initialization, and therefore the topics for a given seed.
        observed = sorted(
            (
                row[0]
                for row in documents.select(F.explode("terms")).distinct().collect()
            ),
            key=str,
        )
        if observed:
            weights = fit_lda(documents, observed, topics, passes, seed)
            feature_probs[:, observed] = (weights / weights.sum(axis=0)).T
    finally:
        documents.unpersist()
    return feature_probs


def build_topic_report(
    comments: DataFrame, feature_probs: np.ndarray, top_words: int = 10
) -> DataFrame:
    """Return each topic's comment count, sentiment and top words, ranked by frequency and exclusivity to the topic.

    Comments with no words are grouped in a row with a null topic.
    """
    best_topic = F.array_position("shares", F.array_max("shares")).cast("int") - 1
    assigned = materialize(
        comments.withColumn(
            "shares",
            class_probabilities(
                F.transform("words", _hash_feature), np.log(feature_probs)
            ),
        )
        .withColumn("topic_no", F.when(F.size("words") > 0, best_topic))
        .drop("shares")
    )
    counts = (
        assigned.select("topic_no", F.explode("words").alias("word"))
        .groupBy("topic_no", "word")
        .count()
    )
    word_scores = counts.withColumn(
        "relevance",
        F.col("count") ** 2 / F.sum("count").over(Window.partitionBy("word")),
    )
    ranked_words = F.array_sort(F.collect_list(F.struct("word_rank", "word")))["word"]
    topic_words = (
        top_per_key(
            word_scores,
            ["topic_no"],
            [F.desc("relevance"), "word"],
            top_words,
            "word_rank",
        )
        .groupBy("topic_no")
        .agg(F.array_join(ranked_words, " ").alias("top_words"))
    )
    return shuffle_join(
        assigned.groupBy("topic_no").agg(*sentiment_aggs()),
        topic_words,
        "topic_no",
        "left",
    ).select(
        "topic_no",
        "top_words",
        F.col("scored_comments").alias("comment_count"),
        *LABEL_COUNT_COLUMNS,
        mean_score()
    )


def _hash_feature(word: Column) -> Column:
    return F.pmod(F.hash(word), F.lit(NUM_FEATURES))
