"""Entry points that each train one model on input tables from a directory or warehouse and return its results."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from chatterlake.dashboard.source import DashboardSource
from chatterlake.learning.likes import forecast_likes
from chatterlake.learning.segments import build_commenter_profiles, cluster_profiles
from chatterlake.learning.sentiment import train_and_score
from chatterlake.learning.topics import fit_topics, build_topic_report
from chatterlake.models.source import ModelSource
from chatterlake.sources.scratch import materialize, new_scratch_folder
from chatterlake.sources.warehouse import Warehouse

FORECAST_FROM = date(2025, 1, 1)


def train_sentiment_model(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Train a sentiment model on human labels and return scores for all non-blank comments."""
    source = ModelSource(spark, data_dir, warehouse)
    scores, _ = train_and_score(
        source.comments, source.read("comment_labels"), new_scratch_folder(spark)
    )
    return scores


def predict_post_likes(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Predict likes for posts on or after `FORECAST_FROM`, using a model trained on earlier posts."""
    forecast, _ = forecast_likes(
        DashboardSource(spark, data_dir, warehouse, details=True).rated_posts,
        FORECAST_FROM,
    )
    return forecast


def commenter_segments(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Profile each commenter's activity, popularity and sentiment, and assign them to one of five segments."""
    return cluster_profiles(
        build_commenter_profiles(ModelSource(spark, data_dir, warehouse).rated_comments)
    )


def comment_topics(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Fit a topic model on the visible comments and return each topic's top words, volume and sentiment."""
    visible_comments = DashboardSource(spark, data_dir, warehouse).shown_words
    tokenized = materialize(
        visible_comments.select(
            "post_key", "words", "sentiment_score", "sentiment_label"
        )
    )
    return build_topic_report(tokenized, fit_topics(tokenized))
