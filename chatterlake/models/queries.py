"""Build individual models from a directory of input tables. Gold models are written to scratch space and read back."""

from pyspark.sql import DataFrame, SparkSession

from chatterlake.models import staging
from chatterlake.models.posts import POST_FACTS, build_post_facts
from chatterlake.models.source import ModelSource
from chatterlake.models.summary import SUMMARY
from chatterlake.models.users import USERS, build_user_dimension
from chatterlake.scoring.incremental import refresh_comment_facts
from chatterlake.scoring.lexicon import read_lexicon_scorer
from chatterlake.sources.inputs import read_input
from chatterlake.sources.warehouse import Warehouse


def stg_tiktok_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored versions of each TikTok post as typed columns."""
    return staging.build_staging_model(
        read_input(spark, data_dir, "raw_social_events"), staging.TIKTOK_POSTS
    )


def stg_tiktok_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored versions of each TikTok comment as typed columns."""
    return staging.build_staging_model(
        read_input(spark, data_dir, "raw_social_events"), staging.TIKTOK_COMMENTS
    )


def stg_instagram_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored versions of each Instagram post, including the author's profile, as typed columns."""
    return staging.build_staging_model(
        read_input(spark, data_dir, "raw_social_events"), staging.INSTAGRAM_POSTS
    )


def stg_instagram_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored versions of each Instagram comment as typed columns."""
    return staging.build_staging_model(
        read_input(spark, data_dir, "raw_social_events"), staging.INSTAGRAM_COMMENTS
    )


def fct_social_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each post across both platforms."""
    events = read_input(spark, data_dir, "raw_social_events")
    return (
        Warehouse.in_scratch(spark).table(POST_FACTS).replace(build_post_facts(events))
    )


def fct_social_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each comment across both platforms, with sentiment from the score table."""
    events = read_input(spark, data_dir, "raw_social_events")
    return refresh_comment_facts(
        Warehouse.in_scratch(spark), events, read_lexicon_scorer(spark, data_dir)
    )


def fct_comment_sentiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate comment volume, sentiment and engagement by post and day."""
    return (
        Warehouse.in_scratch(spark)
        .table(SUMMARY)
        .replace(ModelSource(spark, data_dir).summary)
    )


def dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most complete record for each author and commenter."""
    events = read_input(spark, data_dir, "raw_social_events")
    return (
        Warehouse.in_scratch(spark).table(USERS).replace(build_user_dimension(events))
    )
