"""Replay an input table through a streaming job and return the job's output."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from chatterlake.functions.sentiment import LABEL_COUNT_COLUMNS
from chatterlake.ingestion.bronze import read_merged_events, open_warehouse
from chatterlake.models.summary import SUMMARY
from chatterlake.models.users import USERS
from chatterlake.scoring.lexicon import read_lexicon_scorer
from chatterlake.scoring.scores import SCORES
from chatterlake.sources.warehouse import TableSpec, Warehouse
from chatterlake.streaming import loads, models, monitors
from chatterlake.streaming.runner import replay


def stream_bronze_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream staged events into bronze and return the newly inserted events."""
    warehouse = open_warehouse(spark, data_dir)
    replay(
        spark,
        data_dir,
        "staged_events",
        "staged_id",
        partial(loads.merge_staged_stream, warehouse=warehouse),
    )
    return read_merged_events(warehouse)


def stream_scrape_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream scrape batches into bronze and return the newly inserted events."""
    warehouse = open_warehouse(spark, data_dir)
    replay(
        spark,
        data_dir,
        "scrape_batches",
        "scraped_at",
        partial(loads.load_batch_stream, warehouse=warehouse),
    )
    return read_merged_events(warehouse)


def stream_comment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score comments as they arrive in bronze and return the score table."""
    return _replay_events(
        spark,
        data_dir,
        models.score_stream,
        SCORES,
        scorer=read_lexicon_scorer(spark, data_dir),
    )


def stream_sentiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sentiment summary per post and day, updated as comments and their later versions arrive."""
    scorer = read_lexicon_scorer(spark, data_dir)
    return _replay_events(
        spark, data_dir, models.summary_stream, SUMMARY, scorer=scorer
    ).select(
        *SUMMARY.key,
        "total_comments",
        "scored_comments",
        *LABEL_COUNT_COLUMNS,
        "avg_sentiment_score",
        "dominant_sentiment"
    )


def stream_dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user dimension, built incrementally from the stream of posts and comments."""
    return _replay_events(spark, data_dir, models.user_stream, USERS)


def stream_hourly_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total and negative comment counts per platform and event-time hour."""
    scorer = read_lexicon_scorer(spark, data_dir)
    return _replay_events(
        spark, data_dir, monitors.hourly_stream, monitors.HOURLY_COMMENTS, scorer=scorer
    )


def stream_comment_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's comment bursts, sessionized with a 30-minute inactivity gap."""
    return _replay_events(
        spark, data_dir, monitors.burst_stream, monitors.COMMENT_BURSTS
    )


def stream_early_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the comments created within 24 hours of their post, with the delay in seconds."""
    return _replay_events(
        spark, data_dir, monitors.early_comment_stream, monitors.EARLY_COMMENTS
    )


def _replay_events(
    spark: SparkSession, data_dir: str, job: Callable, output_spec: TableSpec, **options
) -> DataFrame:
    warehouse = Warehouse.in_scratch(spark)
    replay(
        spark,
        data_dir,
        "raw_social_events",
        "ingested_at",
        partial(job, warehouse=warehouse, **options),
    )
    return warehouse.table(output_spec).read()
