"""Run individual ingestion steps on a directory of input tables. Loads write to a scratch copy of bronze."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterlake.ingestion.batches import (
    deduplicate_batches,
    load_batches,
    run_status,
    split_into_events,
)
from chatterlake.ingestion.bronze import (
    read_merged_events,
    open_warehouse,
    read_bronze,
    with_text_payload,
)
from chatterlake.ingestion.responses import (
    collected_comments,
    extract_posts,
    build_scrape_batches,
)
from chatterlake.ingestion.staged import build_load_report, merge_staged
from chatterlake.sources.inputs import read_input
from chatterlake.vocabulary import INSTAGRAM, TIKTOK


def collect_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten posts of each scrape, enriching Instagram posts with the account profile."""
    return extract_posts(read_input(spark, data_dir, "api_responses"))


def collect_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten comments of each collected post, with a reference to the parent post."""
    responses = read_input(spark, data_dir, "api_responses")
    return collected_comments(responses, extract_posts(responses))


def gather_scrape_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each scrape's posts and comments into one batch, in the schema that `load_batches` expects."""
    return build_scrape_batches(read_input(spark, data_dir, "api_responses"))


def build_tiktok_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one event per profile, post and comment in the TikTok scrape batches."""
    return _build_platform_events(read_input(spark, data_dir, "scrape_batches"), TIKTOK)


def build_instagram_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one event per profile, post and comment in the Instagram scrape batches."""
    return _build_platform_events(
        read_input(spark, data_dir, "scrape_batches"), INSTAGRAM
    )


def ingestion_run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ingestion run's status with its loadable, failed and skipped batch counts."""
    return run_status(read_input(spark, data_dir, "scrape_batches"))


def load_scrape_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the scrape batches into bronze and return the inserted events."""
    warehouse = open_warehouse(spark, data_dir)
    load_batches(warehouse, read_input(spark, data_dir, "scrape_batches"))
    return read_merged_events(warehouse)


def merge_staged_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the valid staged events into bronze and return the whole table."""
    warehouse = open_warehouse(spark, data_dir)
    merge_staged(warehouse, read_input(spark, data_dir, "staged_events"))
    return with_text_payload(read_bronze(warehouse))


def staged_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rejected, duplicate, existing and inserted rows of each staged load."""
    return build_load_report(
        read_input(spark, data_dir, "staged_events"),
        read_input(spark, data_dir, "raw_social_events"),
    )


def _build_platform_events(batches: DataFrame, platform: str) -> DataFrame:
    return split_into_events(
        deduplicate_batches(batches.filter(F.col("platform") == platform))
    )
