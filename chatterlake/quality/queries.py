"""Entry points that each run one data quality check on the input tables in a directory."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from chatterlake.models.source import ModelSource
from chatterlake.quality.casts import check_casts
from chatterlake.quality.checks import (
    compute_comment_coverage,
    run_relationship_tests,
    run_source_tests,
)
from chatterlake.quality.drift import profile_payload_paths
from chatterlake.quality.scraping import (
    compute_request_health,
    compute_target_freshness,
)
from chatterlake.session import run_concurrently
from chatterlake.sources.inputs import read_input
from chatterlake.sources.scratch import materialize
from chatterlake.sources.warehouse import Warehouse


def bronze_source_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test bronze and staged events for unique, non-null event IDs and non-null ingestion times."""
    return run_source_tests(
        {
            name: read_input(spark, data_dir, name)
            for name in ("raw_social_events", "staged_events")
        }
    )


def gold_relationship_tests(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Count fact rows that reference a missing post, parent comment, author or calendar date."""
    source = ModelSource(spark, data_dir, warehouse)
    key_projections = (
        source.posts.select(
            "platform", "post_key", "author_user_key", "created_date_key"
        ),
        source.comments.select(
            "platform",
            "comment_key",
            "post_key",
            "commenter_user_key",
            "native_comment_id",
            "parent_comment_id",
        ),
        source.users.select("user_key", "username", "native_user_id"),
    )
    return run_relationship_tests(
        *run_concurrently(spark, *[partial(materialize, df) for df in key_projections]),
        source.calendar
    )


def comment_coverage(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compare the number of comments collected for each post with the count reported by the platform."""
    source = ModelSource(spark, data_dir, warehouse)
    return compute_comment_coverage(source.posts, source.comments)


def payload_cast_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payload values that would fail a strict build of the staging models."""
    return check_casts(
        Warehouse.in_scratch(spark), read_input(spark, data_dir, "raw_social_events")
    )


def payload_path_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payload field path with its type, frequency and first and last seen times."""
    return profile_payload_paths(read_input(spark, data_dir, "raw_social_events"))


def scrape_request_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed responses and lost pages per platform, endpoint and day, to detect when the scraper is blocked."""
    return compute_request_health(read_input(spark, data_dir, "api_responses"))


def scrape_target_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's last successful scrape time and the number of failures since then."""
    return compute_target_freshness(read_input(spark, data_dir, "scrape_batches"))
