"""Health and freshness metrics to detect blocked scrapers and overdue accounts before reports go stale."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlake.functions.columns import percent
from chatterlake.functions.payloads import (
    allow_duplicate_json_keys,
    parse_array,
    parse_object,
)
from chatterlake.functions.times import day_of
from chatterlake.ingestion.batches import (
    FAILED,
    LOADABLE,
    SKIPPED,
    summarize_batch_outcomes,
)
from chatterlake.operators.joins import skew_join
from chatterlake.sources.scratch import materialize

_TARGET_KEYS = ("platform", "target_account")


def compute_request_health(responses: DataFrame) -> DataFrame:
    """Count requested pages, unparseable responses and lost pages per platform, endpoint and first attempt date.

    A page is lost if no attempt to fetch it returned a parseable response.
    """
    is_parseable = F.when(
        F.col("endpoint") == "profile", parse_object("response_json").isNotNull()
    ).otherwise(parse_array("response_json").isNotNull())
    page_stats = (
        allow_duplicate_json_keys(responses)
        .groupBy("scrape_id", "platform", "endpoint", "post_ref", "page_no")
        .agg(
            F.min(day_of("fetched_at")).alias("fetch_date"),
            F.count("*").alias("attempts"),
            F.count_if(~is_parseable).alias("failures"),
        )
    )
    return (
        page_stats.groupBy("platform", "endpoint", "fetch_date")
        .agg(
            F.count("*").alias("requested_pages"),
            F.sum("attempts").alias("responses"),
            F.sum("failures").alias("failed_responses"),
            F.count_if(F.col("failures") == F.col("attempts")).alias("lost_pages"),
        )
        .withColumn("lost_pct", percent(F.col("lost_pages"), F.col("requested_pages")))
    )


def compute_target_freshness(batches: DataFrame) -> DataFrame:
    """Return each account's last attempt time, last loadable batch time and failure count since that batch."""
    attempts = materialize(
        summarize_batch_outcomes(batches)
        .filter(F.col("outcome") != SKIPPED)
        .select(*_TARGET_KEYS, "scraped_at", "outcome")
    )
    last_successes = (
        attempts.filter(F.col("outcome") == LOADABLE)
        .groupBy(*_TARGET_KEYS)
        .agg(F.max("scraped_at").alias("success"))
    )
    is_failure_since_success = (F.col("outcome") == FAILED) & (
        F.col("success").isNull() | (F.col("scraped_at") > F.col("success"))
    )
    return (
        skew_join(attempts, last_successes, _TARGET_KEYS, "left")
        .groupBy(*_TARGET_KEYS)
        .agg(
            F.count("*").alias("attempts"),
            F.max("scraped_at").alias("last_attempt_at"),
            F.max("success").alias("last_success_at"),
            F.count_if(is_failure_since_success).alias("failures_since_success"),
        )
    )
