"""Ingestion of scrape batches: one JSON document per run and platform, containing a profile, posts and comments."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatterlake.functions.columns import evaluate_once, first_non_empty, switch
from chatterlake.functions.payloads import (
    allow_duplicate_json_keys,
    parse_object,
    text_at,
    value_at,
)
from chatterlake.ingestion.bronze import merge_events
from chatterlake.operators.ranking import first_per_key
from chatterlake.session import run_concurrently
from chatterlake.sources.scratch import materialized
from chatterlake.sources.warehouse import BRONZE, TableSpec, Warehouse
from chatterlake.vocabulary import INSTAGRAM, TIKTOK

log = logging.getLogger(__name__)

STAGING = TableSpec(BRONZE, "staging_events")
BATCH_ISSUES = TableSpec(BRONZE, "batch_issues", key=("batch_id",))

LOADABLE, FAILED, SKIPPED = OUTCOMES = ("loadable", "failed", "skipped")
UNKNOWN_USER = "unknown"

# Placeholder JSON values that platforms send for a missing ID.
_EMPTY_ID_VALUES = ("null", '""', "0", "0.0", "false", "[]", "{}")


@dataclass(frozen=True)
class BatchFormat:
    """JSON paths to a platform's IDs and handles. Paths are tried in order and the first non-empty value is used."""

    id_prefix: str
    id_paths: dict[str, tuple[str, ...]]
    handle_paths: tuple[str, ...]
    # If set, profile handles are read from this field as is, even if the value is null or empty.
    profile_handle_path: str | None = None

    def event_id(self, entity_type: Column, item: Column) -> Column:
        def extract_id(path: str) -> Column:
            return F.when(
                ~F.to_json(value_at(item, path)).isin(*_EMPTY_ID_VALUES),
                text_at(item, path),
            )

        ids = {
            entity: F.coalesce(*map(extract_id, paths))
            for entity, paths in self.id_paths.items()
        }
        return F.concat(
            F.lit(f"{self.id_prefix}_"),
            entity_type,
            F.lit("_"),
            switch(entity_type, ids),
        )

    def username(self, entity_type: Column, item: Column) -> Column:
        handle = first_non_empty(
            *[text_at(item, path) for path in self.handle_paths], default=UNKNOWN_USER
        )
        if self.profile_handle_path is None:
            return handle
        return (
            F.when(entity_type != "user", handle)
            .when(value_at(item, self.profile_handle_path).isNull(), UNKNOWN_USER)
            .otherwise(text_at(item, self.profile_handle_path))
        )


FORMATS = {
    TIKTOK: BatchFormat(
        id_prefix="tiktok",
        id_paths={"user": ("id", "user.id"), "post": ("id",), "comment": ("cid",)},
        handle_paths=("user.uniqueId", "uniqueId", "author.uniqueId", "user.unique_id"),
    ),
    INSTAGRAM: BatchFormat(
        id_prefix="ig",
        id_paths={"user": ("pk",), "post": ("id",), "comment": ("id",)},
        handle_paths=("user.username", "iphone_struct.user.username"),
        profile_handle_path="username",
    ),
}


@dataclass(frozen=True)
class LoadResult:
    loadable_batches: int
    failed_batches: int
    skipped_batches: int
    inserted_events: int


def classify_batches(batches: DataFrame) -> DataFrame:
    """Add each batch's `outcome` and, if it is loadable, its parsed `document`.

    A batch is skipped if its platform is unknown or its target account is missing. It is marked as failed if the
    scrape reported an error or the payload is not a JSON object.
    """
    is_eligible = (
        F.col("platform").isin(*FORMATS) & (F.col("target_account") != "")
    ).eqNullSafe(True)
    document = F.when(
        is_eligible & F.col("error_message").isNull(), parse_object("batch_json")
    )
    outcome = (
        F.when(~is_eligible, SKIPPED)
        .when(F.col("document").isNull(), FAILED)
        .otherwise(LOADABLE)
    )
    parsed = allow_duplicate_json_keys(batches).withColumn(
        "document", evaluate_once(document)
    )
    return parsed.withColumn("outcome", outcome)


def deduplicate_batches(batches: DataFrame) -> DataFrame:
    """Deduplicate batches by `batch_id`, keeping the row with the earliest `scraped_at`."""
    return first_per_key(batches, ["batch_id"], ["scraped_at"])


def split_into_events(batches: DataFrame) -> DataFrame:
    """Explode loadable batches into envelope rows with `batch_id` and `item_no`, dropping items without an ID."""

    def enumerate_items(entity_type: str, items: Column) -> Column:
        return F.transform(
            items,
            lambda item, i: F.struct(
                F.lit(entity_type).alias("entity_type"),
                i.alias("item_no"),
                item.alias("item"),
            ),
        )

    items = F.concat(
        enumerate_items("user", F.array(value_at("document", "user"))),
        enumerate_items("post", _extract_items("posts")),
        enumerate_items("comment", _extract_items("comments")),
    )
    platform = F.col("platform")
    entity_type = F.col("entity_type")
    item = F.col("item")
    event_id = switch(
        platform,
        {name: fmt.event_id(entity_type, item) for name, fmt in FORMATS.items()},
    )
    username = switch(
        platform,
        {name: fmt.username(entity_type, item) for name, fmt in FORMATS.items()},
    )
    return (
        classify_batches(batches)
        .filter(F.col("outcome") == LOADABLE)
        .select("batch_id", "platform", "scraped_at", F.inline(items))
        .withColumn("event_id", evaluate_once(event_id))
        .filter(F.col("event_id").isNotNull())
        .select(
            "batch_id",
            "entity_type",
            "item_no",
            "event_id",
            "platform",
            username.alias("username"),
            F.to_json(item).alias("raw_payload"),
            F.col("scraped_at").alias("ingested_at"),
        )
    )


def summarize_batch_outcomes(batches: DataFrame) -> DataFrame:
    """Return one row per distinct batch with its outcome and item counts, dropping the payload."""
    with_counts = classify_batches(batches).withColumns(
        {
            "post_items": F.size(_extract_items("posts")),
            "comment_items": F.size(_extract_items("comments")),
        }
    )
    return deduplicate_batches(with_counts.drop("batch_json", "document"))


def run_status(batches: DataFrame) -> DataFrame:
    """Return each ingestion run's batch counts by outcome, item counts and status (complete, partial or failed)."""
    status = (
        F.when(F.col("loadable_batches") == 0, "failed")
        .when(F.col("failed_batches") > 0, "partial")
        .otherwise("complete")
    )
    return (
        summarize_batch_outcomes(batches)
        .groupBy("run_id")
        .agg(
            *_count_outcomes(),
            *[
                F.sum(column).alias(column)
                for column in ("post_items", "comment_items")
            ],
        )
        .withColumn("run_status", status)
    )


def load_batches(warehouse: Warehouse, batches: DataFrame) -> LoadResult:
    """Stage events from loadable batches, merge them into bronze, and record failed and skipped batches."""

    def stage_and_merge() -> int:
        staged = warehouse.table(STAGING).replace(split_into_events(batches))
        return merge_events(
            warehouse, staged, arrival=["ingested_at", "batch_id", "item_no"]
        )

    inserted_count, outcome_counts = run_concurrently(
        warehouse.spark, stage_and_merge, lambda: _record_issues(warehouse, batches)
    )
    result = LoadResult(**outcome_counts, inserted_events=inserted_count)
    if result.failed_batches or result.skipped_batches:
        log.warning(
            "Some batches were not loaded, see %s: %s",
            warehouse.catalog_name(BATCH_ISSUES),
            result,
        )
    return result


def _record_issues(warehouse: Warehouse, batches: DataFrame) -> dict[str, int]:
    with materialized(
        summarize_batch_outcomes(batches).drop("post_items", "comment_items")
    ) as outcomes:
        warehouse.table(BATCH_ISSUES).upsert(
            outcomes.filter(F.col("outcome") != LOADABLE)
        )
        return outcomes.agg(*_count_outcomes()).first().asDict()


def _count_outcomes() -> list[Column]:
    return [
        F.count_if(F.col("outcome") == outcome).alias(f"{outcome}_batches")
        for outcome in OUTCOMES
    ]


def _extract_items(field: str) -> Column:
    return F.coalesce(
        F.try_variant_get("document", f"$.{field}", "array<variant>"), F.array()
    )
