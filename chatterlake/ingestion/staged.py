"""Validate staged envelope rows and merge them into bronze with first-write-wins semantics."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlake.functions.columns import evaluate_once
from chatterlake.functions.payloads import allow_duplicate_json_keys, parse_object
from chatterlake.ingestion.bronze import merge_events
from chatterlake.operators.joins import shuffle_join
from chatterlake.operators.merge import filter_new_rows
from chatterlake.operators.ranking import first_per_key
from chatterlake.session import run_concurrently
from chatterlake.sources.inputs import ENVELOPE_COLUMNS
from chatterlake.sources.scratch import materialize, materialized
from chatterlake.sources.warehouse import BRONZE, TableSpec, Warehouse
from chatterlake.vocabulary import ENTITY_TYPES, PLATFORMS

log = logging.getLogger(__name__)

REJECTED_EVENTS = TableSpec(BRONZE, "rejected_events", key=("staged_id",))


def with_rejection_reason(staged: DataFrame) -> DataFrame:
    """Add a `reason` column with the first validation rule that each row fails, or null for valid rows."""
    rules = {
        "missing_id": F.col("event_id") != "",
        "missing_time": F.col("ingested_at").isNotNull(),
        "unknown_platform": F.col("platform").isin(*PLATFORMS),
        "unknown_entity": F.col("entity_type").isin(*ENTITY_TYPES),
        "bad_payload": parse_object("raw_payload").isNotNull(),
    }
    failures = [
        F.when(~condition.eqNullSafe(True), reason)
        for reason, condition in rules.items()
    ]
    return allow_duplicate_json_keys(staged).withColumn(
        "reason", evaluate_once(F.coalesce(*failures))
    )


def filter_valid_events(staged: DataFrame) -> DataFrame:
    return with_rejection_reason(staged).filter(F.col("reason").isNull()).drop("reason")


def find_new_events(staged: DataFrame, bronze: DataFrame) -> DataFrame:
    """Return the envelope rows that merging `staged` would insert into `bronze`."""
    deduplicated = materialize(
        first_per_key(filter_valid_events(staged), ["event_id"], ["staged_id"])
    )
    return filter_new_rows(deduplicated, bronze, ["event_id"]).select(*ENVELOPE_COLUMNS)


def merge_staged(warehouse: Warehouse, staged: DataFrame) -> int:
    """Quarantine invalid rows, merge valid rows into bronze and return the inserted row count."""
    is_valid = F.col("reason").isNull()
    with materialized(with_rejection_reason(staged)) as validated:
        rejected_count, inserted_count = run_concurrently(
            warehouse.spark,
            lambda: warehouse.table(REJECTED_EVENTS).insert_missing(
                validated.filter(~is_valid)
            ),
            lambda: merge_events(
                warehouse, validated.filter(is_valid), arrival=["staged_id"]
            ),
        )
    if rejected_count:
        log.warning(
            "Quarantined %d staged rows in %s",
            rejected_count,
            warehouse.catalog_name(REJECTED_EVENTS),
        )
    return inserted_count


def build_load_report(staged: DataFrame, bronze: DataFrame) -> DataFrame:
    """Count the rows in each load that are rejected, duplicated within the load, already present, or inserted."""
    valid_id = F.when(F.col("reason").isNull(), F.col("event_id")).alias("event_id")
    event_counts = materialize(
        with_rejection_reason(staged)
        .groupBy("load_id", valid_id)
        .agg(F.count("*").alias("copies"), F.min("staged_id").alias("staged_id"))
    )
    load_counts = event_counts.groupBy("load_id").agg(
        F.sum("copies").alias("staged_rows"),
        F.sum(F.when(F.col("event_id").isNull(), F.col("copies")).otherwise(0)).alias(
            "rejected_rows"
        ),
        F.count("event_id").alias("events"),
    )
    new_events = filter_new_rows(
        event_counts.filter(F.col("event_id").isNotNull()), bronze, ["event_id"]
    )
    inserts_per_load = (
        first_per_key(new_events, ["event_id"], ["staged_id"])
        .groupBy("load_id")
        .count()
    )
    inserted_count = F.coalesce("count", F.lit(0))
    return shuffle_join(load_counts, inserts_per_load, "load_id", "left").select(
        "load_id",
        "staged_rows",
        "rejected_rows",
        (F.col("staged_rows") - F.col("rejected_rows") - F.col("events")).alias(
            "repeated_rows"
        ),
        (F.col("events") - inserted_count).alias("present_rows"),
        inserted_count.alias("inserted_rows"),
    )
