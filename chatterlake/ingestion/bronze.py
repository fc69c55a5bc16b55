"""The append-only bronze table, which stores every loaded event with its payload as parsed JSON."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterlake.functions.payloads import allow_duplicate_json_keys, parse_value
from chatterlake.functions.times import day_of, month_of, timestamp_literal, utc_now
from chatterlake.operators.ranking import first_per_key
from chatterlake.session import UNSHREDDED_VARIANTS, default_settings
from chatterlake.sources import folders
from chatterlake.sources.inputs import (
    ENVELOPE_COLUMNS,
    SCHEMAS,
    get_input_location,
    read_input,
)
from chatterlake.sources.warehouse import BRONZE, PRODUCTION, TableSpec, Warehouse

log = logging.getLogger(__name__)

# Parquet scans cannot push down `timestamp_ntz` filters, so the day and month of `ingested_at` are also stored as dates.
EVENTS = TableSpec(
    BRONZE,
    "raw_social_events",
    key=("event_id",),
    partition_by=("platform", "entity_type", "ingested_month"),
    schema=(
        "event_id string, username string, raw_payload variant, unreadable_payload string, ingested_at timestamp_ntz, "
        "ingested_on date, merged_at timestamp_ntz, platform string, entity_type string, ingested_month date"
    ),
)


def create_bronze(warehouse: Warehouse, history: DataFrame) -> None:
    """Create the bronze table from `history` if it does not exist, keeping any duplicates."""
    table = warehouse.table(EVENTS)
    if not table.exists():
        with default_settings(history.sparkSession, UNSHREDDED_VARIANTS):
            table.replace(
                _to_bronze_rows(history, merged_at=F.lit(None).cast("timestamp_ntz"))
            )


def open_warehouse(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    environment: str = PRODUCTION,
) -> Warehouse:
    """Open the warehouse at `location`, or create one in scratch space if no location is given.

    A missing bronze table is initialized from `raw_social_events` in `data_dir`, or left empty if that input is absent.
    """
    if not folders.exists(spark, data_dir):
        raise FileNotFoundError(f"There is no input folder {data_dir}")
    warehouse = Warehouse.at(spark, location, environment)
    if folders.exists(spark, get_input_location(data_dir, EVENTS.name)):
        create_bronze(warehouse, read_input(spark, data_dir, EVENTS.name))
    else:
        create_bronze(warehouse, spark.createDataFrame([], SCHEMAS[EVENTS.name]))
    return warehouse


def read_bronze(warehouse: Warehouse) -> DataFrame:
    """Read a snapshot of the bronze table; later merges are not visible in the returned DataFrame."""
    return warehouse.table(EVENTS).read()


def merge_events(
    warehouse: Warehouse, events: DataFrame, arrival: Sequence[str]
) -> int:
    """Insert the first event, ordered by `arrival`, for each ID not yet in bronze; return the inserted row count."""
    deduplicated = _to_bronze_rows(
        first_per_key(events, ["event_id"], arrival), timestamp_literal(utc_now())
    )
    inserted_count = warehouse.table(EVENTS).insert_missing(
        deduplicated, at_most=events.count()
    )
    log.info(
        "Inserted %d events into %s", inserted_count, warehouse.catalog_name(EVENTS)
    )
    return inserted_count


def read_merged_events(warehouse: Warehouse) -> DataFrame:
    """Read the envelope rows merged into bronze since the table was created."""
    return with_text_payload(
        read_bronze(warehouse).filter(F.col("merged_at").isNotNull())
    )


def with_text_payload(bronze: DataFrame) -> DataFrame:
    """Convert bronze rows to the envelope schema, serializing the payload to a JSON string."""
    payload = F.coalesce(F.to_json("raw_payload"), "unreadable_payload")
    # Empty strings in partition columns are read back as null.
    return (
        bronze.withColumn("raw_payload", payload)
        .select(*ENVELOPE_COLUMNS)
        .fillna("", ["platform", "entity_type"])
    )


def _to_bronze_rows(events: DataFrame, merged_at: Column) -> DataFrame:
    """Convert envelope rows to the bronze schema. Invalid JSON is kept in `unreadable_payload` with a null variant."""
    return (
        allow_duplicate_json_keys(events)
        .withColumn("_parsed", parse_value("raw_payload"))
        .select(
            "event_id",
            "username",
            F.col("_parsed").alias("raw_payload"),
            F.when(F.col("_parsed").isNull(), F.col("raw_payload")).alias(
                "unreadable_payload"
            ),
            "ingested_at",
            day_of("ingested_at").alias("ingested_on"),
            merged_at.alias("merged_at"),
            "platform",
            "entity_type",
            month_of("ingested_at").alias("ingested_month"),
        )
    )
