"""Profile platform payloads to detect schema drift: added fields, removed fields and type changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlake.functions.columns import evaluate_once
from chatterlake.functions.payloads import (
    allow_duplicate_json_keys,
    json_type,
    parse_object,
)
from chatterlake.operators.joins import skew_join
from chatterlake.sources.scratch import materialize, materialize_measuring

_FEED_KEYS = ("platform", "entity_type")
_USAGE_COLUMNS = ("payload_count", "first_seen_at", "last_seen_at")


def profile_payload_paths(events: DataFrame) -> DataFrame:
    """Return each field path and type in the JSON string payloads, with its frequency and first and last seen times.

    Nested objects are flattened to any depth; arrays are not traversed. Payloads have few distinct schemas, so only
    one sample per schema is flattened.
    """
    schemas = materialize(_aggregate_payload_shapes(events))
    fields = None
    objects = schemas.withColumn("json_path", F.lit(None).cast("string"))
    while True:
        level_fields, metrics = materialize_measuring(
            _explode_fields(objects), F.count("value").alias("objects")
        )
        fields = level_fields if fields is None else fields.unionByName(level_fields)
        if not metrics["objects"]:
            break
        objects = level_fields.filter(F.col("value").isNotNull())

    feed_totals = schemas.groupBy(*_FEED_KEYS).agg(
        F.sum("payload_count").alias("payloads")
    )
    # A field name containing a dot can collide with a nested path. Deduplicate so the payload is counted once.
    distinct_fields = fields.drop("value").distinct()
    path_stats = distinct_fields.groupBy(*_FEED_KEYS, "json_path", "json_type").agg(
        F.sum("payload_count").alias("payload_count"),
        F.min("first_seen_at").alias("first_seen_at"),
        F.max("last_seen_at").alias("last_seen_at"),
    )
    return skew_join(path_stats, feed_totals, _FEED_KEYS).select(
        *_FEED_KEYS,
        "json_path",
        "json_type",
        "payload_count",
        (F.col("payload_count") / F.col("payloads")).alias("payload_share"),
        "first_seen_at",
        "last_seen_at",
    )


def _aggregate_payload_shapes(events: DataFrame) -> DataFrame:
    """Return the distinct event count, first and last seen times and a sample `value` per feed and payload schema."""
    payload_schema = evaluate_once(F.schema_of_variant(parse_object("raw_payload")))
    events_with_schema = (
        allow_duplicate_json_keys(events)
        .withColumn("shape", payload_schema)
        .dropna(subset="shape")
    )
    # Split each event into a key row for deduplication and a payload row, so one scan serves both. Partial
    # aggregation reduces the payload rows to one sample per group, which avoids shuffling every payload.
    stacked_rows = events_with_schema.select(
        *_FEED_KEYS,
        F.md5("shape").alias("shape"),
        F.expr(
            "stack(2, event_id, ingested_at, NULL, NULL, NULL, raw_payload) AS (event_id, ingested_at, example)"
        ),
    )
    return (
        stacked_rows.groupBy("shape", *_FEED_KEYS, "event_id", "ingested_at")
        .agg(F.any_value("example").alias("example"))
        .groupBy("shape", *_FEED_KEYS)
        .agg(
            F.count("event_id").alias("payload_count"),
            F.min("ingested_at").alias("first_seen_at"),
            F.max("ingested_at").alias("last_seen_at"),
            F.parse_json(F.max("example")).alias("value"),
        )
    )


def _explode_fields(objects: DataFrame) -> DataFrame:
    """Explode each object in `value` into one row per field. The output `value` is set only for nested objects."""
    return objects.select(
        "*",
        F.explode(F.col("value").cast("map<string,variant>")).alias("name", "field"),
    ).select(
        "shape",
        *_FEED_KEYS,
        *_USAGE_COLUMNS,
        F.concat_ws(".", "json_path", "name").alias("json_path"),
        json_type("field").alias("json_type"),
        F.when(json_type("field") == "object", F.col("field")).alias("value"),
    )
