"""Detect payload values that fail to cast and therefore become null in the staging models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlake.functions.columns import evaluate_once
from chatterlake.functions.payloads import json_type, parse_object
from chatterlake.models.staging import (
    STAGING_MODELS,
    TEXT_CAST,
    extract_payload_strings,
)
from chatterlake.sources.inputs import ENVELOPE_COLUMNS
from chatterlake.sources.scratch import materialize
from chatterlake.sources.warehouse import BRONZE, TableSpec, Warehouse

UNCONVERTIBLE_EVENTS = TableSpec(
    BRONZE, "unconvertible_events", key=("event_id", "ingested_at")
)

_TYPED_FIELDS = [
    (model, field)
    for model in STAGING_MODELS
    for field in model.fields
    if field.conversion != TEXT_CAST
]


class CastViolationError(ValueError):
    """Raised in strict mode if a payload contains a value that cannot be cast."""


def find_cast_violations(events: DataFrame) -> DataFrame:
    """Return the envelope and `bad_columns` of each distinct event with a non-null value that fails to cast."""
    conversions = {field.column: field.conversion for _, field in _TYPED_FIELDS}
    checks_sql = ", ".join(
        f"IF({column} IS NOT NULL AND {conversion.format(column)} IS NULL, '{column}', NULL)"
        for column, conversion in conversions.items()
    )
    checked_events = extract_payload_strings(
        events, STAGING_MODELS, list(conversions)
    ).select(
        *ENVELOPE_COLUMNS,
        evaluate_once(F.expr(f"concat_ws(',', {checks_sql})")).alias("bad_columns"),
    )
    invalid_events = checked_events.filter("bad_columns != ''").withColumn(
        "raw_payload", F.col("raw_payload").cast("string")
    )
    return invalid_events.dropDuplicates(list(UNCONVERTIBLE_EVENTS.key))


def check_casts(
    warehouse: Warehouse, events: DataFrame, strict: bool = False
) -> DataFrame:
    """Quarantine events with cast violations and return one row per invalid value. If `strict`, raise on any."""
    invalid_events = materialize(find_cast_violations(events))
    quarantine_table = warehouse.table(UNCONVERTIBLE_EVENTS)
    quarantine_table.insert_missing(invalid_events)
    if strict and not invalid_events.isEmpty():
        raise CastViolationError(
            f"{invalid_events.count()} events hold unconvertible values; see {quarantine_table.location}"
        )
    fields_sql = ", ".join(
        f"IF({model.condition} AND find_in_set('{field.column}', bad_columns) > 0, "
        f"struct('{field.column}' AS column_name, '{model.name}' AS model_name, '$.{field.path}' AS path), NULL)"
        for model, field in _TYPED_FIELDS
    )
    value = F.try_variant_get(parse_object("raw_payload"), F.col("path"), "variant")
    return invalid_events.selectExpr(
        "*", f"inline(array_compact(array({fields_sql})))"
    ).select(
        *quarantine_table.key,
        "column_name",
        "model_name",
        json_type(value).alias("json_type"),
        F.when(json_type(value) == "string", value.cast("string")).alias("bad_text"),
    )
