"""Tests for quarantine, strict mode and schema drift. The malformed values are synthetic."""

import pytest

from chatterlake.quality.casts import (
    UNCONVERTIBLE_EVENTS,
    CastViolationError,
    check_casts,
)
from chatterlake.quality.drift import profile_payload_paths
from tests.building import comment, day, event, events, values


def test_event_with_cast_violations_is_quarantined_once(spark, warehouse):
    invalid_event = comment("1", digg_count="1.2K", create_time={"ago": 3})
    events_df = events(
        spark,
        invalid_event,
        invalid_event,
        comment("2", digg_count="12", reply_comment_total=None),
    )
    for _ in range(2):
        violations = values(
            check_casts(warehouse, events_df), "column_name", "json_type", "bad_text"
        )
        assert violations == [
            ("comment_like_count", "string", "1.2K"),
            ("created_at", "object", None),
        ]
    assert values(warehouse.table(UNCONVERTIBLE_EVENTS).read(), "raw_payload") == [
        (invalid_event["raw_payload"],)
    ]


def test_strict_mode_fails_only_on_a_violation(spark, warehouse):
    assert check_casts(
        warehouse, events(spark, comment("1", digg_count=-1)), strict=True
    ).isEmpty()
    with pytest.raises(CastViolationError):
        check_casts(warehouse, events(spark, comment("1", digg_count="")), strict=True)


def test_drift_profile_reports_new_nested_fields_and_type_changes(spark):
    nested = 1
    for _ in range(12):
        nested = {"d": nested}
    old = event("user", 1, {"id": 1, "tags": [{"hidden": 1}]}, 0)
    new = event("user", 2, {"id": "2", **nested}, 5)
    leaves = profile_payload_paths(
        events(spark, old, old, new, event("user", 3, "[]"))
    ).filter("json_type != 'object'")
    assert values(
        leaves, "json_path", "json_type", "payload_share", "first_seen_at"
    ) == [
        (".".join("d" * 12), "number", 0.5, day(5)),
        ("id", "number", 0.5, day(0)),
        ("id", "string", 0.5, day(5)),
        ("tags", "array", 0.5, day(0)),
    ]
