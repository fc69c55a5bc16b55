"""Tests that every job applies the same JSON parsing rules. The payloads are intentionally corrupted."""

import pytest

from chatterlake.ingestion.batches import split_into_events
from chatterlake.ingestion.bronze import create_bronze, read_bronze, with_text_payload
from chatterlake.ingestion.staged import with_rejection_reason
from chatterlake.models.staging import TIKTOK_COMMENTS, build_staging_model
from chatterlake.quality.casts import check_casts
from chatterlake.quality.drift import profile_payload_paths
from chatterlake.sources.warehouse import Warehouse
from tests.building import batch, event, events, make_input_df, staged, values

DUPLICATE_KEY_PAYLOAD = (
    '{"cid":"1","text":"a","text":"b","digg_count":"1.2K","user":"misfit"}'
)
TRAILING_TEXT_PAYLOADS = [
    '{"cid":"2","text":"a"}' + suffix
    for suffix in ('{"cid":"3"', ',{"cid":"3"}', "]", "]}", ',"x":1', " x")
]
ROWS = [
    event("comment", i, payload)
    for i, payload in enumerate([DUPLICATE_KEY_PAYLOAD, *TRAILING_TEXT_PAYLOADS])
]


@pytest.fixture
def session(spark):
    """Return a new session, isolated from config changes made by other jobs."""
    return spark.newSession()


def test_bronze_round_trip_preserves_staging_rows_and_malformed_text(session, tmp_path):
    warehouse = Warehouse(session, str(tmp_path))
    expected = [(None, None)] * len(TRAILING_TEXT_PAYLOADS) + [("1", "b")]
    assert (
        values(
            build_staging_model(events(session, *ROWS), TIKTOK_COMMENTS),
            "comment_id",
            "comment_text",
        )
        == expected
    )
    create_bronze(warehouse, events(session, *ROWS))
    assert (
        values(
            build_staging_model(read_bronze(warehouse), TIKTOK_COMMENTS),
            "comment_id",
            "comment_text",
        )
        == expected
    )
    bronze_rows = values(
        with_text_payload(read_bronze(warehouse)), "event_id", "raw_payload"
    )
    assert [payload for _, payload in bronze_rows[1:]] == TRAILING_TEXT_PAYLOADS


def test_cast_failure_is_reported_in_payload_with_duplicate_key(session, tmp_path):
    failures_df = check_casts(Warehouse(session, str(tmp_path)), events(session, *ROWS))
    assert values(failures_df, "column_name", "bad_text") == [
        ("comment_like_count", "1.2K")
    ]


def test_only_well_formed_json_objects_are_profiled(session):
    path_counts = values(
        profile_payload_paths(events(session, *ROWS)), "json_path", "payload_count"
    )
    assert path_counts == [("cid", 1), ("digg_count", 1), ("text", 1), ("user", 1)]


def test_staged_row_with_duplicate_json_key_is_not_rejected(session):
    reasons = values(
        with_rejection_reason(make_input_df(session, "staged_events", staged(*ROWS))),
        "staged_id",
        "reason",
    )
    assert [reason for _, reason in reasons] == [None] + ["bad_payload"] * len(
        TRAILING_TEXT_PAYLOADS
    )


def test_batch_with_duplicate_json_key_is_not_dropped(session):
    batches = make_input_df(
        session,
        "scrape_batches",
        [batch(1, f'{{"comments":[{DUPLICATE_KEY_PAYLOAD},{{"cid":"2"}}]}}')],
    )
    assert values(split_into_events(batches), "event_id") == [
        ("tiktok_comment_1",),
        ("tiktok_comment_2",),
    ]
