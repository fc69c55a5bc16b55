"""Tests for the staging and gold models using handcrafted events."""

from datetime import date, datetime

import pytest

from chatterlake.ingestion.bronze import EVENTS, open_warehouse
from chatterlake.models.dates import DEFAULT_CALENDAR
from chatterlake.models.posts import build_post_facts
from chatterlake.models.staging import (
    STAGING_MODELS,
    TIKTOK_COMMENTS,
    build_staging_model,
    build_view_query,
)
from chatterlake.models.summary import build_sentiment_summary
from chatterlake.models.users import build_user_dimension
from tests.building import comment, day, event, events, post, table, values
from tests.comparing import assert_matches_sql


def test_failed_casts_return_null(spark):
    counts = ["12", -1, 2**40, 2.5, "1.2K", "", True, {"value": 1}, 2**63]
    rows = [comment(str(i), digg_count=count) for i, count in enumerate(counts)]
    staged = values(
        build_staging_model(events(spark, *rows), TIKTOK_COMMENTS),
        "comment_id",
        "comment_like_count",
    )
    assert [count for _, count in staged] == [
        12,
        -1,
        2**40,
        3,
        None,
        None,
        None,
        None,
        None,
    ]


def test_timestamps_are_parsed_as_utc_epoch_seconds(spark):
    rows = [
        comment(str(i), create_time=time)
        for i, time in enumerate([0, "1710037800", 1710037800000, "3d ago"])
    ]
    staged = values(
        build_staging_model(events(spark, *rows), TIKTOK_COMMENTS),
        "comment_id",
        "created_at",
    )
    assert [time for _, time in staged] == [
        datetime(1970, 1, 1),
        datetime(2024, 3, 10, 2, 30),
        None,
        None,
    ]


def test_malformed_payload_rows_are_kept_and_json_paths_are_case_sensitive(spark):
    # The first payload is intentionally truncated.
    payloads = ['{"cid": "1", "text": "cu', {"CID": "2"}, {"cid": "3", "user": "gone"}]
    events_df = events(
        spark, *[event("comment", i, payload) for i, payload in enumerate(payloads)]
    )
    assert values(
        build_staging_model(events_df, TIKTOK_COMMENTS), "comment_id", "user_id"
    ) == [(None, None), (None, None), ("3", None)]


@pytest.mark.parametrize("shredded", ["false", "true"])
def test_variant_and_json_text_payloads_produce_same_staging_models(
    spark, configure, awkward_inputs, shredded
):
    configure({"spark.sql.variant.inferShreddingSchema": shredded})
    warehouse = open_warehouse(spark, awkward_inputs, environment="parity")
    warehouse.create_namespaces()
    bronze = warehouse.publish(EVENTS)
    for model in STAGING_MODELS:
        assert_matches_sql(
            build_staging_model(bronze, model), awkward_inputs, model.name
        )
        assert_matches_sql(
            spark.sql(build_view_query(model, warehouse.catalog_name(EVENTS))),
            awkward_inputs,
            model.name,
        )


def test_post_facts_take_all_columns_from_latest_version(spark):
    events_df = events(
        spark,
        post("1", 0, desc="old", stats={"diggCount": 9}),
        post("1", 1, stats={"diggCount": 2}),
    )
    assert values(build_post_facts(events_df), "post_description", "like_count") == [
        (None, 2)
    ]


def test_user_dimension_prefers_complete_record_over_newer_one(spark):
    events_df = events(
        spark,
        post("1", 0, authorStats={"followerCount": 10}),
        post("2", 5, authorStats={"videoCount": 3}),
        comment("3", ingested=9, user={"uid": "a", "unique_id": "renamed"}),
    )
    user = values(
        build_user_dimension(events_df),
        "username",
        "author_followers",
        "author_total_posts",
        "last_seen_at",
    )
    assert user == [("ann", 10, None, day(0))]


def test_weighted_sentiment_denominator_includes_likes_of_unscored_comments(spark):
    comments = table(
        spark,
        "post_key string, like_count long, sentiment_score double, sentiment_label string, sentiment_strength string,"
        "platform string, created_at timestamp_ntz, reply_count long",
        [("liked", 1, 1.0, "positive", "strong"), ("liked", 3), ("silent", 5)],
    )
    columns = (
        "post_key",
        "positive_pct",
        "like_weighted_sentiment_score",
        "total_replies",
        "dominant_sentiment",
    )
    assert values(build_sentiment_summary(comments), *columns) == [
        ("liked", 100.0, 0.25, None, "positive"),
        ("silent", None, None, None, "unscored"),
    ]


def test_calendar_has_no_gaps_and_matches_its_range_check(spark):
    days = DEFAULT_CALENDAR.days(spark)
    rows = days.filter(DEFAULT_CALENDAR.contains(days.date_day)).collect()
    assert (len(rows), rows[0].date_day, rows[-1].date_day) == (
        days.count(),
        date(2024, 1, 1),
        date(2030, 12, 30),
    )
    assert len(rows) == 2556
    for row in rows:
        _, week, weekday = row.date_day.isocalendar()
        assert (row.iso_week_of_year, row.day_of_week_iso) == (week, weekday)
        assert (
            row.week_start_date.isoweekday(),
            row.iso_week_start_date.isoweekday(),
        ) == (7, 1)
        for period in ("week", "iso_week", "month", "quarter", "year"):
            assert (
                row[f"{period}_start_date"] <= row.date_day <= row[f"{period}_end_date"]
            )
