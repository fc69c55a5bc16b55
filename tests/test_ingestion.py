"""Tests for collecting API responses, splitting batches and merging into bronze. Malformed JSON here is synthetic."""

import json

import pytest

from chatterlake.ingestion.batches import (
    BATCH_ISSUES,
    STAGING,
    LoadResult,
    load_batches,
    split_into_events,
)
from chatterlake.ingestion.bronze import (
    create_bronze,
    read_merged_events,
    read_bronze,
    with_text_payload,
)
from chatterlake.ingestion.responses import (
    collected_comments,
    extract_posts,
    build_scrape_batches,
)
from chatterlake.ingestion.staged import REJECTED_EVENTS, merge_staged
from chatterlake.sources.inputs import read_input
from tests.building import (
    batch,
    comment,
    day,
    event,
    events,
    make_input_df,
    staged,
    values,
)


@pytest.fixture
def bronze(spark, warehouse):
    create_bronze(
        warehouse, events(spark, comment("1", "stored"), comment("1", "stored"))
    )
    return warehouse


def responses(spark, *pages):
    """Build the API responses for one Instagram scrape from (endpoint, page_no, post_ref, body) tuples."""
    scrape = {
        "scrape_id": 1,
        "platform": "instagram",
        "target_account": "ann",
        "fetched_at": day(0),
    }
    rows = [
        dict(
            scrape,
            response_id=i,
            endpoint=endpoint,
            page_no=page,
            post_ref=ref,
            response_json=json.dumps(body),
        )
        for i, (endpoint, page, ref, body) in enumerate(pages)
    ]
    return make_input_df(spark, "api_responses", rows)


def test_enriches_posts_with_latest_profile_and_comments_with_parent_post(spark):
    responses_df = responses(
        spark,
        ("profile", 1, None, {"pk": "old"}),
        ("profile", 1, None, {"pk": "new"}),
        ("profile", 1, None, "rate limited"),
        ("posts", 2, None, [{"id": 3}, {"id": 4}]),
        ("posts", 1, None, [{"id": "stale"}]),
        (
            "posts",
            1,
            None,
            [{"id": 1, "shortcode": "A", "user": "replaced", "caption": None}, None],
        ),
        ("comments", 1, "A", [{"id": "c1"}, {"id": "c2"}]),
        ("comments", 1, "a", [{"id": "other"}]),
    )
    posts = extract_posts(responses_df, posts_per_scrape=3)
    assert [
        json.loads(payload) for _, payload in values(posts, "post_no", "payload")
    ] == [
        {"id": 1, "shortcode": "A", "user": {"pk": "new"}, "caption": None},
        None,
        {"id": 3, "user": {"pk": "new"}},
    ]
    [(payload,)] = values(
        collected_comments(responses_df, posts, comments_per_post=1), "payload"
    )
    assert json.loads(payload) == {"id": "c1", "_related_post_shortcode": "A"}


@pytest.mark.parametrize("inputs", ["sample_inputs", "awkward_inputs"])
def test_scrape_batches_match_extracted_posts_and_comments(spark, request, inputs):
    data_dir = request.getfixturevalue(inputs)
    responses_df = read_input(spark, data_dir, "api_responses")
    posts = extract_posts(responses_df)
    expected = {}
    for field, items in {
        "posts": posts,
        "comments": collected_comments(responses_df, posts),
    }.items():
        for scrape_id, platform, *_, payload in values(items):
            expected.setdefault((scrape_id, platform), {"posts": [], "comments": []})[
                field
            ].append(json.loads(payload))

    batches = build_scrape_batches(responses_df)
    assert batches.dtypes == read_input(spark, data_dir, "scrape_batches").dtypes
    rows = batches.collect()
    valid_batches = {
        (row.run_id, row.platform): json.loads(row.batch_json)
        for row in rows
        if not row.error_message
    }
    assert (
        valid_batches
        == dict.fromkeys(valid_batches, {"posts": [], "comments": []}) | expected
    )
    assert len({row.batch_id for row in rows}) == len(
        set(values(responses_df, "scrape_id", "platform"))
    )


def test_tiktok_ids_and_usernames_use_fallbacks(spark):
    document = {
        "user": {"id": "", "user": {"id": 7442575630534712801, "uniqueId": "ann"}},
        "posts": [
            {"id": 0},
            {"id": "0", "user": {"uniqueId": ""}, "author": {"uniqueId": " Bob"}},
            None,
        ],
        "comments": [{"id": "not its id"}, {"cid": "c"}],
    }
    events_df = split_into_events(
        make_input_df(spark, "scrape_batches", [batch(1, document)])
    )
    assert values(events_df, "event_id", "item_no", "username") == [
        ("tiktok_comment_c", 1, "unknown"),
        ("tiktok_post_0", 1, " Bob"),
        ("tiktok_user_7442575630534712801", 0, "ann"),
    ]


def test_instagram_username_defaults_to_unknown_only_when_field_is_missing(spark):
    profiles = [{"pk": 1}, {"pk": 2, "username": None}, {"pk": 3, "username": ""}]
    rows = [
        batch(i, {"user": profile}, platform="instagram")
        for i, profile in enumerate(profiles)
    ]
    events_df = split_into_events(make_input_df(spark, "scrape_batches", rows))
    assert values(events_df, "event_id", "username") == [
        ("ig_user_1", "unknown"),
        ("ig_user_2", None),
        ("ig_user_3", ""),
    ]


def test_load_batches_keeps_earliest_duplicate_and_records_batch_issues(spark, bronze):
    rows = [
        batch(
            2,
            {
                "comments": [
                    {"cid": "1", "text": "rescraped"},
                    {"cid": "2", "text": "later"},
                ]
            },
        ),
        batch(
            1,
            {
                "comments": [
                    {"cid": "2", "text": "first"},
                    {"cid": "2", "text": "second"},
                ]
            },
        ),
        batch(3, {"comments": [{"cid": "3"}]}, error_message=""),
        batch(4, '{"comments": [{"cid": "4"}'),
        batch(5, {"comments": [{"cid": "5"}]}, platform="TikTok"),
    ]
    batches = make_input_df(spark, "scrape_batches", rows + rows)
    assert load_batches(bronze, batches) == LoadResult(2, 2, 1, inserted_events=1)
    assert load_batches(bronze, batches) == LoadResult(2, 2, 1, inserted_events=0)
    texts = read_bronze(bronze).selectExpr("raw_payload:text::string")
    assert values(texts) == [("first",), ("stored",), ("stored",)]
    issues = bronze.table(BATCH_ISSUES).read()
    assert values(issues, "batch_id", "outcome") == [
        (3, "failed"),
        (4, "failed"),
        (5, "skipped"),
    ]

    load_batches(bronze, make_input_df(spark, "scrape_batches", [batch(6, {})]))
    assert bronze.table(STAGING).read().isEmpty()


def test_merge_quarantines_invalid_rows_once_with_first_rejection_reason(spark, bronze):
    valid_event = comment("2", "first", ingested=-900)
    rows = staged(
        valid_event | {"event_id": "", "ingested_at": None},
        valid_event | {"ingested_at": None, "platform": None},
        valid_event | {"platform": None, "entity_type": "story"},
        valid_event | {"entity_type": None, "raw_payload": None},
        valid_event | {"raw_payload": "[]"},
        valid_event,
        comment("2", "second"),
        comment("1", "rescraped"),
    )
    assert merge_staged(bronze, make_input_df(spark, "staged_events", rows)) == 1
    assert merge_staged(bronze, make_input_df(spark, "staged_events", rows)) == 0
    reasons = [
        "missing_id",
        "missing_time",
        "unknown_platform",
        "unknown_entity",
        "bad_payload",
    ]
    assert values(bronze.table(REJECTED_EVENTS).read(), "staged_id", "reason") == list(
        enumerate(reasons)
    )
    assert values(read_merged_events(bronze), "event_id", "ingested_at") == [
        ("tiktok_comment_2", day(-900))
    ]


def test_bronze_preserves_unusual_platform_values_and_malformed_payloads(
    spark, warehouse
):
    platforms = ["", "007", "Instagram ", "a/b=c%20", "tiktok"]
    history = events(
        spark,
        *[
            event("post", i, '{"id": "cut', platform=name)
            for i, name in enumerate(platforms)
        ]
    )
    create_bronze(warehouse, history)
    create_bronze(warehouse, events(spark, comment("ignored")))
    assert values(with_text_payload(read_bronze(warehouse))) == values(history)


@pytest.mark.parametrize(
    ("pages", "error"),
    [
        ([("profile", 1, None, {"pk": 1}), ("posts", 1, None, [])], None),
        (
            [("profile", 1, None, {"pk": 1}), ("posts", 1, None, "blocked")],
            "no readable post page",
        ),
        ([("posts", 1, None, [{"id": 1}])], "no readable profile"),
    ],
)
def test_scrape_fails_only_without_a_valid_profile_or_post_page(spark, pages, error):
    batch_row = build_scrape_batches(responses(spark, *pages)).first()
    assert (batch_row.error_message, batch_row.batch_json) == (
        error,
        None if error else '{"posts":[],"comments":[]}',
    )
    assert batch_row.batch_id < 0
