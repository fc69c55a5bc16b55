"""Test queries against small synthetic datasets with hand-calculated expected results."""

from datetime import date

import pytest

from chatterlake.catalog import discover_queries
from tests.building import (
    START_SECONDS,
    batch,
    comment,
    day,
    event,
    key,
    post,
    staged,
    values,
    write_inputs,
)

DAY = 86_400
# A single "good" scores 0.25 and a single "bad" scores -0.25.
LEXICON = [{"term": "good", "weight": 1.0}, {"term": "bad", "weight": -1.0}]
FIRST, SECOND = sorted("pq", key=key)


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, *rows, **tables):
        inputs = {"raw_social_events": rows, "sentiment_lexicon": LEXICON, **tables}
        return discover_queries()[name](spark, write_inputs(tmp_path / name, inputs))

    return run_query


def comments(count, text, day_offset, post_id="p"):
    return [
        comment(
            f"{text}{day_offset}{post_id}{n}", text, post=post_id, at=day_offset * DAY
        )
        for n in range(count)
    ]


def test_top_posts_breaks_ties_by_key_and_excludes_nulls(run):
    rows = [
        post(SECOND, stats={"diggCount": 5, "playCount": 0}, desc="a<b\n" + "x" * 300),
        post(FIRST, stats={"diggCount": 5}),
        # Each label is dominant on one day, so the tie breaks alphabetically even though more comments are positive.
        *comments(3, "good", 0, SECOND),
        *comments(1, "bad", 1, SECOND),
    ]
    snippet = "a&lt;b " + "x" * 196
    assert values(
        run("top_posts", *rows),
        "rank_by",
        "post_rank",
        "post_key",
        "dominant_sentiment",
        "snippet",
    ) == [
        ("likes", 1, key(FIRST), "unscored", "—"),
        ("likes", 2, key(SECOND), "negative", snippet),
        ("views", 1, key(SECOND), "negative", snippet),
    ]


def test_top_sentiment_posts_omits_labels_without_comments(run):
    rows = [
        post("p"),
        post("q"),
        *comments(1, "good", 0, FIRST),
        *comments(1, "good", 0, SECOND),
    ]
    result_df = run(
        "top_sentiment_posts",
        *rows,
        *comments(3, "bad", 1, SECOND),
        *comments(2, " ", 1, SECOND),
    )
    assert values(
        result_df,
        "sentiment_label",
        "post_key",
        "label_count",
        "scored_comments",
        "label_pct",
    ) == [
        ("negative", key(SECOND), 3, 4, 75.0),
        ("positive", key(FIRST), 1, 1, 100.0),
    ]


def test_metric_trend_sums_rates_and_platform_split_averages_them(run):
    photo = {"id": "i", "date": START_SECONDS, "edge_media_preview_like": {"count": 5}}
    owner = {
        "iphone_struct": {"owner": {"pk": 1, "username": "ivy"}},
        "user": {"edge_followed_by": {"count": 100}},
    }
    rows = [
        post(FIRST, stats={"diggCount": 10, "playCount": 100}),
        post(
            SECOND, at=DAY - 1, stats={"diggCount": 10, "playCount": 50}, desc="y" * 61
        ),
        event("post", "i", photo | owner, platform="instagram"),
    ]
    assert values(
        run("metric_trend", *rows)
        .filter("platform = 'tiktok'")
        .drop("platform", "date_day")
    ) == [
        ("comments", 0.0, 2, None, "—"),
        ("engagement", 30.0, 2, key(SECOND), "y" * 60 + "…"),
        ("likes", 20.0, 2, key(FIRST), "…"),
        ("views", 150.0, 2, key(FIRST), "…"),
    ]
    assert values(
        run("platform_split", *rows).filter("platform = 'tiktok'").drop("platform")
    ) == [
        ("comments", "Tiktok", 0.0, None, 0.0),
        ("engagement", "Tiktok", 15.0, 75.0, 10.0),
        ("likes", "Tiktok", 20.0, 80.0, 25.0),
        ("views", "Tiktok", 150.0, 100.0, 150.0),
    ]


def test_negative_sentiment_spikes_uses_28_day_baseline(run):
    # On day 28, 6 does not exceed the threshold of 3 * 56 / 28. On day 29, day 0 is outside the baseline window.
    rows = [*comments(56, "bad", 0), *comments(6, "bad", 28), *comments(4, "bad", 90)]
    tied_rows = [*comments(3, "bad", 29, "p"), *comments(3, "bad", 29, "q")]
    result_df = run(
        "negative_sentiment_spikes", post("p"), post("q"), *rows, *tied_rows
    )
    assert values(result_df.drop("platform", "username")) == [
        (date(2024, 6, 1), 56, 0, key("p"), 56),
        (date(2024, 6, 30), 6, 6, key(FIRST), 3),
    ]


def test_rolling_sentiment_spans_seven_calendar_days(run):
    rows = [
        post("p"),
        *comments(3, "good", 0),
        *comments(1, "bad", 6),
        *comments(1, "plain", 7),
    ]
    assert values(
        run("rolling_account_sentiment", *rows).drop("platform", "username")
    ) == [
        (date(2024, 6, 1), 3, 3, 0.25, 0.0),
        (date(2024, 6, 7), 1, 4, 0.125, 25.0),
        (date(2024, 6, 8), 1, 2, -0.125, 50.0),
    ]


def test_retention_counts_distinct_commenters_and_excludes_owner(run):
    activity = [
        ("u", 0),
        ("v", 30 * DAY - 1),
        ("w", 30 * DAY),
        ("u", 61 * DAY),
        ("u", 62 * DAY),
        ("a", 0),
        (None, 0),
    ]
    rows = [
        comment(str(n), at=at, user={"uid": uid, "unique_id": "ann"})
        for n, (uid, at) in enumerate(activity)
    ]
    assert values(
        run("commenter_retention", post("p"), *rows).drop("platform", "username")
    ) == [
        (date(2024, 6, 1), 0, 2, 2, 100.0),
        (date(2024, 6, 1), 2, 1, 2, 50.0),
        (date(2024, 7, 1), 0, 1, 1, 100.0),
    ]


def test_reply_before_parent_comment_is_counted_but_has_no_response_time(run):
    owner = {"uid": "a", "unique_id": "ann"}
    replies = [("1", 50), ("2", 90), ("2", 100), ("2", 500), ("3", 105)]
    rows = [
        comment(f"answer {n}", at=at, reply_id=parent, user=owner)
        for n, (parent, at) in enumerate(replies)
    ]
    rows += [
        *(comment(cid, "bad", at=100) for cid in "1234"),
        comment("5", "good", at=101, reply_id="4"),
    ]
    assert values(
        run("owner_response_times", post("p"), *rows).drop("platform", "username")
    ) == [
        ("negative", 4, 3, 75.0, 2.5),
        ("positive", 1, 0, 0.0, None),
    ]


def test_follower_growth_forward_fills_missing_months_and_breaks_ties_by_max_count(run):
    snapshots = [(0, 0), (61, 10), (61, 20), (92, 99), (93, 30)]
    rows = [
        post(str(n), offset, authorStats={"followerCount": count})
        for n, (offset, count) in enumerate(snapshots)
    ]
    assert values(run("follower_growth", *rows).drop("platform", "user_id")) == [
        (date(2024, 6, 1), 0, True, None, None),
        (date(2024, 7, 1), 0, False, 0, None),
        (date(2024, 8, 1), 20, True, 20, None),
        (date(2024, 9, 1), 30, True, 10, 50.0),
    ]


def test_reverting_to_previous_username_creates_new_version(run):
    history = [
        (0, "kim"),
        (1, "kim"),
        (2, "loses the tie"),
        (2, "Kim"),
        (3, ""),
        (4, "kim"),
    ]
    rows = [
        comment(str(n), ingested=at, user={"uid": "u", "unique_id": name})
        for n, (at, name) in enumerate(history)
    ]
    assert values(run("user_name_history", *rows).drop("user_key", "platform")) == [
        (1, "kim", day(0), day(2), False),
        (2, "Kim", day(2), day(4), False),
        (3, "kim", day(4), None, True),
    ]


def test_rising_words_compares_against_previous_calendar_week(run):
    # Day 1 is a Sunday, and the week of day 9 has no comments.
    rows = [
        *comments(1, "tea tea", 1),
        *comments(1, "tea", 2),
        *comments(2, "jam", 2),
        *comments(1, "tea jam", 16),
    ]
    assert values(run("rising_words", post("p"), *rows)) == [
        (date(2024, 5, 27), 1, "tea", 1, 0, 1),
        (date(2024, 6, 3), 1, "jam", 2, 0, 2),
        (date(2024, 6, 17), 1, "jam", 1, 0, 1),
        (date(2024, 6, 17), 2, "tea", 1, 0, 1),
    ]


def test_source_tests_count_distinct_duplicate_ids_and_every_null(run):
    staged_rows = staged(
        *[post("p") | {"event_id": None}] * 2,
        post("p") | {"event_id": "", "ingested_at": None},
    )
    assert values(
        run(
            "bronze_source_tests",
            *[post("p")] * 3,
            post("P"),
            staged_events=staged_rows,
        )
    ) == [
        ("raw_social_events", "not_null_event_id", 4, 0, True),
        ("raw_social_events", "not_null_ingested_at", 4, 0, True),
        ("raw_social_events", "unique_event_id", 4, 1, False),
        ("staged_events", "not_null_event_id", 3, 2, False),
        ("staged_events", "not_null_ingested_at", 3, 1, False),
        ("staged_events", "unique_event_id", 3, 0, True),
    ]


def test_relationship_tests_detect_each_foreign_key_violation(run):
    # The date dimension starts 152 days before day 0. The reply's parent exists, but on the other platform.
    reply = event(
        "comment",
        "9",
        {"id": "9", "iphone_struct": {"parent_comment_id": "1"}},
        platform="instagram",
    )
    rows = [
        post("p", at=-152 * DAY),
        post("q", at=-152 * DAY - 1, author={}),
        comment("1", post="gone"),
        reply,
    ]
    assert values(run("gold_relationship_tests", *rows).drop("passed")) == [
        ("instagram", "comment_author", 1, 1),
        ("instagram", "comment_parent", 1, 1),
        ("instagram", "comment_post", 1, 1),
        ("instagram", "post_author", 0, 0),
        ("instagram", "post_date", 0, 0),
        ("tiktok", "comment_author", 1, 1),
        ("tiktok", "comment_parent", 0, 0),
        ("tiktok", "comment_post", 1, 1),
        ("tiktok", "post_author", 2, 1),
        ("tiktok", "post_date", 2, 1),
    ]


def test_weekly_activity_includes_weeks_without_posts(run):
    rows = [
        post(str(n), at=day_offset * DAY, stats={"diggCount": 2})
        for n, day_offset in enumerate([0, 1, 1, 9])
    ]
    assert values(run("weekly_posting_activity", *rows)) == [
        (date(2024, 5, 27), 22, 2, 3, 6),
        (date(2024, 6, 3), 23, 0, 0, None),
        (date(2024, 6, 10), 24, 1, 1, 2),
    ]


def test_comment_arrival_curve_uses_exclusive_upper_bounds(run):
    rows = [comment(str(at), at=at) for at in (-1, 0, 3_599, 3_600, 30 * DAY)]
    later_buckets = [(hours, 3, 75.0) for hours in (6, 24, 72, 168, 720)]
    assert values(run("comment_arrival_curve", post("p"), *rows).drop("platform")) == [
        (1, 2, 50.0),
        *later_buckets,
    ]


def test_dashboard_summary_excludes_orphaned_comments(run):
    rows = [
        post("p"),
        *comments(2, "good", 0),
        *comments(1, "bad", 0),
        *comments(1, " ", 0),
        comment("x", post="gone"),
    ]
    columns = (
        "total_comments",
        "scored_comments",
        "positive_count",
        "avg_sentiment_score",
        "dominant_sentiment",
    )
    assert values(run("dashboard_summary", *rows), "post_key", *columns) == [
        (key("p"), 4, 3, 2, 0.0833, "positive")
    ]


def test_page_counts_as_lost_only_if_all_attempts_fail(run):
    request = {
        "scrape_id": 1,
        "platform": "tiktok",
        "target_account": "ann",
        "endpoint": "posts",
    }
    attempts = [(1, 0, "<html>"), (1, 1, "[]"), (2, 0, "[{")]
    responses = [
        request
        | {
            "response_id": n,
            "page_no": page,
            "fetched_at": day(day_offset),
            "response_json": content,
        }
        for n, (page, day_offset, content) in enumerate(attempts)
    ]
    result_df = run("scrape_request_health", api_responses=responses)
    assert values(result_df) == [
        ("tiktok", "posts", date(2024, 6, 1), 2, 3, 2, 1, 50.0)
    ]


def test_freshness_counts_only_failures_since_last_success(run):
    batches = [
        batch(1, None),
        batch(2, {}),
        batch(3, None),
        batch(3, None),
        batch(4, "{", target_account="bob"),
    ]
    assert values(
        run("scrape_target_freshness", scrape_batches=batches).drop("platform")
    ) == [
        ("ann", 3, day(3), day(2), 1),
        ("bob", 1, day(4), None, 1),
    ]
