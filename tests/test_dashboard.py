"""Tests for dashboard business rules using handcrafted posts."""

from collections import Counter
from datetime import date

from pyspark.sql import functions as F

from chatterlake.dashboard.filters import select_posts
from chatterlake.dashboard.performance import compute_kpis
from chatterlake.dashboard.sentiment import aggregate_post_sentiment
from chatterlake.dashboard.source import DashboardSource
from chatterlake.dashboard.words import with_clean_words, word_counts
from chatterlake.functions.sentiment import LABEL_COUNT_COLUMNS
from tests.building import make_input_df, table, values
from tests.comparing import assert_matches_sql


def test_date_presets_end_at_latest_post_even_if_it_is_filtered_out(spark):
    posts = table(
        spark,
        "post_key string, date_day date, username string, platform string",
        [
            ("nameless", date(2025, 1, 15), None, "tiktok"),
            ("new year", date(2025, 1, 1), "*", "tiktok"),
            ("30 days", date(2024, 12, 16), "ann", "instagram"),
            ("31 days", date(2024, 12, 15), "ann", "tiktok"),
        ],
    )
    selections = [
        {"date_preset": "Last 30 Days", "end_date": date(2020, 1, 1)},
        {"date_preset": "Year to Date"},
        {
            "date_preset": "Custom",
            "end_date": date(2024, 12, 15),
            "accounts": ["ann", None, "ann"],
        },
        {"date_preset": "All Time", "accounts": ["*"]},
        {"date_preset": "All Time", "platforms": []},
    ]
    filters = make_input_df(
        spark,
        "dashboard_filters",
        [{"filter_id": i} | selection for i, selection in enumerate(selections)],
    )
    expected = [
        (0, "30 days"),
        (0, "new year"),
        (1, "new year"),
        (2, "31 days"),
        (3, "new year"),
    ]
    assert values(select_posts(posts, filters), "filter_id", "post_key") == expected


def test_filter_join_avoids_skew_when_filters_are_too_large_to_broadcast(
    spark, configure, monkeypatch
):
    monkeypatch.setattr(
        "chatterlake.dashboard.filters.fits_broadcast", lambda filters: False
    )
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"}
    )
    rows = [(str(i), date(2025, 1, 1), f"user{i}", "tiktok") for i in range(600)]
    posts = table(
        spark, "post_key string, date_day date, username string, platform string", rows
    )
    selections = [
        {"filter_id": 0, "accounts": None},
        {"filter_id": 1, "accounts": ["user7", "*0"]},
    ]
    filters = make_input_df(
        spark,
        "dashboard_filters",
        [selection | {"date_preset": "All Time"} for selection in selections],
    )
    selected = (
        select_posts(posts, filters)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert sorted((row.filter_id, row.post_key) for row in selected) == sorted(
        [*((0, r[0]) for r in rows), (1, "7")]
    )
    assert max(Counter(row.task for row in selected).values()) < len(rows) / 4


def test_blended_engagement_rate_excludes_platform_without_audience(spark):
    posts = table(
        spark,
        "platform string, like_count int, view_count int, comment_count int, share_count int, author_followers int",
        [("tiktok", 90, 100), ("tiktok", 10, 900), ("instagram", 5000)],
    )
    kpis = values(
        compute_kpis(posts), "blended_engagement_rate", "likes_label", "comments_label"
    )
    assert kpis == [(10.0, "5.1K", "—")]
    assert compute_kpis(posts.limit(0)).isEmpty()


def test_post_sentiment_is_most_frequent_daily_label_with_alphabetical_tiebreak(spark):
    daily_labels = [
        ("tied", "positive"),
        ("tied", "neutral"),
        *[("quiet", "unscored")] * 2,
        ("quiet", "neutral"),
    ]
    counts = dict.fromkeys(["scored_comments", *LABEL_COUNT_COLUMNS], F.lit(1))
    summary = table(
        spark, "post_key string, dominant_sentiment string", daily_labels
    ).withColumns(counts)
    post_labels = values(
        aggregate_post_sentiment(summary), "post_key", "dominant_sentiment"
    )
    assert post_labels == [("quiet", "unscored"), ("tied", "neutral")]


def test_word_counts_match_sql_when_stop_words_exceed_inline_limit(
    spark, awkward_inputs
):
    source = DashboardSource(spark, awkward_inputs)
    tokenized_df = with_clean_words(
        source.shown_comments, source.read("stop_words"), max_inline=1
    )
    assert_matches_sql(word_counts(tokenized_df), awkward_inputs, "word_frequency")
