"""Boundary and edge-case tests for column functions."""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from chatterlake.functions import display, payloads, sentiment, text, times
from chatterlake.functions.engagement import audience_size, engagement_rate, reactions
from chatterlake.functions.keys import surrogate_key
from tests.building import key, table


@pytest.fixture
def check(spark):
    """Return a helper that asserts an expression maps each input row (a scalar or tuple) to its expected value."""

    def assert_cases(expression, schema: str, cases: dict) -> None:
        rows = [case if isinstance(case, tuple) else (case,) for case in cases]
        results = table(spark, schema, rows).select(expression).collect()
        assert dict(zip(cases, (row[0] for row in results))) == cases

    return assert_cases


def test_neutral_sentiment_bounds_are_inclusive(check):
    cases = {
        0.2: "neutral",
        0.2001: "positive",
        -0.2: "neutral",
        -0.2001: "negative",
        None: None,
    }
    check(sentiment.sentiment_label(F.col("x")), "x double", cases)


def test_sentiment_strength_lower_bounds_are_inclusive(check):
    cases = {
        0.6: "strong",
        -0.59: "moderate",
        -0.2: "moderate",
        0.19: "weak",
        0.0: "weak",
        None: None,
    }
    check(sentiment.sentiment_strength(F.col("x")), "x double", cases)


def test_dominant_sentiment_ties_prefer_positive_then_neutral(check):
    cases = {
        (2, 1, 2): "positive",
        (1, 2, 2): "neutral",
        (0, 1, 2): "negative",
        (0, 0, 0): "unscored",
    }
    check(
        sentiment.dominant_sentiment(*map(F.col, "abc")), "a int, b int, c int", cases
    )


def test_engagement_rate_uses_platform_specific_audience_size(check):
    schema = "platform string, like_count long, comment_count long, share_count long, view_count long, author_followers long"
    cases = {
        ("tiktok", 90, 8, 2, 1000, 5): 10.0,
        ("tiktok", 90, 8, 2, 0, 5): 0.0,
        ("tiktok", 2**62, 2**62, None, 2**62, None): 200.0,
        ("instagram", None, 4, None, None, 800): 0.5,
        ("instagram", 60, 4, None, None, None): 0.0,
    }
    check(engagement_rate(reactions(), audience_size()), schema, cases)


def test_surrogate_keys_are_non_null_and_differ_between_platforms(check):
    cases = {
        ("tiktok", "7"): key("7"),
        ("instagram", "7"): key("7", "instagram"),
        ("tiktok", None): key("_null_"),
    }
    check(surrogate_key("id"), "platform string, id string", cases)


def test_format_compact_number_selects_unit_before_rounding(check):
    cases = {
        999: "999",
        -5000: "-5000",
        1050: "1.1K",
        999_999: "1000.0K",
        2_600_000_000: "2600.0M",
        None: "—",
    }
    check(display.format_compact_number(F.col("x")), "x long", cases)


def test_text_is_truncated_by_code_points(check):
    check(
        display.truncate_text(F.col("x"), 2),
        "x string",
        {"😀😀": "😀😀", "😀😀😀": "😀😀…", "": "—", None: "—"},
    )
    check(display.teaser(F.col("x"), 2), "x string", {"a": "a…", None: "…"})


def test_html_snippet_truncates_before_escaping(check):
    check(
        display.html_snippet(F.col("x"), 6),
        "x string",
        {"<b>\n\\nxyz": "&lt;b&gt; \\n", "": "—"},
    )
    check(
        display.html_snippet(F.col("x"), 6, escaped_breaks=True),
        "x string",
        {"a\\nb\nc": "a b c"},
    )


def test_has_text_trims_only_ascii_spaces(check):
    check(
        text.has_text("x"),
        "x string",
        {None: False, "": False, "  ": False, "\t": True, "\u00a0": True},
    )


def test_extract_plain_words(check):
    cases = {
        "Wow!! @bob #tag http://a.example GREAT-day 日本語 ok": ["wow", "great", "day"],
        "seewww.a.example\u00a0this HTTP://LOUD": ["see", "this", "http", "loud"],
        "@annhttp://a.example/path #日本tag": [],
        "cafe\u0301s snake_case 😀ΟΔΟΣ": ["cafe", "snake_case", "οδος"],
        "İSTANBUL": ["İSTANBUL".lower()],
    }
    check(text.extract_plain_words("x"), "x string", cases)


def test_very_long_text_is_fully_tokenized(check):
    long_text = "a" * 100_000 + " word" * 50_000 + " #end @end"
    check(F.element_at(text.extract_words("x"), -1), "x string", {long_text: "end"})
    check(F.size(text.extract_plain_words("x")), "x string", {long_text: 50_001})
    check(F.size(text.extract_words_and_emoji("x")), "x string", {long_text: 50_002})


def test_extracts_hashtags_and_mentions(check):
    check(
        text.hashtags("x"),
        "x string",
        {"#Sun#sun #Été # https://a.example/#top": ["sun", "été"]},
    )
    check(
        text.extract_mentioned_handles("x"),
        "x string",
        {"@Ann. @ann me@a.example @... é@b.c": ["ann", "b.c"]},
    )


def test_json_parsers_require_a_single_complete_object_or_array(check):
    invalid_cases = dict.fromkeys(
        ['{"a":', "{} x", "{}{}", "{},{}", "{'a':1}", "null", "", None]
    )
    check(
        F.to_json(payloads.parse_object("x")),
        "x string",
        {' {"a": 1}\n': '{"a":1}', "[{}]": None, **invalid_cases},
    )
    check(
        F.array_size(payloads.parse_array("x")),
        "x string",
        {"[1, null]": 2, "[]": 0, "{}": None, **invalid_cases},
    )


def test_set_json_field_preserves_nulls_and_large_integers(spark):
    df = table(
        spark,
        "x string",
        [('{"id": 7442575630534712801, "gone": null, "user": 1}',), ("5",), ("null",)],
    )
    updated_df = df.select(
        payloads.set_json_field(
            F.parse_json("x"), F.lit("user"), F.parse_json(F.lit('{"a": []}'))
        )
    )
    expected = [{"id": 7442575630534712801, "gone": None, "user": {"a": []}}, 5, None]
    assert [json.loads(row[0]) for row in updated_df.collect()] == expected


def test_time_arithmetic_ignores_daylight_saving(check):
    before, in_dst_gap, after = [
        datetime(2024, 3, 10, *time) for time in [(1,), (2, 30), (4, 0, 0, 500_000)]
    ]
    cases = {
        (before, after): 10_800.5,
        (in_dst_gap, before): -5400.0,
        (datetime.min, datetime.max): 315_537_897_600.0,
    }
    check(times.seconds_between("a", "b"), "a timestamp_ntz, b timestamp_ntz", cases)
