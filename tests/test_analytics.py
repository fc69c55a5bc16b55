"""Tests for analytics with no exact SQL equivalent: compare estimates to exact values and influence to naive PageRank."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from chatterlake.analytics import estimates, queries
from tests.building import values
from tests.comparing import naive_page_rank, run_sql


@pytest.fixture(params=["large_inputs", "awkward_inputs"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_estimates(actual: list[tuple], exact: list[tuple], estimated: int) -> None:
    """Assert that the last `estimated` columns are within max(5%, 2) of the exact values and the rest match exactly."""
    actual, exact = (
        {tuple(row[:-estimated]): row[-estimated:] for row in rows}
        for rows in (actual, exact)
    )
    assert actual.keys() == exact.keys()
    for group, expected in exact.items():
        assert actual[group] == pytest.approx(expected, rel=0.05, abs=2)


def assert_frequent_words(actual: list[tuple], counts: Counter) -> None:
    totals = Counter()
    for (label, _), count in counts.items():
        totals[label] += count
    frequent = {
        pair for pair, count in counts.items() if count >= 0.002 * totals[pair[0]]
    }
    assert frequent and frequent <= {(label, word) for label, word, *_ in actual}
    for label, word, estimate, total in actual:
        assert total == totals[label]
        assert (
            counts[label, word] >= 0.001 * total >= abs(estimate - counts[label, word])
        )


def test_unique_commenters(spark, data_dir):
    exact = run_sql(data_dir, "exact_unique_commenters").fetchall()
    assert_estimates(
        queries.approx_unique_commenters(spark, data_dir).collect(), exact, estimated=1
    )


def test_rolling_reach(spark, data_dir):
    exact = run_sql(data_dir, "exact_rolling_reach").fetchall()
    assert_estimates(
        queries.approx_rolling_reach(spark, data_dir).collect(), exact, estimated=2
    )


def test_percentiles_are_within_rank_error_bound(spark, data_dir):
    groups = defaultdict(list)
    metrics = run_sql(data_dir, "post_metrics").filter("value IS NOT NULL")
    for platform, day, metric, value in metrics.select(
        "platform, date_day, metric, value"
    ).fetchall():
        groups[platform, day.replace(day=1), metric].append(value)
    actual = queries.approx_engagement_percentiles(spark, data_dir).collect()
    assert len({row[:4] for row in actual}) == len(actual) == 5 * len(groups)
    for *group, percentile, size, value in actual:
        group_values, quantile = groups[tuple(group)], percentile / 100
        assert size == len(group_values) and value in group_values
        assert sum(x <= value for x in group_values) >= (quantile - 0.005) * size
        assert sum(x < value for x in group_values) <= (quantile + 0.005) * size


def test_frequent_words(spark, data_dir):
    counts = Counter(
        run_sql(data_dir, "word_uses").select("sentiment_label, word").fetchall()
    )
    assert_frequent_words(
        queries.approx_frequent_words(spark, data_dir).collect(), counts
    )


def test_frequent_words_when_vocabulary_exceeds_sketch_size(spark):
    words = F.expr(
        "array('rare' || id, 'other' || id, 'often' || id % 120, 'sometimes' || id % 260)"
    )
    words_df = spark.range(200_000).select(
        F.lit("neutral").alias("sentiment_label"), words.alias("words")
    )
    counts = Counter(
        ("neutral", word) for row in words_df.collect() for word in row.words
    )
    assert_frequent_words(estimates.estimate_frequent_words(words_df).collect(), counts)


def test_influence_matches_naive_page_rank(spark, data_dir):
    edges = Counter(
        run_sql(data_dir, "attention_links").select("source, target").fetchall()
    )
    influence = dict(
        values(queries.user_influence_rank(spark, data_dir), "user_key", "influence")
    )
    assert influence == pytest.approx(naive_page_rank(edges), rel=1e-9)
    assert sum(influence.values()) == pytest.approx(1)
