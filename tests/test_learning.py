"""Tests for ML models, evaluated on held-out data or synthetic data with known structure."""

import random
from collections import Counter, defaultdict
from datetime import date
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import functions as F

from chatterlake.dashboard.source import DashboardSource
from chatterlake.learning import lda, queries
from chatterlake.learning.likes import forecast_likes
from chatterlake.learning.segments import cluster_profiles
from chatterlake.learning.sentiment import load_scorer, train_and_score, train_model
from chatterlake.learning.topics import fit_topics, build_topic_report
from tests.building import table, values
from tests.comparing import run_sql


@pytest.mark.parametrize(
    ("inputs", "margin"), [("sample_inputs", 0.15), ("large_inputs", 0.38)]
)
def test_sentiment_model_beats_majority_class_baseline(
    spark, request, tmp_path, inputs, margin
):
    source = DashboardSource(spark, request.getfixturevalue(inputs))
    scores, accuracy = train_and_score(
        source.comments, source.read("comment_labels"), str(tmp_path / "model")
    )
    rows = scores.collect()
    held_out = [row for row in rows if row.data_split == "test"]
    assert accuracy == pytest.approx(
        np.mean([row.sentiment_label == row.reviewed_label for row in held_out])
    )
    assert (
        accuracy
        > max(Counter(row.reviewed_label for row in held_out).values()) / len(held_out)
        + margin
    )
    assert all(-1 <= row.sentiment_score <= 1 for row in rows)


def test_sentiment_scores_are_zero_without_labels(spark, awkward_inputs, tmp_path):
    source = DashboardSource(spark, awkward_inputs)
    scores, accuracy = train_and_score(
        source.comments, source.read("comment_labels").limit(0), str(tmp_path / "model")
    )
    assert (set(values(scores, "sentiment_score", "sentiment_label")), accuracy) == (
        {(0.0, "neutral")},
        None,
    )


@pytest.mark.parametrize(
    ("examples", "signs"),
    [
        ([("great 😍", "positive"), ("awful 👎", "negative")], [1, -1]),
        ([("great 😍", "neutral"), ("awful 👎", "positive")], [1, 1]),
        ([("?!", "negative")], [-1, -1]),
    ],
)
def test_saved_model_scores_text_when_trained_on_a_subset_of_classes(
    spark, tmp_path, examples, signs
):
    train_model(
        table(spark, "comment_text string, reviewed_label string", examples),
        str(tmp_path / "model"),
    )
    texts = table(
        spark,
        "comment_key int, comment_text string",
        [(1, "GREEEAT!"), (2, "👎"), (3, "\t"), (4, None)],
    )
    scores = [
        score for *_, score in values(load_scorer(str(tmp_path / "model"))(texts))
    ]
    assert list(np.sign(scores[:2])) == signs
    assert all(-1 <= score <= 1 for score in scores)


@pytest.mark.parametrize("inputs", ["sample_inputs", "large_inputs"])
def test_likes_forecast_beats_mean_baseline(spark, request, inputs):
    posts = DashboardSource(spark, request.getfixturevalue(inputs)).rated_posts
    forecast, errors = forecast_likes(posts, queries.FORECAST_FROM)
    actual, predicted = np.log1p(values(forecast, "like_count", "predicted_likes")).T
    assert errors.model == pytest.approx(np.sqrt(np.mean((actual - predicted) ** 2)))
    assert errors.model < 0.75 * errors.baseline


def test_likes_forecast_has_no_target_leakage(spark, awkward_inputs):
    posts = DashboardSource(spark, awkward_inputs).rated_posts
    is_held_out = F.col("date_day") >= queries.FORECAST_FROM
    metric_cols = (
        "like_count",
        "view_count",
        "comment_count",
        "share_count",
        "favorite_count",
        "engagement_rate",
    )
    inflated_df = posts.withColumns(
        {
            name: F.col(name) * F.when(is_held_out, 7).otherwise(1)
            for name in metric_cols
        }
    )
    original_predictions, inflated_predictions = (
        dict(
            values(
                forecast_likes(df, queries.FORECAST_FROM)[0],
                "post_key",
                "predicted_likes",
            )
        )
        for df in (posts, inflated_df)
    )
    assert original_predictions and inflated_predictions == pytest.approx(
        original_predictions
    )
    assert all(0 <= likes < np.inf for likes in original_predictions.values())


def test_likes_forecast_is_zero_without_training_data(spark, awkward_inputs):
    forecast, _ = forecast_likes(
        DashboardSource(spark, awkward_inputs).rated_posts, date(2000, 1, 1)
    )
    assert set(values(forecast, "predicted_likes")) == {(0.0,)}


def test_five_segments_explain_most_of_the_variance(spark, sample_inputs):
    rows = np.array(
        values(
            queries.commenter_segments(spark, sample_inputs).drop("commenter_user_key")
        )
    )
    features, segments = (
        np.column_stack([np.log1p(rows[:, :3]), rows[:, 3]]),
        rows[:, 4],
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(segments) == {0, 1, 2, 3, 4}
    assert len(np.unique(rows, axis=0)) == len(np.unique(rows[:, :4], axis=0))
    within_cluster_variance = sum(
        features[segments == i].var(axis=0).sum() * np.mean(segments == i)
        for i in range(5)
    )
    assert within_cluster_variance < 0.45 * features.var(axis=0).sum()


def test_identical_commenters_share_one_segment(spark):
    schema = "commenter_user_key int, comment_count long, post_count long, total_likes long, net_sentiment double"
    profiles = table(spark, schema, [(i, 1, 1, 0, 0.0) for i in range(9)])
    assert values(cluster_profiles(profiles), "segment_no") == [(0,)] * 9


def test_topic_model_recovers_synthetic_topics(spark):
    rng = random.Random(1)
    topic_words = {
        "positive": "pasta sauce oven basil",
        "negative": "delay parcel refund box",
        "neutral": "goal team cup fans",
    }
    rows = [
        (post, [*rng.choices(words.split(), k=3), "really"], 0.0, label)
        for post, (label, words) in enumerate(list(topic_words.items()) * 30)
        for _ in range(5)
    ]
    schema = "post_key int, words array<string>, sentiment_score double, sentiment_label string"
    tokenized_df = table(spark, schema, [*rows, (0, [], 0.0, "neutral")])
    report = values(
        build_topic_report(
            tokenized_df, fit_topics(tokenized_df, topics=3), top_words=4
        )
    )
    assert report[0][:3] == (None, None, 1)
    assert {
        (frozenset(words.split()), *counts) for _, words, _, *counts, _ in report[1:]
    } == {
        (frozenset(topic_words["positive"].split()), 150, 0, 0),
        (frozenset(topic_words["neutral"].split()), 0, 150, 0),
        (frozenset(topic_words["negative"].split()), 0, 0, 150),
    }


@pytest.mark.parametrize("posts", [1, 200])
def test_blockwise_lda_matches_spark_ml(spark, configure, posts):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "25"})
    rng = random.Random(3)
    word_bags = [
        Counter(rng.choices(range(post % 4, 300, 4), k=rng.choice([1, 5, 200])))
        for post in range(posts)
    ]
    rows = [
        (post, [*bag], [*bag.values()], [*map(str, bag.elements())])
        for post, bag in enumerate(word_bags)
    ]
    documents = table(
        spark,
        "post int, terms array<int>, counts array<int>, words array<string>",
        rows,
    )
    documents = documents.repartition(3, "post").sortWithinPartitions("post")
    vocabulary = sorted(set().union(*word_bags))
    vectorizer = CountVectorizerModel.from_vocabulary(
        [*map(str, vocabulary)], inputCol="words", outputCol="features"
    )
    estimator = LDA(k=4, maxIter=5, subsamplingRate=1.0, learningOffset=0.1, seed=7)
    expected = estimator.fit(vectorizer.transform(documents)).topicsMatrix().toArray()
    assert lda.fit_lda(
        documents, vocabulary, topics=4, passes=5, seed=7
    ) == pytest.approx(expected, rel=1e-6)


def test_padded_blocks_are_bounded_and_contain_each_sampled_document_once_unsplit():
    lengths = [lda.BLOCK_TERMS + 1, *[1 + i % 20 for i in range(3_000)]]
    sampled_docs = [
        {"number": i, "terms": [*range(n)], "counts": [1] * n}
        for i, n in enumerate(lengths)
    ] * 3
    blocks = list(lda._iter_padded_blocks(pa.RecordBatch.from_pylist(sampled_docs)))
    assert len(blocks) <= 4
    assert all(
        counts.size <= lda.BLOCK_TERMS or len(counts) == 1 for _, counts, _ in blocks
    )
    actual = [
        pair
        for _, counts, sample_counts in blocks
        for pair in zip(counts.sum(axis=1), sample_counts)
    ]
    assert sorted(actual) == [(length, 3) for length in sorted(lengths)]


def test_top_words_cooccur_in_most_topics(spark, large_inputs):
    comments_by_word = defaultdict(set)
    for comment_key, word in (
        run_sql(large_inputs, "word_uses").select("comment_key, word").fetchall()
    ):
        comments_by_word[word].add(comment_key)
    comment_count = len(set().union(*comments_by_word.values()))

    def lift(a: str, b: str) -> float:
        return (
            len(comments_by_word[a] & comments_by_word[b])
            * comment_count
            / (len(comments_by_word[a]) * len(comments_by_word[b]))
        )

    topics = [
        row.top_words.split()
        for row in queries.comment_topics(spark, large_inputs).dropna().collect()
    ]
    is_coherent = [
        np.median([lift(*pair) for pair in combinations(words, 2)]) > 3
        for words in topics
    ]
    assert sum(is_coherent) > len(topics) / 2


def test_topic_report_counts_every_dashboard_comment(spark, awkward_inputs):
    report = queries.comment_topics(spark, awkward_inputs).collect()
    assert sum(row.comment_count for row in report) == len(
        run_sql(awkward_inputs, "dashboard_comments")
    )
    comments_without_words = run_sql(awkward_inputs, "clean_comment_text").filter(
        "word_count = 0"
    )
    assert sum(row.comment_count for row in report if row.topic_no is None) == len(
        comments_without_words
    )


def test_sentiment_model_learns_rare_words_in_a_large_vocabulary(spark, tmp_path):
    common_df = spark.range(500_000).selectExpr(
        "concat('w', id % 250000) AS comment_text", "id % 2 AS kind"
    )
    rare_df = spark.range(200).selectExpr(
        "concat('rare', id) AS comment_text", "0 AS kind"
    )
    train_df = common_df.union(rare_df).selectExpr(
        "*", "IF(kind = 0, 'positive', 'negative') AS reviewed_label"
    )
    train_model(train_df, str(tmp_path / "model"))
    scores = values(load_scorer(str(tmp_path / "model"))(rare_df), "sentiment_score")
    assert np.median(scores) == pytest.approx(1 / 3, abs=0.01)
