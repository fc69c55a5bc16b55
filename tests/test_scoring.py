"""Tests for the sentiment scorers and the incremental score table."""

import hashlib
import math

import pytest
from pyspark.errors import PythonException

from chatterlake.models.comments import get_latest_comments
from chatterlake.scoring.agreement import find_missing_terms
from chatterlake.scoring.external import (
    MODEL_PREDICTIONS,
    emoji_model_loader,
    make_external_scorer,
)
from chatterlake.scoring.incremental import backfill_scores, backlog, update_scores
from chatterlake.scoring.lexicon import make_lexicon_scorer
from chatterlake.scoring.queries import score_with_external_model
from chatterlake.scoring.scores import SCORES, score_comments
from chatterlake.sources.inputs import read_input
from tests.building import (
    comment,
    day,
    event,
    events,
    make_input_df,
    table,
    values,
    write_inputs,
)
from tests.comparing import assert_matches_sql
from tests.spying import RecordingScorer


def texts(spark, *comment_texts):
    return table(
        spark, "comment_key int, comment_text string", enumerate(comment_texts)
    )


def test_lexicon_scorer_sums_every_occurrence(spark, scorer):
    scored_rows = values(
        scorer(
            texts(spark, "GOOD,good! bad", "goodness good_ 😀", "x " * 30_000 + "bad")
        )
    )
    assert [score for *_, score in scored_rows] == pytest.approx(
        [0.25, 0.0, -3 / math.sqrt(24)]
    )


def test_lexicon_too_large_to_inline_gives_same_scores(spark, awkward_inputs):
    join_scorer = make_lexicon_scorer(
        read_input(spark, awkward_inputs, "sentiment_lexicon"), max_inline=2
    )
    comments = get_latest_comments(
        read_input(spark, awkward_inputs, "raw_social_events")
    )
    assert_matches_sql(
        score_comments(comments, join_scorer), awkward_inputs, "int_comments_sentiment"
    )


def test_scores_only_latest_text_of_new_or_edited_comments(spark, warehouse, scorer):
    scores = warehouse.table(SCORES)
    spy = RecordingScorer(scorer)
    initial_events = [
        comment("1", "superseded", 1),
        comment("1", "kept", 2),
        comment("2", " ", 3),
        comment("3", "edited", 2),
    ]
    update_scores(scores, events(spark, *initial_events), spy)
    assert spy.texts == ["edited", "kept"]

    other_platform_event = event(
        "comment", "9", {"id": "9", "text": "own mark"}, 0, "instagram"
    )
    new_events = [
        comment("1", "", 5),
        comment("3", "good", 5),
        comment("4", "at the mark", 2),
        other_platform_event,
    ]
    all_events = events(spark, *initial_events, *new_events)
    assert ("tiktok", 2, day(2), 0, 0, 1, len("at the mark")) in values(
        backlog(scores.read(), all_events)
    )
    update_scores(scores, all_events, spy)
    assert spy.texts[2:] == ["good", "own mark"]
    assert values(scores.read(), "comment_text") == [
        ("good",),
        ("kept",),
        ("own mark",),
    ]

    rows_before = values(scores.read())
    update_scores(scores, all_events, spy)
    assert values(scores.read()) == rows_before
    for _ in range(2):
        backfill_scores(scores, all_events, spy)
    assert spy.texts[4:] == ["at the mark"]
    assert set(rows_before) < set(values(scores.read()))
    assert scores.read().count() == 4


def test_model_scores_each_distinct_text_once_across_runs(spark, warehouse):
    prediction_count = spark.sparkContext.accumulator(0)

    def model(batch):
        assert 0 < len(batch) <= 2
        prediction_count.add(len(batch))
        return [len(text) / 10 for text in batch]

    scorer = make_external_scorer(
        lambda: model, warehouse.table(MODEL_PREDICTIONS), batch_size=2
    )
    first_run = scorer(texts(spark, "a", "bb", "ccc", *["a"] * 50))
    second_run = scorer(texts(spark, "a", "dddd"))
    assert set(values(first_run, "comment_text", "sentiment_score")) == {
        ("a", 0.1),
        ("bb", 0.2),
        ("ccc", 0.3),
    }
    assert (first_run.count(), values(second_run)) == (
        53,
        [(0, "a", 0.1), (1, "dddd", 0.4)],
    )
    assert prediction_count.value == 4


def test_failed_model_call_is_retried(spark, warehouse):
    def load_flaky_model():
        failures = [TimeoutError(), ConnectionError()]

        def model(batch):
            if failures:
                raise failures.pop()
            return [0.5] * len(batch)

        return model

    predictions = warehouse.table(MODEL_PREDICTIONS)
    with pytest.raises(PythonException, match="TimeoutError"):
        make_external_scorer(
            load_flaky_model, predictions, attempts=2, retry_seconds=0
        )(texts(spark, "a"))
    retrying_scorer = make_external_scorer(
        load_flaky_model, predictions, attempts=3, retry_seconds=0
    )
    assert values(retrying_scorer(texts(spark, "a"))) == [(0, "a", 0.5)]


@pytest.mark.parametrize("answer", [[], [1.5], [math.nan]])
def test_invalid_predictions_are_not_stored(spark, warehouse, answer):
    predictions = warehouse.table(MODEL_PREDICTIONS)
    with pytest.raises(PythonException, match="one score between"):
        make_external_scorer(lambda: lambda _: answer, predictions)(texts(spark, "a"))
    assert not predictions.exists()


def test_example_model_scores_emoji():
    assert emoji_model_loader()()(["bagus 😍", "плохо 👎👎👎", "ok"]) == [
        0.5,
        -0.75,
        0.0,
    ]


def test_resumed_run_scores_only_uncommitted_chunks(spark, warehouse):
    prediction_count = spark.sparkContext.accumulator(0)
    predictions = warehouse.table(MODEL_PREDICTIONS)
    comment_texts = [f"text {number}" for number in range(30)]
    last_text_by_hash = max(
        comment_texts, key=lambda text: hashlib.sha256(text.encode()).digest()
    )

    def run(refused):
        def model(batch):
            if refused in batch:
                raise RuntimeError("stopped by the test")
            prediction_count.add(len(batch))
            return [0.5] * len(batch)

        return make_external_scorer(
            lambda: model, predictions, tasks=2, texts_per_task=5
        )(texts(spark, *comment_texts))

    with pytest.raises(PythonException, match="stopped by the test"):
        run(refused=last_text_by_hash)
    stored_count, prediction_count.value = predictions.read().count(), 0
    assert run(refused=None).count() == 30
    assert 10 < stored_count == 30 - prediction_count.value


def test_each_prediction_is_written_once_regardless_of_chunk_count(spark, warehouse):
    predictions = warehouse.table(MODEL_PREDICTIONS)
    comment_texts = [f"text {number}" for number in range(180)]
    scorer = make_external_scorer(
        lambda: lambda batch: [0.5] * len(batch),
        predictions,
        tasks=1,
        texts_per_task=10,
    )
    assert scorer(texts(spark, *comment_texts)).count() == 180
    written_rows = spark.read.option("recursiveFileLookup", "true").parquet(
        predictions.location
    )
    assert values(written_rows, "text_hash") == sorted(
        (hashlib.sha256(text.encode()).hexdigest(),) for text in comment_texts
    )


def test_upserted_predictions_are_reused_when_input_is_too_large_to_broadcast(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("chatterlake.scoring.external.MAX_BROADCAST_KEYS", 0)
    predictions = warehouse.table(MODEL_PREDICTIONS)
    for text, score in {"a": 0.1, "é😀": 0.2, "unused": 0.3}.items():
        prediction = (hashlib.sha256(text.encode()).hexdigest(), score)
        predictions.upsert(
            table(spark, "text_hash string, sentiment_score double", [prediction])
        )
    scored = make_external_scorer(
        lambda: lambda batch: [0.9] * len(batch), predictions
    )(texts(spark, "a", "é😀", "new", "new"))
    assert values(scored) == [
        (0, "a", 0.1),
        (1, "é😀", 0.2),
        (2, "new", 0.9),
        (3, "new", 0.9),
    ]
    assert predictions.read().count() == 4


def test_persistent_warehouse_caches_predictions_across_runs(spark, tmp_path):
    prediction_count = spark.sparkContext.accumulator(0)

    def load_model():
        return lambda batch: [prediction_count.add(1) or 0.9 for _ in batch]

    data_dir = write_inputs(
        tmp_path / "in",
        {"raw_social_events": [comment("1"), comment("2"), comment("3", "other")]},
    )
    first_run, second_run = (
        values(
            score_with_external_model(
                spark, data_dir, str(tmp_path / "kept"), text_model=load_model
            )
        )
        for _ in "12"
    )
    assert (len(first_run), second_run, prediction_count.value) == (3, first_run, 2)


def test_finds_missing_sentiment_terms_and_ignores_common_near_neutral_words(spark):
    # Synthetic labels: "the" skews positive by 0.04, and "really" only co-occurs with a lexicon term.
    label_counts = {
        ("the", "positive"): 52_000,
        ("the", "negative"): 48_000,
        ("a", "positive"): 48_000,
        ("a", "negative"): 52_000,
        ("really good", "positive"): 5_000,
        ("superb", "positive"): 50,
    }
    rows = [(*text_and_label, n) for text_and_label, n in label_counts.items()]
    labeled_comments = table(
        spark, "comment_text string, reviewed_label string, n int", rows
    )
    labeled_comments = labeled_comments.selectExpr(
        "*", "explode(sequence(1, n)) AS comment_key"
    )
    lexicon = make_input_df(
        spark, "sentiment_lexicon", [{"term": "good", "weight": 2.0}]
    )
    assert values(
        find_missing_terms(labeled_comments, lexicon),
        "term",
        "comment_count",
        "mean_verdict",
    ) == [("superb", 50, 1.0)]
    assert values(find_missing_terms(labeled_comments, lexicon.limit(0)), "term") == [
        ("good",),
        ("really",),
        ("superb",),
    ]
