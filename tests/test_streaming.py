"""Tests for streaming jobs with out-of-order events, duplicates and restarts."""

import random
from functools import partial
from itertools import count

import pyarrow.parquet as pq
import pytest

from chatterlake.ingestion.bronze import create_bronze, read_merged_events
from chatterlake.ingestion.staged import REJECTED_EVENTS, merge_staged
from chatterlake.models.summary import SUMMARY
from chatterlake.models.users import USERS, build_user_dimension
from chatterlake.scoring.incremental import update_scores
from chatterlake.scoring.lexicon import make_lexicon_scorer, read_lexicon_scorer
from chatterlake.scoring.scores import SCORES
from chatterlake.sources.inputs import read_input
from chatterlake.streaming import loads, models, monitors
from chatterlake.streaming.runner import read_inbox, start, stream_bronze
from tests.building import (
    batch,
    comment,
    events,
    make_input_df,
    post,
    staged,
    values,
    write_file,
)
from tests.comparing import assert_matches_sql
from tests.spying import RecordingScorer, fail_after_first_write


@pytest.fixture
def deliver(spark, tmp_path, configure):
    """Return a function that writes any given rows to one inbox file and runs a job from its checkpoint."""
    configure({"spark.sql.shuffle.partitions": "2"})
    file_ids = count()

    def run(job, *rows, table="raw_social_events"):
        if rows:
            write_file(tmp_path / "inbox" / f"{next(file_ids)}.parquet", table, rows)
        start(
            spark,
            job(read_inbox(spark, str(tmp_path / "inbox"), table)),
            str(tmp_path / "state"),
        ).awaitTermination()

    return run


@pytest.mark.parametrize(
    ("name", "stream", "result", "scored"),
    [
        ("int_comments_sentiment", models.score_stream, SCORES, True),
        ("fct_comment_sentiment_summary", models.summary_stream, SUMMARY, True),
        ("dim_users", models.user_stream, USERS, False),
        (
            "stream_hourly_comments",
            monitors.hourly_stream,
            monitors.HOURLY_COMMENTS,
            True,
        ),
        (
            "stream_comment_bursts",
            monitors.burst_stream,
            monitors.COMMENT_BURSTS,
            False,
        ),
        (
            "stream_early_comments",
            monitors.early_comment_stream,
            monitors.EARLY_COMMENTS,
            False,
        ),
    ],
)
def test_handles_out_of_order_events_duplicates_and_restart(
    spark, warehouse, deliver, awkward_inputs, name, stream, result, scored
):
    rows = pq.read_table(f"{awkward_inputs}/raw_social_events.parquet").to_pylist()
    random.Random(1).shuffle(rows)
    options = {"scorer": read_lexicon_scorer(spark, awkward_inputs)} if scored else {}
    job = partial(stream, warehouse=warehouse, **options)
    deliver(job, *rows[:300])
    fail_after_first_write(result.name, lambda: deliver(job, *rows[200:900]))
    deliver(job, *rows[800:], *rows[:100])
    assert_matches_sql(warehouse.table(result).read(), awkward_inputs, name)


def test_blank_latest_version_prevents_scoring_older_versions(
    warehouse, deliver, scorer
):
    spy = RecordingScorer(scorer)
    job = partial(models.score_stream, warehouse=warehouse, scorer=spy)
    deliver(job, comment("1", "good", 1), comment("2", "kept", 1))
    deliver(job, comment("1", " ", 3), comment("2", "kept", 1))
    deliver(job, comment("1", "bad", 2), comment("2", "older", 0))
    assert values(warehouse.table(SCORES).read(), "comment_text") == [("kept",)]
    assert spy.texts == ["good", "kept"]


def test_score_stream_reuses_scores_from_batch_runs(spark, warehouse, deliver, scorer):
    spy = RecordingScorer(scorer)
    update_scores(
        warehouse.table(SCORES), events(spark, comment("1", "scored", 5)), scorer
    )
    deliver(
        partial(models.score_stream, warehouse=warehouse, scorer=spy),
        comment("1", "scored", 5),
        comment("2"),
    )
    assert (warehouse.table(SCORES).read().count(), spy.texts) == (2, ["fine"])


def test_hourly_counts_do_not_depend_on_lexicon_size(
    spark, warehouse, deliver, awkward_inputs
):
    unused_terms_df = spark.range(20_001).selectExpr(
        "concat('unused', id) AS term", "-3D AS weight", "'xx' AS lang"
    )
    scorer = make_lexicon_scorer(
        read_input(spark, awkward_inputs, "sentiment_lexicon").union(unused_terms_df)
    )
    rows = pq.read_table(f"{awkward_inputs}/raw_social_events.parquet").to_pylist()
    deliver(partial(monitors.hourly_stream, warehouse=warehouse, scorer=scorer), *rows)
    assert_matches_sql(
        warehouse.table(monitors.HOURLY_COMMENTS).read(),
        awkward_inputs,
        "stream_hourly_comments",
    )


def test_user_stream_preserves_more_complete_existing_record(spark, warehouse, deliver):
    users_table = warehouse.table(USERS)
    job = partial(models.user_stream, warehouse=warehouse)
    users_table.replace(
        build_user_dimension(
            events(spark, post("p", authorStats={"followerCount": 10}))
        )
    )
    deliver(job, comment("1", ingested=5, user={"uid": "a", "unique_id": "renamed"}))
    assert values(users_table.read(), "username", "author_followers") == [("ann", 10)]
    deliver(job, post("q", 3, authorStats={"followerCount": 11}))
    assert values(users_table.read(), "username", "author_followers") == [("ann", 11)]


def test_comment_versions_are_deduplicated_without_state_store(
    warehouse, deliver, tmp_path
):
    job = partial(monitors.early_comment_stream, warehouse=warehouse)
    deliver(job, post("p"), comment("1", "first", 1), comment("1", "edited", 2))
    deliver(job, comment("1", "edited again", 3))
    for spec in (monitors.COMMENT_TIMES, monitors.EARLY_COMMENTS):
        assert warehouse.table(spec).read().count() == 1
    assert not (tmp_path / "state" / "state").exists()


def test_late_comment_merges_two_bursts(warehouse, deliver):
    job = partial(monitors.burst_stream, warehouse=warehouse)
    bursts_table = warehouse.table(monitors.COMMENT_BURSTS)
    deliver(job, comment("1", at=10), comment("2", at=3610), comment("3", at=5411))
    assert values(bursts_table.read(), "comment_count") == [(1,), (1,), (1,)]
    fail_after_first_write("comment_slots", lambda: deliver(job, comment("4", at=1810)))
    deliver(job)
    assert values(bursts_table.read(), "comment_count") == [(1,), (3,)]


def test_comments_are_joined_to_late_arriving_post(warehouse, deliver):
    job = partial(monitors.early_comment_stream, warehouse=warehouse)
    deliver(
        job,
        *[
            comment(str(delay_seconds), at=delay_seconds)
            for delay_seconds in (-1, 0, 86399, 86400)
        ],
    )
    deliver(job, post("p", 0), post("p", 400))
    assert values(warehouse.table(monitors.EARLY_COMMENTS).read(), "delay_seconds") == [
        (0,),
        (86399,),
    ]


def test_staged_events_are_inserted_exactly_once_across_restart(
    spark, warehouse, deliver
):
    create_bronze(warehouse, events(spark, comment("0")))
    run = partial(
        deliver,
        partial(loads.merge_staged_stream, warehouse=warehouse),
        table="staged_events",
    )
    invalid_event = comment("2") | {"platform": None}
    rows = staged(
        comment("0"),
        comment("1"),
        invalid_event,
        comment("1", ingested=-99),
        comment("2"),
    )
    fail_after_first_write("raw_social_events", lambda: run(*rows[:3]))
    run(*rows[3:])
    assert values(read_merged_events(warehouse), "event_id") == [
        ("tiktok_comment_1",),
        ("tiktok_comment_2",),
    ]
    assert values(warehouse.table(REJECTED_EVENTS).read(), "staged_id") == [(2,)]


def test_failed_scrape_batches_do_not_terminate_stream(spark, warehouse, deliver):
    create_bronze(warehouse, events(spark))
    run = partial(
        deliver,
        partial(loads.load_batch_stream, warehouse=warehouse),
        table="scrape_batches",
    )
    run(batch(1, None))
    fail_after_first_write(
        "raw_social_events", lambda: run(batch(2, {"posts": [{"id": 7}]}))
    )
    run(batch(2, {"posts": [{"id": 7}]}))
    assert values(read_merged_events(warehouse), "event_id") == [("tiktok_post_7",)]


def test_stream_reads_appends_to_initially_empty_bronze_table(
    spark, warehouse, scorer, tmp_path
):
    create_bronze(warehouse, events(spark))
    for rows in ([], [comment("1", "good", 5)], [comment("2", "late", 1), post("p")]):
        merge_staged(warehouse, make_input_df(spark, "staged_events", staged(*rows)))
        writer = models.score_stream(stream_bronze(warehouse), warehouse, scorer)
        start(spark, writer, str(tmp_path / "state")).awaitTermination()
    assert values(warehouse.table(SCORES).read(), "comment_text") == [
        ("good",),
        ("late",),
    ]
