"""End-to-end job tests: stored output, failure recovery and idempotency."""

import json
import os
from dataclasses import asdict
from datetime import date

import pytest
from pyspark import TaskContext

from chatterlake.analytics.estimates import (
    DAILY_COMMENTER_SKETCHES,
    estimate_rolling_reach,
    refresh_commenter_sketches,
)
from chatterlake.catalog import discover_queries
from chatterlake.dashboard.filters import FilterSelection
from chatterlake.ingestion.bronze import create_bronze, open_warehouse, read_bronze
from chatterlake.models.comments import COMMENT_FACTS, get_latest_comments
from chatterlake.models.posts import POST_FACTS, build_post_facts
from chatterlake.models.summary import SUMMARY, build_sentiment_summary
from chatterlake.plans import queries
from chatterlake.plans.dashboard import compute_report, refresh_dashboard
from chatterlake.plans.refresh import (
    NothingToLoadError,
    build_models,
    ingest,
    store_models,
)
from chatterlake.plans.upkeep import update_post_counters, update_summary
from chatterlake.scoring.external import TEXT_MODEL_SETTING
from chatterlake.scoring.incremental import refresh_comment_facts
from chatterlake.scoring.lexicon import read_lexicon_scorer
from chatterlake.scoring.scores import SCORES, with_computed_sentiment
from chatterlake.sources.inputs import read_input
from chatterlake.sources.warehouse import Warehouse
from tests.building import (
    batch,
    comment,
    day,
    events,
    make_input_df,
    key,
    post,
    staged,
    values,
    write_inputs,
)
from tests.comparing import SQL, assert_matches_sql, assert_same_frames
from tests.spying import RecordingScorer, fail_after_first_write


@pytest.fixture(scope="module")
def built(spark, awkward_inputs):
    warehouse = open_warehouse(spark, awkward_inputs, environment="built")
    return warehouse, build_models(
        warehouse, read_lexicon_scorer(spark, awkward_inputs)
    )


def test_published_models_match_sql_definitions(spark, built, awkward_inputs):
    warehouse, models = built
    specs_with_sql = [model.spec for model in models if model.spec.name in SQL]
    assert (len(models), len(specs_with_sql)) == (10, 9)
    for spec in specs_with_sql:
        assert_matches_sql(
            spark.table(warehouse.catalog_name(spec)), awkward_inputs, spec.name
        )


def test_rebuild_reuses_existing_scores(spark, built, scorer):
    warehouse, _ = built
    before_df = warehouse.table(SCORES).read()
    spy = RecordingScorer(scorer)
    build_models(Warehouse(spark, warehouse.location, warehouse.environment), spy)
    assert spy.texts == []
    assert_same_frames(spark.table("silver_built.int_comments_sentiment"), before_df)


def test_filter_results_match_across_batched_single_and_ad_hoc_runs(
    spark, built, awkward_inputs, tmp_path
):
    ad_hoc = FilterSelection(
        "Custom", date(2024, 3, 1), date(2025, 6, 1), ["tiktok"], ["ann", "bob"]
    )
    filter_rows = [
        {"filter_id": 1},
        {"filter_id": 2, **asdict(ad_hoc)},
        {"filter_id": 3, "accounts": ["ann"]},
    ]
    filters = make_input_df(
        spark,
        "dashboard_filters",
        [{"date_preset": "All Time"} | row for row in filter_rows],
    )
    stop_words = read_input(spark, awkward_inputs, "stop_words")
    batched_results = refresh_dashboard(built[0], filters, stop_words, str(tmp_path))
    single_results = refresh_dashboard(
        built[0], filters.filter("filter_id = 3"), stop_words, str(tmp_path)
    )
    assert (
        batched_results.keys() < discover_queries().keys()
        and batched_results["kpi_cards"].count() == 3
    )
    for name, df in batched_results.items():
        assert_same_frames(single_results[name], df.filter("filter_id = 3"))
        ad_hoc_df = compute_report(built[0], name, ad_hoc, stop_words)
        assert_same_frames(ad_hoc_df, df.filter("filter_id = 2").drop("filter_id"))
        if name != "kpi_cards":
            assert_matches_sql(df.filter("filter_id = 1"), awkward_inputs, name)


@pytest.mark.parametrize(
    "last_write",
    ["staging_events", "raw_social_events", "int_comments_sentiment", "dim_users"],
)
def test_interrupted_ingestion_completes_on_rerun(spark, warehouse, scorer, last_write):
    create_bronze(warehouse, events(spark, post("p"), comment("1", "good")))
    payload = {"comments": [{"cid": "2", "aweme_id": "p", "text": "bad"}]}
    batches = make_input_df(
        spark, "scrape_batches", [batch(1, payload), batch(2, None)]
    )
    spy = RecordingScorer(scorer)
    fail_after_first_write(last_write, lambda: ingest(warehouse, batches, spy))
    ingest(Warehouse(spark, warehouse.location), batches, spy)
    assert read_bronze(warehouse).count() == 3
    assert spy.texts == ["bad", "good"]
    assert values(spark.table("gold.fct_social_comments"), "sentiment_label") == [
        ("negative",),
        ("positive",),
    ]
    assert spark.table("silver.stg_tiktok_comments").count() == 2
    assert spark.table("gold.dim_date").count() == 2556


def test_task_retries_do_not_lose_or_duplicate_rows(spark, warehouse, awkward_inputs):
    def crash_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            os._exit(1)

    def inject_task_failure(df):
        return df.mapInArrow(crash_on_first_attempt, df.schema)

    bronze = read_input(spark, awkward_inputs, "raw_social_events")
    scorer = read_lexicon_scorer(spark, awkward_inputs)
    store_models(
        warehouse,
        inject_task_failure(bronze),
        lambda texts: scorer(inject_task_failure(texts)),
    )
    for spec in (SCORES, SUMMARY, POST_FACTS):
        assert_matches_sql(warehouse.table(spec).read(), awkward_inputs, spec.name)


def test_ingestion_fails_before_building_models_if_no_batch_is_loadable(
    spark, warehouse, scorer
):
    create_bronze(warehouse, events(spark, post("p")))
    batches = make_input_df(
        spark, "scrape_batches", [batch(1, None), batch(2, {}, target_account="")]
    )
    with pytest.raises(NothingToLoadError):
        ingest(warehouse, batches, scorer)
    assert not warehouse.table(POST_FACTS).exists()


@pytest.mark.parametrize(
    "last_write", ["fct_comment_sentiment_summary", "counted_comments"]
)
def test_interrupted_summary_update_does_not_double_count(
    spark, warehouse, scorer, last_write
):
    first = [
        comment("1", "good", 1, post="left"),
        comment("2", "good", 1),
        comment("3", None, 1, create_time=None),
    ]
    second = [
        comment("1", "bad", 2),
        comment("2", "bad", 0),
        comment("4", "bad", 0, create_time=None),
    ]
    for batch_df in (events(spark, *first), events(spark, *second)):
        fail_after_first_write(
            last_write,
            lambda batch_df=batch_df: update_summary(warehouse, batch_df, scorer),
        )
        update_summary(warehouse, batch_df, scorer)
    expected = build_sentiment_summary(
        with_computed_sentiment(
            get_latest_comments(events(spark, *first, *second)), scorer
        )
    )
    assert_same_frames(warehouse.table(SUMMARY).read(), expected)


def test_summary_update_writes_only_affected_groups(spark, warehouse, scorer):
    summary_table = warehouse.table(SUMMARY)
    update_summary(
        warehouse,
        events(spark, comment("1"), comment("2", at=86400), comment("3", post="q")),
        scorer,
    )
    files_before = set(summary_table.read().inputFiles())
    update_summary(warehouse, events(spark, comment("4")), scorer)
    written_df = spark.read.parquet(
        *set(summary_table.read().inputFiles()) - files_before
    )
    assert values(written_df, "post_key", "total_comments") == [(key("p"), 2)]


def test_summary_updates_incrementally_after_full_refresh(spark, warehouse, scorer):
    spy = RecordingScorer(scorer)
    store_models(
        warehouse,
        events(spark, comment("1", "good"), comment("2", "good", post="q")),
        scorer,
    )
    update_summary(
        warehouse, events(spark, comment("1", "good"), comment("3", "bad")), spy
    )
    counts = values(warehouse.table(SUMMARY).read(), "positive_count", "negative_count")
    assert (counts, spy.texts) == ([(1, 0), (1, 1)], ["bad"])


def test_only_strictly_later_rescrapes_update_a_post(spark, warehouse):
    def make_post_with_likes(post_id, ingested, likes):
        return post(post_id, ingested, stats={"diggCount": likes})

    posts_table = warehouse.table(POST_FACTS)
    posts_table.replace(
        build_post_facts(
            events(
                spark,
                make_post_with_likes("1", 5, 10),
                make_post_with_likes("2", 5, 10),
            )
        )
    )
    rescrapes = staged(
        make_post_with_likes("1", 5, 99),
        make_post_with_likes("2", 6, 99),
        make_post_with_likes("2", 6, None),
        make_post_with_likes("3", 0, 1),
    )
    changes = update_post_counters(
        warehouse, make_input_df(spark, "staged_events", rescrapes)
    )
    assert dict(values(changes)) == {key("2"): "updated", key("3"): "inserted"}
    assert update_post_counters(
        warehouse, make_input_df(spark, "staged_events", rescrapes)
    ).isEmpty()
    assert values(posts_table.read(), "native_post_id", "like_count") == [
        ("1", 10),
        ("2", None),
        ("3", 1),
    ]


def test_paginated_responses_load_to_gold_after_interruption(spark, tmp_path):
    def make_page(response_id, scrape_id, endpoint, *items, **overrides):
        request = {
            "platform": "tiktok",
            "target_account": "ann",
            "page_no": 1,
            "fetched_at": day(9),
            **overrides,
        }
        body = json.dumps([json.loads(item["raw_payload"]) for item in items])
        return (
            dict(
                response_id=response_id,
                scrape_id=scrape_id,
                endpoint=endpoint,
                response_json=body,
            )
            | request
        )

    new_post = post("q", stats={"diggCount": 5}, authorStats={"followerCount": 7})
    inputs = {
        "raw_social_events": [post("p", stats={"diggCount": 1})],
        "sentiment_lexicon": [{"term": "good", "weight": 2.0}],
        "api_responses": [
            make_page(0, 1, "posts", post("p", stats={"diggCount": 99}), new_post),
            make_page(
                1,
                1,
                "comments",
                comment("1", "good", post="q"),
                comment("2", " ", post="q"),
                post_ref="q",
            ),
            make_page(2, 2, "posts", response_json="<html>"),
        ],
    }
    paths = write_inputs(tmp_path / "in", inputs), str(tmp_path / "out")
    fail_after_first_write(
        "raw_social_events", lambda: queries.collect_and_refresh(spark, *paths)
    )
    fail_after_first_write(
        "int_comments_sentiment", lambda: queries.collect_and_refresh(spark, *paths)
    )
    assert set(values(queries.collect_and_refresh(spark, *paths))) == {
        (key("p"), "tiktok", 1, day(0), False, "ann", 7, 0, 0, 0, 0),
        (key("q"), "tiktok", 5, day(9), True, "ann", 7, 2, 1, 1, 0),
    }


def test_interrupted_rescoring_preserves_previous_scores(spark, tmp_path):
    inputs = {
        "raw_social_events": [
            comment("1", "good"),
            comment("2", "good jelek"),
            comment("3", " "),
        ],
        "sentiment_lexicon": [
            {"term": "good", "weight": 1.0, "lang": "en"},
            {"term": "jelek", "weight": -2.0},
        ],
    }
    job_args = write_inputs(tmp_path / "in", inputs), str(tmp_path / "out"), "rescored"
    fail_after_first_write(
        "scores_before_all_languages",
        lambda: queries.rescore_comments(spark, *job_args),
    )
    fail_after_first_write(
        "int_comments_sentiment", lambda: queries.rescore_comments(spark, *job_args)
    )
    assert values(
        queries.rescore_comments(spark, *job_args).drop(
            "comment_key", "post_key", "platform"
        )
    ) == [
        (0.25, "positive", -0.25, "negative", "moderate", True),
        (0.25, "positive", 0.25, "positive", "moderate", False),
    ]
    summary = spark.table("gold_rescored.fct_comment_sentiment_summary")
    assert values(summary, "total_comments", "positive_count", "negative_count") == [
        (3, 1, 1)
    ]


def test_refresh_uses_configured_text_model(spark, tmp_path, configure):
    module_path = tmp_path / "gloomy_model.py"
    module_path.write_text(
        "def load():\n    return lambda texts: [-0.9] * len(texts)\n"
    )
    spark.sparkContext.addPyFile(str(module_path))
    configure({TEXT_MODEL_SETTING: "gloomy_model:load"})
    data_dir = write_inputs(
        tmp_path / "in", {"raw_social_events": [comment("1", "good")]}
    )
    assert (
        queries.refresh_with_external_model(
            spark, data_dir, environment="gloomy"
        ).count()
        == 10
    )
    assert values(
        spark.table("gold_gloomy.fct_social_comments"), "sentiment_score"
    ) == [(-0.9,)]


def test_reach_sketches_are_persisted_and_recomputed_only_for_affected_days(
    spark, warehouse, scorer, monkeypatch
):
    history = [
        comment("1"),
        comment("2", at=86400),
        comment("3", at=2 * 86400, user={"uid": "v"}),
    ]
    refresh_comment_facts(warehouse, events(spark, *history), scorer)
    files_before = set(refresh_commenter_sketches(warehouse).inputFiles())
    with monkeypatch.context() as patch:
        patch.setattr(warehouse.table(COMMENT_FACTS), "read", None)
        assert set(refresh_commenter_sketches(warehouse).inputFiles()) == files_before

    backdated_comment = comment("3", ingested=1, at=86400, user={"uid": "v"})
    refresh_comment_facts(warehouse, events(spark, *history, backdated_comment), scorer)
    reach = estimate_rolling_reach(refresh_commenter_sketches(warehouse)).drop(
        "platform"
    )
    assert values(reach) == [(date(2024, 6, 1), 1, 1, 1), (date(2024, 6, 2), 2, 2, 2)]
    written_df = spark.read.parquet(
        *set(warehouse.table(DAILY_COMMENTER_SKETCHES).read().inputFiles())
        - files_before
    )
    assert values(written_df, "comment_date") == [
        (date(2024, 6, 2),),
        (date(2024, 6, 3),),
    ]
