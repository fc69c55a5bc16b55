"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlake.catalog import discover_queries
from chatterlake.dashboard.filters import FilterSelection
from chatterlake.ingestion.bronze import create_bronze, open_warehouse, read_bronze
from chatterlake.ingestion.staged import merge_staged
from chatterlake.models.source import ModelSource
from chatterlake.operators.joins import broadcast_if_small, skew_join
from chatterlake.operators.merge import filter_new_rows
from chatterlake.operators.ranking import first_per_key
from chatterlake.plans.dashboard import compute_report
from chatterlake.plans.refresh import store_models
from chatterlake.scoring.incremental import (
    compute_pending_scores,
    refresh_comment_facts,
)
from chatterlake.scoring.scores import SCORES
from chatterlake.sources.scratch import materialize
from chatterlake.sources.table import Table
from tests.building import (
    comment,
    event,
    events,
    make_input_df,
    post,
    staged,
    write_inputs,
)


def get_final_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def metrics(df: DataFrame, operator: str, *metric_names: str) -> list[tuple[int, ...]]:
    """Execute `df` and return the named metrics for each `operator` node in pre-order, excluding cached subplans."""

    def get_children(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return [node.executedPlan()]
        if node.nodeName().endswith("QueryStage"):
            return [node.plan()]
        return [node.children().apply(i) for i in range(node.children().size())]

    def walk(node):
        if node.nodeName().strip() == operator:
            yield tuple(node.metrics().apply(name).value() for name in metric_names)
        for child in get_children(node):
            yield from walk(child)

    df.collect()
    return list(walk(df._jdf.queryExecution().executedPlan()))


@pytest.fixture(autouse=True)
def whole_scan_descriptions(configure):
    configure({"spark.sql.maxMetadataStringLength": "5000"})


def test_skew_join_splits_hot_key_between_deduplication_and_aggregation(
    spark, configure
):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    facts = spark.range(0, 300_000, numPartitions=16).selectExpr(
        "IF(id % 3 = 0, 0, id) AS k", "md5(string(id)) AS v"
    )
    dimension = first_per_key(
        spark.range(300_000).selectExpr("id AS k", "id AS version"), ["k"], ["version"]
    )
    result_df = (
        skew_join(facts, dimension, "k")
        .groupBy("k")
        .agg(F.max("v"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    assert "SortMergeJoin(skew=true)" in get_final_plan(result_df)


def test_broadcast_if_small_respects_size_threshold(spark):
    facts = spark.range(10)
    dimension = spark.range(100)
    assert "BroadcastHashJoin" in get_final_plan(
        skew_join(facts, broadcast_if_small(dimension), "id")
    )
    assert "Broadcast" not in get_final_plan(
        skew_join(facts, broadcast_if_small(dimension, max_bytes=100), "id")
    )


def test_summary_parses_once_and_shuffles_twice(spark, sample_inputs):
    plan = get_final_plan(ModelSource(spark, sample_inputs).summary)
    assert [
        plan.count(step)
        for step in ("FileScan", "from_json(", "regexp_extract_all(", "Exchange ")
    ] == [1, 1, 1, 2]
    assert re.search(r"WindowGroupLimit .* Partial", plan)


@pytest.mark.parametrize(
    "name",
    [
        "dashboard_comments",
        "word_cloud",
        "top_commenters",
        "hashtag_performance",
        "mentioned_users",
    ],
)
def test_reports_avoid_broadcasts_and_python_udfs(spark, sample_inputs, name):
    plan = get_final_plan(discover_queries()[name](spark, sample_inputs))
    assert not re.search("Broadcast|Cartesian|Python|SinglePartition", plan)
    assert plan.count("from_json(") == plan.count("FileScan")


def test_incremental_scoring_prunes_data_before_watermark_date(
    spark, warehouse, scorer
):
    scores = warehouse.table(SCORES)
    history = [comment(str(i), ingested=i) for i in range(70)]
    create_bronze(warehouse, events(spark, *history))
    watermark_events = [
        comment("mark", ingested=75),
        event("comment", "i", {"id": "i", "text": "mark"}, 75, "instagram"),
    ]
    for batch in (
        watermark_events,
        [comment("new", ingested=76), post("p", ingested=76)],
    ):
        merge_staged(warehouse, make_input_df(spark, "staged_events", staged(*batch)))
        pending_df = compute_pending_scores(scores, read_bronze(warehouse), scorer)
        scores.upsert(pending_df)
    assert metrics(pending_df, "Scan parquet", "numOutputRows", "numPartitions") == [
        (3, 2)
    ]


def test_refresh_comment_facts_parses_and_shuffles_comments_once(
    spark, warehouse, scorer, monkeypatch
):
    rows_read = spark.sparkContext.accumulator(0)
    shuffle_metrics = []
    original_replace = Table.replace

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def replace_spy(table, df):
        shuffle_metrics.append(metrics(df, "Exchange", "shuffleRecordsWritten"))
        return original_replace(table, df)

    monkeypatch.setattr(Table, "replace", replace_spy)
    bronze = events(spark, comment("1"), comment("1", ingested=1), comment("2", " "))
    assert (
        refresh_comment_facts(
            warehouse, bronze.mapInArrow(count_rows, bronze.schema), scorer
        ).count()
        == 2
    )
    # Apart from the deduplication shuffle, only the single score row is shuffled.
    assert (rows_read.value, shuffle_metrics) == (3, [[], [(1,)]])


def test_only_comments_on_top_posts_are_scored(spark, tmp_path):
    posts = [post(str(likes), stats={"diggCount": likes}) for likes in range(25)]
    rows = posts + [comment(f"c{likes}", post=str(likes)) for likes in range(25)]
    data_dir = write_inputs(tmp_path, {"raw_social_events": rows})
    for name in ("top_posts", "account_top_posts"):
        # The lower Generate node parses every comment; the upper one computes the scores.
        assert metrics(
            discover_queries()[name](spark, data_dir), "Generate", "numOutputRows"
        ) == [(10,), (25,)]


def test_kpi_cards_scan_comments_once_for_authors(spark, sample_inputs):
    plan = (
        discover_queries()["kpi_cards"](spark, sample_inputs)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert len(re.findall(r"FileScan .*entity_type#\d+ = comment", plan)) == 1


def test_word_counts_are_aggregated_before_filter_join(spark, warehouse, scorer):
    store_models(
        warehouse,
        events(spark, post("p"), *[comment(str(i), "same words") for i in range(20)]),
        scorer,
    )
    word_cloud_df = compute_report(
        warehouse,
        "word_cloud",
        FilterSelection(),
        make_input_df(spark, "stop_words", []),
    )
    assert metrics(word_cloud_df, "BroadcastHashJoin", "numOutputRows") == [(2,), (20,)]


def test_small_batch_is_merged_without_shuffling_bronze(spark, sample_inputs):
    bronze = read_bronze(open_warehouse(spark, sample_inputs))
    plan = get_final_plan(
        filter_new_rows(
            materialize(bronze.select("event_id").limit(5)), bronze, ["event_id"]
        )
    )
    assert re.search("BroadcastHashJoin .* LeftSemi", plan)
    assert "raw_payload" not in plan
