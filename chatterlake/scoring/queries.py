"""Scoring jobs that read input tables from a directory, each using its own score table in scratch space.

Incremental jobs replay three runs: events ingested before `FIRST_RUN_CUTOFF`, all bronze events, and bronze
merged with the staged events.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterlake.functions.times import timestamp_literal, utc_now
from chatterlake.ingestion.staged import find_new_events
from chatterlake.models.source import ModelSource
from chatterlake.scoring.agreement import (
    build_confusion_matrix,
    get_reviewed_comments,
    find_missing_terms,
)
from chatterlake.scoring.external import TextModel, make_text_model_scorer
from chatterlake.scoring.incremental import (
    backfill_scores,
    backlog,
    compute_pending_scores,
    update_scores,
)
from chatterlake.scoring.lexicon import read_lexicon_scorer
from chatterlake.scoring.scores import SCORES
from chatterlake.sources.inputs import read_input
from chatterlake.sources.warehouse import PRODUCTION, Warehouse

FIRST_RUN_CUTOFF = datetime(2025, 1, 1)


def int_comments_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lexicon score, label and strength for the latest version of each non-blank comment."""
    table = Warehouse.in_scratch(spark).table(SCORES)
    update_scores(
        table,
        read_input(spark, data_dir, "raw_social_events"),
        read_lexicon_scorer(spark, data_dir),
    )
    return table.read()


def score_comments_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score table after three incremental runs, with the number of the run that last wrote each row."""
    table = Warehouse.in_scratch(spark).table(SCORES)
    scorer = read_lexicon_scorer(spark, data_dir)
    for run_no, events in enumerate(_build_run_inputs(spark, data_dir), start=1):
        scores = compute_pending_scores(table, events, scorer)
        table.upsert(
            scores.selectExpr(
                "* EXCEPT (scored_at)", f"{run_no} AS run_no", "scored_at"
            )
        )
    return table.read()


def score_schema_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score table after a second run evolves the schema, replacing `comment_text` with `text_length`."""
    table = Warehouse.in_scratch(spark).table(SCORES)
    scorer = read_lexicon_scorer(spark, data_dir)
    events = read_input(spark, data_dir, "raw_social_events")
    update_scores(table, _filter_first_run_events(events), scorer)
    scores = compute_pending_scores(table, events, scorer)
    table.upsert(
        scores.selectExpr(
            "* EXCEPT (comment_text, scored_at)",
            "length(comment_text) AS text_length",
            "scored_at",
        )
    )
    return table.read()


def scoring_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score bronze, merge in the staged events, and report what the next run would pick up and what it would miss."""
    return backlog(
        int_comments_sentiment(spark, data_dir),
        _read_events_with_staged(spark, data_dir),
    )


def backfill_late_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scores backfilled for late-arriving comments that three incremental runs skipped."""
    table = Warehouse.in_scratch(spark).table(SCORES)
    scorer = read_lexicon_scorer(spark, data_dir)
    run_inputs = _build_run_inputs(spark, data_dir)
    for events in run_inputs:
        update_scores(table, events, scorer)
    now = utc_now()
    backfill_scores(table, run_inputs[-1], scorer, scored_at=now)
    return table.read().filter(F.col("scored_at") == timestamp_literal(now))


def score_with_external_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    environment: str = PRODUCTION,
    text_model: Callable[[], TextModel] | str | None = None,
) -> DataFrame:
    """Backfill missing scores in the warehouse at `output` using a text model, and return the score table."""
    warehouse = Warehouse.at(spark, output, environment)
    table = warehouse.table(SCORES)
    events = read_input(spark, data_dir, "raw_social_events")
    backfill_scores(table, events, make_text_model_scorer(warehouse, text_model))
    return table.read()


def scorer_agreement(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the confusion matrix of predicted labels against human labels, per platform."""
    source = ModelSource(spark, data_dir, warehouse)
    return build_confusion_matrix(
        source.with_sentiment(
            get_reviewed_comments(source.comments, source.read("comment_labels"))
        )
    )


def lexicon_gaps(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return terms that carry sentiment according to human labels but are missing from the lexicon."""
    source = ModelSource(spark, data_dir, warehouse)
    reviewed_comments = get_reviewed_comments(
        source.comments, source.read("comment_labels")
    )
    return find_missing_terms(reviewed_comments, source.read("sentiment_lexicon"))


def _build_run_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    events = read_input(spark, data_dir, "raw_social_events")
    return [
        _filter_first_run_events(events),
        events,
        _read_events_with_staged(spark, data_dir),
    ]


def _filter_first_run_events(events: DataFrame) -> DataFrame:
    return events.filter(F.col("ingested_at") < timestamp_literal(FIRST_RUN_CUTOFF))


def _read_events_with_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    events = read_input(spark, data_dir, "raw_social_events")
    return events.unionByName(
        find_new_events(read_input(spark, data_dir, "staged_events"), events)
    )
