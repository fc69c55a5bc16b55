"""Incrementally update the score table without scoring the same comment twice."""

from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatterlake.functions.columns import switch
from chatterlake.functions.sentiment import sum_columns
from chatterlake.functions.text import has_text
from chatterlake.functions.times import EPOCH, timestamp_literal
from chatterlake.models.comments import (
    COMMENT_FACT_COLUMNS,
    COMMENT_FACTS,
    build_comment_facts,
    get_latest_comments,
)
from chatterlake.operators.joins import shuffle_join
from chatterlake.scoring.scores import SCORES, Scorer, score_comments
from chatterlake.sources.table import Table
from chatterlake.sources.warehouse import Warehouse
from chatterlake.vocabulary import PLATFORMS


def get_high_water_marks(scores: DataFrame) -> dict[str, datetime]:
    """Return the latest scored `ingested_at` per platform, or the Unix epoch if the platform has no scores."""
    max_exprs = [
        F.max(F.when(F.col("platform") == platform, F.col("ingested_at"))).alias(
            platform
        )
        for platform in PLATFORMS
    ]
    return {
        platform: mark or EPOCH
        for platform, mark in scores.agg(*max_exprs).first().asDict().items()
    }


def is_after_high_water_mark(
    high_water_marks: dict[str, datetime], in_bronze: bool = False
) -> Column:
    """Return a predicate for rows ingested after their platform's high-water mark.

    Set `in_bronze` to also prune earlier months and days from the bronze scan.
    """

    def build_predicate(platform: str, mark: datetime) -> Column:
        is_after_mark = (F.col("platform") == platform) & (
            F.col("ingested_at") > timestamp_literal(mark)
        )
        pruning_filter = (F.col("ingested_month") >= mark.date().replace(day=1)) & (
            F.col("ingested_on") >= mark.date()
        )
        return is_after_mark & pruning_filter if in_bronze else is_after_mark

    return reduce(
        or_,
        [
            build_predicate(platform, mark)
            for platform, mark in high_water_marks.items()
        ],
    )


def compute_pending_scores(
    table: Table, events: DataFrame, scorer: Scorer
) -> DataFrame:
    """Compute the next run's scores: all comments on the first run, then only those after the high-water marks."""
    return score_comments(
        get_latest_comments(_filter_pending_rows(table, events)), scorer
    )


def update_scores(table: Table, events: DataFrame, scorer: Scorer) -> None:
    """Upsert pending scores. Late-arriving events behind the high-water mark are left to `backfill_scores`."""
    table.upsert(compute_pending_scores(table, events, scorer))


def refresh_comment_facts(
    warehouse: Warehouse, events: DataFrame, scorer: Scorer
) -> DataFrame:
    """Score pending comments, then overwrite and return the comment facts with sentiment from the score table.

    Comments are parsed and deduplicated once for both steps. Caching them instead of writing them out preserves
    their partitioning by key, so only the scores are shuffled for the join.
    """
    score_table, comments = warehouse.table(SCORES), get_latest_comments(events)
    comments = comments.select(
        *[name for name in COMMENT_FACT_COLUMNS if name in comments.columns]
    ).persist()
    try:
        score_table.upsert(
            score_comments(_filter_pending_rows(score_table, comments), scorer)
        )
        return warehouse.table(COMMENT_FACTS).replace(
            build_comment_facts(comments, score_table.read())
        )
    finally:
        comments.unpersist()


def get_unscored_comments(scores: DataFrame, events: DataFrame) -> DataFrame:
    """Return the latest comment versions that have text but no score."""
    return shuffle_join(
        get_latest_comments(events).filter(has_text("comment_text")),
        scores,
        "comment_key",
        "left_anti",
    )


def backfill_scores(
    table: Table, events: DataFrame, scorer: Scorer, scored_at: datetime | None = None
) -> None:
    """Score every comment missing from the table, including late arrivals. Existing rows are never modified."""
    unscored_comments = (
        get_unscored_comments(table.read(), events)
        if table.exists()
        else get_latest_comments(events)
    )
    table.upsert(score_comments(unscored_comments, scorer, scored_at))


def backlog(scores: DataFrame, events: DataFrame) -> DataFrame:
    """Count unscored comments and characters per platform, split into due next run and late (needing a backfill)."""
    high_water_marks = get_high_water_marks(scores)
    is_due = is_after_high_water_mark(high_water_marks)
    text_length = F.length("comment_text")
    measures = {
        "due_comments": F.when(is_due, 1),
        "due_characters": F.when(is_due, text_length),
        "late_comments": F.when(~is_due, 1),
        "late_characters": F.when(~is_due, text_length),
    }
    unscored_comments = (
        get_unscored_comments(scores, events)
        .withColumns(measures)
        .select("platform", *measures)
    )
    scored_comments = scores.select("platform", F.lit(1).alias("scored_comments"))
    all_platforms = scores.sparkSession.tvf.explode(F.lit(list(PLATFORMS))).toDF(
        "platform"
    )
    high_water_mark = switch(
        F.col("platform"),
        {
            platform: timestamp_literal(mark)
            for platform, mark in high_water_marks.items()
        },
    )
    return (
        unscored_comments.unionByName(scored_comments, allowMissingColumns=True)
        .unionByName(all_platforms, allowMissingColumns=True)
        .groupBy("platform")
        .agg(*sum_columns(["scored_comments", *measures]))
        .select(
            "platform",
            "scored_comments",
            high_water_mark.alias("high_water_mark"),
            *measures
        )
    )


def _filter_pending_rows(table: Table, df: DataFrame) -> DataFrame:
    """Return the events or comments after the score table's high-water marks, or all rows if it does not exist yet."""
    if not table.exists():
        return df
    return df.filter(
        is_after_high_water_mark(
            get_high_water_marks(table.read()), in_bronze="ingested_month" in df.columns
        )
    )
