"""Migrate a warehouse from one scorer to another."""

import logging
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlake.models.comments import (
    COMMENT_FACTS,
    SENTIMENT_COLUMNS,
    build_comment_facts,
)
from chatterlake.models.summary import SUMMARY, build_sentiment_summary
from chatterlake.operators.joins import shuffle_join
from chatterlake.scoring.scores import SCORES, Scorer, score_comments
from chatterlake.sources.warehouse import SILVER, TableSpec, Warehouse

log = logging.getLogger(__name__)


def get_score_backup_spec(change_name: str) -> TableSpec:
    """Return the spec of the table that backs up the scores from before the named change."""
    if not re.fullmatch(r"[a-z0-9_]+", change_name):
        raise ValueError(
            f"A change is named with a-z, 0-9 and underscores, not {change_name!r}"
        )
    return TableSpec(SILVER, f"scores_before_{change_name}", key=SCORES.key)


def rescore(warehouse: Warehouse, scorer: Scorer, change_name: str) -> DataFrame:
    """Rescore every comment in the score table, then rebuild the comment facts and the summary.

    Returns each scored comment with its previous and new sentiment. The old scores are backed up once per
    `change_name` and the score table is fully overwritten, so an interrupted run never leaves a mix of old and new
    scores, and a rerun returns the same comparison.
    """
    backup_table, score_table, fact_table = (
        warehouse.table(spec)
        for spec in (get_score_backup_spec(change_name), SCORES, COMMENT_FACTS)
    )
    existing_scores = score_table.read()
    if not backup_table.exists():
        rename_exprs = [
            "sentiment_score AS previous_score",
            "sentiment_label AS previous_label",
        ]
        backup_table.replace(
            existing_scores.selectExpr(*score_table.key, *rename_exprs)
        )
    comments = fact_table.replace(
        build_comment_facts(
            fact_table.read(),
            score_table.replace(score_comments(existing_scores, scorer)),
        )
    )
    warehouse.table(SUMMARY).replace(build_sentiment_summary(comments))
    warehouse.create_namespaces()
    for spec in (SCORES, COMMENT_FACTS, SUMMARY):
        warehouse.publish(spec)

    comparison = shuffle_join(
        comments.dropna(subset="sentiment_label"),
        backup_table.read(),
        score_table.key,
        "left",
    ).select(
        "comment_key",
        "post_key",
        "platform",
        "previous_score",
        "previous_label",
        *SENTIMENT_COLUMNS,
        (F.col("previous_label") != F.col("sentiment_label")).alias("label_changed"),
    )
    for old_label, new_label, count in (
        comparison.groupBy("previous_label", "sentiment_label").count().collect()
    ):
        log.info("%d comments were %s and are now %s", count, old_label, new_label)
    return comparison
