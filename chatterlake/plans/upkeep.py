"""Incrementally update gold tables without a full refresh."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlake.functions.times import day_of
from chatterlake.ingestion.staged import filter_valid_events
from chatterlake.models.comments import (
    COMMENT_FACTS,
    SENTIMENT_COLUMNS,
    VERSION_COLUMNS,
    add_placeholder_event_id,
    get_latest_comments,
)
from chatterlake.models.posts import POST_FACT_COLUMNS, POST_FACTS, get_post_versions
from chatterlake.models.summary import SUMMARY, build_sentiment_summary
from chatterlake.operators.merge import (
    filter_new_or_updated_rows,
    apply_upsert,
    semi_join_keys,
)
from chatterlake.operators.ranking import first_per_key
from chatterlake.scoring.scores import Scorer, with_computed_sentiment
from chatterlake.sources.scratch import materialize, materialized
from chatterlake.sources.warehouse import SILVER, TableSpec, Warehouse

# State table that tracks each comment's current contribution to the summary.
COUNTED_COMMENTS = TableSpec(SILVER, "counted_comments", key=("comment_key",))
_COUNTED_COLUMNS = (
    "comment_key",
    *VERSION_COLUMNS,
    "post_key",
    "platform",
    "created_at",
    "like_count",
    "reply_count",
)


def update_summary(warehouse: Warehouse, events: DataFrame, scorer: Scorer) -> None:
    """Incrementally update the sentiment summary from the comments in `events`, which may arrive out of order.

    Only the post and day groups affected by a new or updated comment are recomputed. Rerunning an interrupted update
    is idempotent: groups are re-aggregated rather than incremented, and the summary is written before the state
    table. This can start from a full refresh, but must then be called for every subsequent load.
    """
    summary_table = warehouse.table(SUMMARY)
    state_table = warehouse.table(COUNTED_COMMENTS)
    comments = get_latest_comments(events).select(*_COUNTED_COLUMNS, "comment_text")
    if not summary_table.exists():
        scored_comments = state_table.replace(
            with_computed_sentiment(comments, scorer).select(
                *_COUNTED_COLUMNS, *SENTIMENT_COLUMNS
            )
        )
        summary_table.replace(build_sentiment_summary(scored_comments))
        return
    if not state_table.exists():
        state_table.replace(
            add_placeholder_event_id(warehouse.table(COMMENT_FACTS).read()).select(
                *_COUNTED_COLUMNS, *SENTIMENT_COLUMNS
            )
        )

    existing_comments = state_table.read()
    with (
        materialized(comments) as incoming_comments,
        materialized(
            with_computed_sentiment(
                filter_new_or_updated_rows(
                    incoming_comments,
                    existing_comments,
                    state_table.key,
                    VERSION_COLUMNS,
                ),
                scorer,
            )
        ) as changes,
    ):
        new_versions = changes.select(*existing_comments.columns)
        old_versions = changes.filter(F.col("replaces").isNotNull()).select(
            "replaces.*"
        )
        affected_keys = (
            _with_comment_date(new_versions.unionByName(old_versions))
            .select(*summary_table.key)
            .distinct()
        )
        comments_to_aggregate = apply_upsert(
            semi_join_keys(
                _with_comment_date(existing_comments), affected_keys, summary_table.key
            ),
            new_versions,
            state_table.key,
        )
        summary_table.upsert(
            build_sentiment_summary(comments_to_aggregate),
            deleted_keys=_with_comment_date(old_versions)
            .select(*summary_table.key)
            .distinct(),
        )
        state_table.upsert(new_versions)


def update_post_counters(warehouse: Warehouse, staged_events: DataFrame) -> DataFrame:
    """Upsert the latest valid scrape of each post into the post facts, unless the existing row is at least as recent.

    Bronze keeps only the first write of a post, so its counters would otherwise never be updated. Returns the
    `post_key` and `change_type` (inserted or updated) of each row written.
    """
    table = warehouse.table(POST_FACTS)
    versions = get_post_versions(filter_valid_events(staged_events))
    latest_versions = first_per_key(
        versions, table.key, [F.desc("ingested_at"), F.desc("staged_id")]
    )
    updates = materialize(latest_versions.select(*POST_FACT_COLUMNS))
    changes = filter_new_or_updated_rows(
        updates, table.read(), table.key, ["ingested_at"]
    )
    table.upsert(changes.select(*POST_FACT_COLUMNS))
    return changes.select(
        "post_key",
        F.when(F.col("replaces").isNull(), "inserted")
        .otherwise("updated")
        .alias("change_type"),
    )


def _with_comment_date(comments: DataFrame) -> DataFrame:
    return comments.withColumn("comment_date", day_of("created_at"))
