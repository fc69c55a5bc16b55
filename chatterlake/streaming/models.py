"""Incrementally update scores, the sentiment summary and the user dimension from a stream of bronze events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from chatterlake.functions.text import has_text
from chatterlake.models.comments import (
    VERSION_COLUMNS,
    add_placeholder_event_id,
    get_latest_comments,
)
from chatterlake.models.users import (
    USER_COLUMNS,
    USERS,
    get_observation_sort_keys,
    extract_user_observations,
)
from chatterlake.operators.joins import shuffle_join
from chatterlake.operators.merge import filter_new_or_updated_rows, semi_join_keys
from chatterlake.plans.upkeep import update_summary
from chatterlake.scoring.scores import SCORES, Scorer, score_comments
from chatterlake.sources.scratch import materialized
from chatterlake.sources.warehouse import SILVER, TableSpec, Warehouse

# Latest version seen of each comment. Blank versions have no score but are tracked so that stale text is rejected.
SCORED_VERSIONS = TableSpec(SILVER, "scored_versions", key=("comment_key",))


def score_stream(
    events: DataFrame, warehouse: Warehouse, scorer: Scorer
) -> DataStreamWriter:
    """Score each comment version that is newer than the stored one, including late arrivals.

    Scores written by batch runs before the stream first starts are preserved.
    """
    scores = warehouse.table(SCORES)
    versions = warehouse.table(SCORED_VERSIONS)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        comments = get_latest_comments(batch_df).select(
            "comment_key", "platform", "comment_text", "created_at", *VERSION_COLUMNS
        )
        if not versions.exists():
            initial_versions = (
                add_placeholder_event_id(scores.read())
                if scores.exists()
                else comments.limit(0)
            )
            versions.replace(initial_versions.select(*versions.key, *VERSION_COLUMNS))
        with (
            materialized(comments) as incoming,
            materialized(
                filter_new_or_updated_rows(
                    incoming, versions.read(), versions.key, VERSION_COLUMNS
                )
            ) as updates,
        ):
            scores.upsert(
                score_comments(updates, scorer),
                deleted_keys=updates.filter(~has_text("comment_text")),
            )
            versions.upsert(updates.select(*versions.key, *VERSION_COLUMNS))

    return events.writeStream.foreachBatch(process_batch)


def summary_stream(
    events: DataFrame, warehouse: Warehouse, scorer: Scorer
) -> DataStreamWriter:
    """Update the summary after each micro-batch. A new comment version retracts the previous one's contribution."""
    return events.writeStream.foreachBatch(
        lambda batch_df, _: update_summary(warehouse, batch_df, scorer)
    )


def user_stream(events: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Keep each user's top-ranked observation in streaming state, and upsert it unless the stored row ranks higher."""
    top_observation = F.max_by(
        F.struct(*USER_COLUMNS), F.struct(*get_observation_sort_keys(), "event_id")
    ).alias("best")
    users = (
        extract_user_observations(events)
        .groupBy("user_key")
        .agg(top_observation)
        .select("best.*")
    )
    table = warehouse.table(USERS)
    sort_key = F.struct(*get_observation_sort_keys())

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with materialized(batch_df) as updates:
            existing = (
                semi_join_keys(table.read(), updates, table.key)
                if table.exists()
                else updates.limit(0)
            )
            joined = shuffle_join(
                updates,
                existing.select(*table.key, sort_key.alias("stored")),
                table.key,
                "left",
            )
            table.upsert(
                joined.filter(
                    F.col("stored").isNull() | (sort_key >= F.col("stored"))
                ).drop("stored")
            )

    return users.writeStream.outputMode("update").foreachBatch(process_batch)
