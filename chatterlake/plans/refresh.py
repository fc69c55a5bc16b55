"""Main pipeline: load scrape batches into bronze, then rebuild silver and gold."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlake.functions.sentiment import sum_columns
from chatterlake.ingestion.batches import load_batches
from chatterlake.ingestion.bronze import EVENTS, read_bronze
from chatterlake.models.comments import COMMENT_FACTS
from chatterlake.models.dates import DATES, DEFAULT_CALENDAR, Calendar
from chatterlake.models.posts import POST_FACTS, build_post_facts
from chatterlake.models.staging import STAGING_MODELS, build_view_query
from chatterlake.models.summary import SUMMARY, build_sentiment_summary
from chatterlake.models.users import USERS, build_user_dimension
from chatterlake.operators.joins import skew_join, shuffle_join
from chatterlake.scoring.incremental import refresh_comment_facts
from chatterlake.scoring.scores import SCORES, Scorer
from chatterlake.session import run_concurrently
from chatterlake.sources.scratch import materialize
from chatterlake.sources.warehouse import SILVER, TableSpec, Warehouse

GOLD_TABLES = (POST_FACTS, COMMENT_FACTS, SUMMARY, USERS, DATES)


class NothingToLoadError(RuntimeError):
    """Raised if there are scrape batches but all of them failed or were skipped."""


@dataclass(frozen=True)
class BuiltModel:
    spec: TableSpec
    materialization: str
    rows: DataFrame


def store_models(
    warehouse: Warehouse,
    events: DataFrame,
    scorer: Scorer,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> None:
    """Update the score table from `events` and overwrite each gold table.

    Scores feed the comment facts, which feed the summary. The other tables are built concurrently with them.
    """

    def write_comment_tables() -> None:
        warehouse.table(SUMMARY).replace(
            build_sentiment_summary(refresh_comment_facts(warehouse, events, scorer))
        )

    def write_independent_tables() -> None:
        warehouse.table(USERS).replace(build_user_dimension(events))
        warehouse.table(POST_FACTS).replace(build_post_facts(events))
        warehouse.table(DATES).replace(calendar.days(warehouse.spark))

    run_concurrently(warehouse.spark, write_comment_tables, write_independent_tables)


def build_models(
    warehouse: Warehouse, scorer: Scorer, calendar: Calendar = DEFAULT_CALENDAR
) -> list[BuiltModel]:
    """Build all models from the warehouse's bronze table and publish them to the catalog.

    Staging models are views. Tables are published only after all of them are written, so a failed build does not
    expose a mix of old and new versions.
    """
    warehouse.create_namespaces()
    store_models(warehouse, warehouse.publish(EVENTS), scorer, calendar)
    bronze_table_name = warehouse.catalog_name(EVENTS)
    view_queries = {
        TableSpec(SILVER, model.name): build_view_query(model, bronze_table_name)
        for model in STAGING_MODELS
    }
    return [
        *[
            BuiltModel(spec, "view", warehouse.define_view(spec, query))
            for spec, query in view_queries.items()
        ],
        BuiltModel(SCORES, "incremental", warehouse.publish(SCORES)),
        *[BuiltModel(spec, "table", warehouse.publish(spec)) for spec in GOLD_TABLES],
    ]


def ingest(
    warehouse: Warehouse,
    batches: DataFrame,
    scorer: Scorer,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> list[BuiltModel]:
    """Load `batches` and build the models. Failed or skipped batches are tolerated if at least one is loadable."""
    warehouse.create_namespaces()
    load_result = load_batches(warehouse, batches)
    if not load_result.loadable_batches and (
        load_result.failed_batches or load_result.skipped_batches
    ):
        raise NothingToLoadError(f"No scrape batch can be loaded: {load_result}")
    return build_models(warehouse, scorer, calendar)


def build_model_inventory(warehouse: Warehouse, models: list[BuiltModel]) -> DataFrame:
    """Return a snapshot of each model's namespace, materialization, row count and latest ingestion time."""

    def summarize_model(model: BuiltModel) -> DataFrame:
        latest_ingested_at = (
            F.max("ingested_at")
            if "ingested_at" in model.rows.columns
            else F.lit(None).cast("timestamp_ntz")
        )
        return model.rows.agg(
            F.lit(model.spec.name).alias("table_name"),
            F.lit(warehouse.namespace(model.spec.layer)).alias("namespace"),
            F.lit(model.materialization).alias("materialization"),
            F.count("*").alias("row_count"),
            latest_ingested_at.alias("latest_ingested_at"),
        )

    return materialize(reduce(DataFrame.unionByName, map(summarize_model, models)))


def build_post_overview(warehouse: Warehouse) -> DataFrame:
    """Return each stored post with its author and comment counts. `is_new` flags events added to bronze by a merge."""
    posts, users, summary = (
        warehouse.table(spec).read() for spec in (POST_FACTS, USERS, SUMMARY)
    )
    merged_events = read_bronze(warehouse).filter(
        "entity_type = 'post' AND merged_at IS NOT NULL"
    )
    authors = users.selectExpr(
        "user_key AS author_user_key", "username", "author_followers"
    )
    count_columns = [
        "total_comments",
        "scored_comments",
        "positive_count",
        "negative_count",
    ]
    posts = shuffle_join(
        posts,
        merged_events.selectExpr("event_id", "true AS is_new"),
        "event_id",
        "left",
    )
    posts = skew_join(posts, authors, "author_user_key", "left")
    posts = shuffle_join(
        posts,
        summary.groupBy("post_key").agg(*sum_columns(count_columns)),
        "post_key",
        "left",
    )
    return posts.fillna({"is_new": False, **dict.fromkeys(count_columns, 0)}).select(
        "post_key",
        "platform",
        "like_count",
        "ingested_at",
        "is_new",
        "username",
        "author_followers",
        *count_columns,
    )
