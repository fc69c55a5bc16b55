"""End-to-end jobs over the input tables in a directory. Jobs write to a new scratch location if `output` is omitted."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterlake.dashboard.filters import FilterSelection
from chatterlake.ingestion.bronze import EVENTS, open_warehouse, read_bronze
from chatterlake.ingestion.responses import build_scrape_batches
from chatterlake.ingestion.staged import find_new_events
from chatterlake.models.posts import POST_FACTS, build_post_facts
from chatterlake.models.summary import SUMMARY
from chatterlake.operators.joins import shuffle_join
from chatterlake.plans.dashboard import (
    compute_report,
    count_dataset_rows,
    refresh_dashboard,
)
from chatterlake.plans.refresh import (
    BuiltModel,
    build_models,
    ingest,
    build_model_inventory,
    build_post_overview,
    store_models,
)
from chatterlake.plans.rescoring import rescore, get_score_backup_spec
from chatterlake.plans.upkeep import update_post_counters, update_summary
from chatterlake.scoring.external import TextModel, make_text_model_scorer
from chatterlake.scoring.lexicon import make_lexicon_scorer, read_lexicon_scorer
from chatterlake.scoring.scores import Scorer
from chatterlake.sources.inputs import read_input
from chatterlake.sources.scratch import materialize, new_scratch_folder
from chatterlake.sources.warehouse import PRODUCTION, Warehouse
from chatterlake.vocabulary import TIKTOK


def ingest_and_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    environment: str = PRODUCTION,
) -> DataFrame:
    """Ingest the scrape batches into bronze, build all models, and return the model inventory."""
    warehouse = open_warehouse(spark, data_dir, output, environment)
    models = ingest(
        warehouse,
        read_input(spark, data_dir, "scrape_batches"),
        read_lexicon_scorer(spark, data_dir),
    )
    bronze = BuiltModel(EVENTS, "table", read_bronze(warehouse))
    return build_model_inventory(warehouse, [bronze, *models]).drop("materialization")


def collect_and_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    environment: str = PRODUCTION,
) -> DataFrame:
    """Batch and ingest paginated API responses, build all models, and return an overview of posts and their comments."""
    warehouse = open_warehouse(spark, data_dir, output, environment)
    batches = materialize(
        build_scrape_batches(read_input(spark, data_dir, "api_responses"))
    )
    ingest(warehouse, batches, read_lexicon_scorer(spark, data_dir))
    return build_post_overview(warehouse)


def refresh_models(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    environment: str = "dev",
) -> DataFrame:
    """Build all silver and gold models from bronze, and return the model inventory."""
    warehouse = open_warehouse(spark, data_dir, output, environment)
    models = build_models(warehouse, read_lexicon_scorer(spark, data_dir))
    return build_model_inventory(warehouse, models).drop("latest_ingested_at")


def refresh_with_external_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    environment: str = PRODUCTION,
    text_model: Callable[[], TextModel] | str | None = None,
) -> DataFrame:
    """Build all silver and gold models, scoring sentiment with a text model, and return the model inventory."""
    warehouse = open_warehouse(spark, data_dir, output, environment)
    models = build_models(warehouse, make_text_model_scorer(warehouse, text_model))
    return build_model_inventory(warehouse, models).drop("latest_ingested_at")


def rescore_comments(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    environment: str = PRODUCTION,
    scorer: Scorer | None = None,
) -> DataFrame:
    """Switch from the English-only lexicon to the full one (or `scorer`) and return each comment's old and new sentiment."""
    warehouse = open_warehouse(spark, data_dir, output, environment)
    change_name = "all_languages"
    lexicon = read_input(spark, data_dir, "sentiment_lexicon")
    if not warehouse.table(get_score_backup_spec(change_name)).exists():
        build_models(warehouse, make_lexicon_scorer(lexicon.filter("lang = 'en'")))
    return rescore(warehouse, scorer or make_lexicon_scorer(lexicon), change_name)


def report_on_demand(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    report: str = "word_cloud",
    selection: FilterSelection = FilterSelection(
        start_date=date(2024, 7, 1), platforms=(TIKTOK,)
    ),
) -> DataFrame:
    """Compute one dashboard report for `selection`. Defaults to the word cloud of TikTok posts from July 2024 onwards."""
    stop_words = read_input(spark, data_dir, "stop_words")
    return compute_report(
        warehouse or _build_scratch_warehouse(spark, data_dir),
        report,
        selection,
        stop_words,
    )


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    filters: DataFrame | None = None,
) -> DataFrame:
    """Build the gold tables, write the ten dashboard datasets for each saved filter, and return their row counts."""
    warehouse = _build_scratch_warehouse(spark, data_dir)
    if filters is None:
        filters = read_input(spark, data_dir, "dashboard_filters")
    stop_words = read_input(spark, data_dir, "stop_words")
    return count_dataset_rows(
        refresh_dashboard(
            warehouse, filters, stop_words, output or new_scratch_folder(spark)
        ),
        filters,
    )


def refresh_summary_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge staged events into the sentiment summary and return the rows that are new or have a higher comment count."""
    warehouse = Warehouse.in_scratch(spark)
    scorer = read_lexicon_scorer(spark, data_dir)
    events = read_input(spark, data_dir, "raw_social_events")
    summary = warehouse.table(SUMMARY)
    group_key = F.struct(*SUMMARY.key).alias("group")
    update_summary(warehouse, events, scorer)
    previous_totals = summary.read().select(
        group_key, F.col("total_comments").alias("previous_total_comments")
    )
    update_summary(
        warehouse,
        find_new_events(read_input(spark, data_dir, "staged_events"), events),
        scorer,
    )
    comparison = shuffle_join(
        summary.read().select("*", group_key), previous_totals, "group", "left"
    ).drop("group")
    return comparison.filter("total_comments IS DISTINCT FROM previous_total_comments")


def upsert_post_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged re-scrapes and return each post's counters and change type (inserted, updated or kept)."""
    warehouse = Warehouse.in_scratch(spark)
    table = warehouse.table(POST_FACTS)
    table.replace(build_post_facts(read_input(spark, data_dir, "raw_social_events")))
    changes = update_post_counters(
        warehouse, read_input(spark, data_dir, "staged_events")
    )
    counter_cols = (
        "view_count",
        "like_count",
        "comment_count",
        "share_count",
        "favorite_count",
    )
    posts = table.read().select(
        "post_key", "platform", "native_post_id", *counter_cols, "ingested_at"
    )
    return shuffle_join(posts, changes, "post_key", "left").fillna(
        {"change_type": "kept"}
    )


def _build_scratch_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.in_scratch(spark)
    store_models(
        warehouse,
        read_input(spark, data_dir, "raw_social_events"),
        read_lexicon_scorer(spark, data_dir),
    )
    return warehouse
