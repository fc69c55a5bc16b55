"""Input tables and their declared schemas. Timestamps are in UTC, stored without a time zone."""

from pyspark.sql import DataFrame, SparkSession

ENVELOPE_COLUMNS = (
    "event_id",
    "platform",
    "username",
    "entity_type",
    "raw_payload",
    "ingested_at",
)

_ENVELOPE_SCHEMA = (
    "event_id string, platform string, username string, entity_type string, raw_payload string, "
    "ingested_at timestamp_ntz"
)

SCHEMAS = {
    "raw_social_events": _ENVELOPE_SCHEMA,
    "staged_events": f"staged_id bigint, load_id bigint, {_ENVELOPE_SCHEMA}",
    "scrape_batches": (
        "batch_id bigint, run_id bigint, platform string, target_account string, scraped_at timestamp_ntz, "
        "error_message string, batch_json string"
    ),
    "api_responses": (
        "response_id bigint, scrape_id bigint, platform string, target_account string, endpoint string, "
        "post_ref string, page_no int, fetched_at timestamp_ntz, response_json string"
    ),
    "comment_labels": (
        "label_id bigint, platform string, comment_id string, reviewer_id bigint, human_label string, "
        "labeled_at timestamp_ntz"
    ),
    "sentiment_lexicon": "term string, weight double, lang string",
    "stop_words": "word string, lang string",
    "dashboard_filters": (
        "filter_id bigint, date_preset string, start_date date, end_date date, platforms array<string>, "
        "accounts array<string>"
    ),
}


def get_input_location(data_dir: str, name: str) -> str:
    """Return the path of an input table, which is a Parquet file or a folder of Parquet files."""
    return f"{data_dir}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(get_input_location(data_dir, name))
