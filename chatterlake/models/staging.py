"""Staging models that parse bronze payloads into typed columns.

Each model declares which events it reads and the payload path of each column. The DataFrame, catalog view and cast
checks are all generated from that definition. Missing values, nulls and failed casts all produce null.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import VariantType

from chatterlake.functions.columns import evaluate_once
from chatterlake.functions.payloads import allow_duplicate_json_keys, parse_paths
from chatterlake.vocabulary import INSTAGRAM, TIKTOK

# SQL templates for casting JSON values extracted as strings. Timestamps are epoch seconds within years 1 to 9999.
TEXT_CAST = "{0}"
BIGINT_CAST = "coalesce(try_cast({0} AS bigint), try_cast(try_cast({0} AS decimal(19, 0)) AS bigint))"
BOOLEAN_CAST = "try_cast({0} AS boolean)"
TIMESTAMP_CAST = (
    f"CASE WHEN {BIGINT_CAST} BETWEEN -62135596800 AND 253402300799 "
    f"THEN timestampadd(SECOND, {BIGINT_CAST}, TIMESTAMP_NTZ '1970-01-01 00:00:00') END"
)


@dataclass(frozen=True)
class Field:
    """A staging column definition. If `path` is None, the envelope column of the same name is passed through."""

    column: str
    path: str | None = None
    conversion: str = TEXT_CAST
    prefix: str | None = None

    def text_sql(self, path_to_sql: Callable[[str], str]) -> str:
        """Return the SQL expression for the value before casting, using `path_to_sql` to extract a payload path."""
        if self.path is None:
            return self.column
        return (
            f"{self.prefix} || {path_to_sql(self.path)}"
            if self.prefix
            else path_to_sql(self.path)
        )


@dataclass(frozen=True)
class StagingModel:
    name: str
    platform: str
    entity_type: str
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        return [field.column for field in self.fields]

    @property
    def condition(self) -> str:
        return f"(platform = '{self.platform}' AND entity_type = '{self.entity_type}')"


# Mappings from staging columns to JSON paths in each platform's payloads.
TIKTOK_POSTS = StagingModel(
    "stg_tiktok_posts",
    TIKTOK,
    "post",
    (
        Field("event_id"),
        Field("post_id", "id"),
        Field("user_id", "author.id"),
        Field("username"),
        Field("platform"),
        Field(
            "post_url",
            "id",
            prefix="'https://www.tiktok.com/@' || username || '/video/'",
        ),
        Field("post_description", "desc"),
        Field("created_at", "createTime", TIMESTAMP_CAST),
        Field("language", "textLanguage"),
        Field("view_count", "stats.playCount", BIGINT_CAST),
        Field("like_count", "stats.diggCount", BIGINT_CAST),
        Field("comment_count", "stats.commentCount", BIGINT_CAST),
        Field("share_count", "stats.shareCount", BIGINT_CAST),
        Field("favorite_count", "stats.collectCount", BIGINT_CAST),
        Field("author_followers", "authorStats.followerCount", BIGINT_CAST),
        Field("author_total_videos", "authorStats.videoCount", BIGINT_CAST),
        Field("ingested_at"),
    ),
)

TIKTOK_COMMENTS = StagingModel(
    "stg_tiktok_comments",
    TIKTOK,
    "comment",
    (
        Field("comment_id", "cid"),
        Field("post_id", "aweme_id"),
        Field("user_id", "user.uid"),
        Field("author_username", "user.unique_id"),
        Field("comment_text", "text"),
        Field("language", "comment_language"),
        Field("created_at", "create_time", TIMESTAMP_CAST),
        Field("comment_like_count", "digg_count", BIGINT_CAST),
        Field("reply_count", "reply_comment_total", BIGINT_CAST),
        Field("parent_reply_id", "reply_id"),
        Field("ingested_at"),
    ),
)

INSTAGRAM_POSTS = StagingModel(
    "stg_instagram_posts",
    INSTAGRAM,
    "post",
    (
        Field("event_id"),
        Field("post_id", "id"),
        Field("user_id", "iphone_struct.owner.pk"),
        Field("username"),
        Field("platform"),
        Field("post_url", "shortcode", prefix="'https://www.instagram.com/p/'"),
        Field("post_description", "caption"),
        Field("created_at", "date", TIMESTAMP_CAST),
        Field("post_type", "__typename"),
        Field("media_type_code", "iphone_struct.media_type", BIGINT_CAST),
        Field("product_type", "iphone_struct.product_type"),
        Field(
            "carousel_slide_count", "iphone_struct.carousel_media_count", BIGINT_CAST
        ),
        Field("is_paid_partnership", "iphone_struct.is_paid_partnership", BOOLEAN_CAST),
        Field("like_count", "edge_media_preview_like.count", BIGINT_CAST),
        Field("comment_count", "comments", BIGINT_CAST),
        Field("author_username", "iphone_struct.owner.username"),
        Field("author_full_name", "user.full_name"),
        Field("author_is_verified", "user.is_verified", BOOLEAN_CAST),
        Field("author_is_private", "user.is_private", BOOLEAN_CAST),
        Field("author_followers", "user.edge_followed_by.count", BIGINT_CAST),
        Field("author_following", "user.edge_follow.count", BIGINT_CAST),
        Field(
            "author_total_posts", "user.edge_owner_to_timeline_media.count", BIGINT_CAST
        ),
        Field("cover_image_url", "display_url"),
        Field("image_width", "iphone_struct.original_width", BIGINT_CAST),
        Field("image_height", "iphone_struct.original_height", BIGINT_CAST),
        Field("ingested_at"),
    ),
)

INSTAGRAM_COMMENTS = StagingModel(
    "stg_instagram_comments",
    INSTAGRAM,
    "comment",
    (
        Field("comment_id", "id"),
        Field("post_id", "iphone_struct.media_id"),
        Field("user_id", "iphone_struct.user.id"),
        Field("author_username", "iphone_struct.user.username"),
        Field("comment_text", "text"),
        Field("created_at", "created_at", TIMESTAMP_CAST),
        Field("comment_like_count", "edge_liked_by.count", BIGINT_CAST),
        Field("reply_count", "iphone_struct.child_comment_count", BIGINT_CAST),
        Field("comment_type", "iphone_struct.type", BIGINT_CAST),
        Field("parent_comment_id", "iphone_struct.parent_comment_id"),
        Field("is_pinned", "iphone_struct.is_pinned", BOOLEAN_CAST),
        Field(
            "is_liked_by_post_owner",
            "iphone_struct.is_liked_by_media_owner",
            BOOLEAN_CAST,
        ),
        Field("is_ranked_comment", "iphone_struct.is_ranked_comment", BOOLEAN_CAST),
        Field("is_edited", "iphone_struct.is_edited", BOOLEAN_CAST),
        Field("author_full_name", "iphone_struct.user.full_name"),
        Field("author_is_verified", "iphone_struct.user.is_verified", BOOLEAN_CAST),
        Field("author_is_private", "iphone_struct.user.is_private", BOOLEAN_CAST),
        Field("ingested_at"),
    ),
)

POST_MODELS = (TIKTOK_POSTS, INSTAGRAM_POSTS)
COMMENT_MODELS = (TIKTOK_COMMENTS, INSTAGRAM_COMMENTS)
STAGING_MODELS = (*POST_MODELS, *COMMENT_MODELS)


def build_staging_model(events: DataFrame, model: StagingModel) -> DataFrame:
    """Build one staging model, keeping all event versions without deduplicating."""
    return flatten(events, [model]).select(*model.columns)


def flatten(
    events: DataFrame, models: Sequence[StagingModel], columns: Sequence[str] = ()
) -> DataFrame:
    """Return the union of several staging models, scanning `events` once and parsing each payload once.

    Replaces `raw_payload` with the models' payload columns, limited to `columns` if given. A column is null for
    rows whose model does not define it.
    """
    casts = {
        field.column: field.conversion
        for _, field in _get_payload_fields(models, columns)
    }
    return extract_payload_strings(events, models, columns).selectExpr(
        *[column for column in events.columns if column != "raw_payload"],
        *[
            f"{template.format(column)} AS {column}"
            for column, template in casts.items()
        ],
    )


def extract_payload_strings(
    events: DataFrame, models: Sequence[StagingModel], columns: Sequence[str] = ()
) -> DataFrame:
    """Extract the same payload columns as `flatten`, but as strings. `raw_payload` may be JSON text or a variant."""
    fields = _get_payload_fields(models, columns)
    df = events.filter(" OR ".join(model.condition for model in models))
    if isinstance(events.schema["raw_payload"].dataType, VariantType):
        path_to_sql = _variant_get_sql
    else:
        payload = parse_paths("raw_payload", [field.path for _, field in fields])
        df = allow_duplicate_json_keys(df).withColumn(
            "_payload", evaluate_once(payload)
        )
        path_to_sql = "_payload.{}".format
    cases: dict[str, list[str]] = {}
    for model, field in fields:
        cases.setdefault(field.column, []).append(
            f"WHEN {model.condition} THEN {field.text_sql(path_to_sql)}"
        )
    return df.selectExpr(
        *events.columns,
        *[
            f"CASE {' '.join(when_clauses)} END AS {column}"
            for column, when_clauses in cases.items()
        ],
    )


def build_view_query(model: StagingModel, bronze_table: str) -> str:
    """Build the SQL query for a staging view over the stored bronze table."""
    columns = [
        f"{f.conversion.format(f.text_sql(_variant_get_sql))} AS {f.column}"
        for f in model.fields
    ]
    return f"SELECT {', '.join(columns)} FROM {bronze_table} WHERE {model.condition}"


def _get_payload_fields(
    models: Sequence[StagingModel], columns: Sequence[str]
) -> list[tuple[StagingModel, Field]]:
    return [
        (model, field)
        for model in models
        for field in model.fields
        if field.path and (not columns or field.column in columns)
    ]


def _variant_get_sql(path: str) -> str:
    return f"try_variant_get(raw_payload, '$.{path}', 'string')"
