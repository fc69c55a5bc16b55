"""Extract the posts and comments of each account scrape from paginated platform API responses."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatterlake.functions.columns import evaluate_once, switch
from chatterlake.functions.payloads import (
    allow_duplicate_json_keys,
    to_json_text,
    set_json_field,
    parse_array,
    parse_object,
    text_at,
)
from chatterlake.operators.joins import shuffle_join
from chatterlake.operators.ranking import first_per_key, top_per_key
from chatterlake.sources.scratch import materialize
from chatterlake.vocabulary import INSTAGRAM, PLATFORMS, TIKTOK

POSTS_PER_SCRAPE = 10
COMMENTS_PER_POST = 10

SCRAPE_KEY = ("scrape_id", "platform")

# Generated batches get negative IDs, in response order, to avoid collisions with the IDs of delivered batches.
GATHERED_ID_OFFSET = -(2**62)

_BATCH_JSON_TEMPLATE = '{"posts":[%s],"comments":[%s]}'

# Per platform: the post field used in comment requests, the comment ID field, and the comment's parent post field.
_POST_REF_FIELD = {TIKTOK: "post_id", INSTAGRAM: "shortcode"}
_COMMENT_ID_FIELD = {TIKTOK: "cid", INSTAGRAM: "id"}
_LINK_FIELD = {TIKTOK: "_related_post_id", INSTAGRAM: "_related_post_shortcode"}


def extract_posts(
    responses: DataFrame, posts_per_scrape: int = POSTS_PER_SCRAPE
) -> DataFrame:
    """Extract the first `posts_per_scrape` posts of each scrape, in page order.

    Instagram posts lack follower data, so the scraped profile is added to them as the `user` field.
    Instagram scrapes without a profile produce no rows.
    """
    posts = _take_first_items(
        responses, "posts", SCRAPE_KEY, posts_per_scrape, "post_no"
    )
    is_instagram = F.col("platform") == INSTAGRAM
    profiles = _get_latest_parsable_responses(
        responses.filter(is_instagram), "profile", parse_object, SCRAPE_KEY
    )
    item, profile = F.col("item"), F.col("profile")
    return (
        shuffle_join(
            posts,
            profiles.select(*SCRAPE_KEY, F.col("content").alias("profile")),
            SCRAPE_KEY,
            "left",
        )
        .filter(~is_instagram | profile.isNotNull())
        .select(
            *SCRAPE_KEY,
            "post_no",
            "target_account",
            text_at(item, "id").alias("post_id"),
            text_at(item, "shortcode").alias("shortcode"),
            text_at(profile, "edge_followed_by.count")
            .try_cast("bigint")
            .alias("profile_followers"),
            F.when(is_instagram, set_json_field(item, F.lit("user"), profile))
            .otherwise(to_json_text(item))
            .alias("payload"),
        )
    )


def collected_comments(
    responses: DataFrame, posts: DataFrame, comments_per_post: int = COMMENTS_PER_POST
) -> DataFrame:
    """Extract the first `comments_per_post` comments of each post in `posts`, with a reference to the parent post."""
    platform, item = F.col("platform"), F.col("item")
    post_ref = switch(
        platform, {name: F.col(column) for name, column in _POST_REF_FIELD.items()}
    )
    comment_id = switch(
        platform,
        {name: text_at(item, path) for name, path in _COMMENT_ID_FIELD.items()},
    )
    link_field = switch(
        platform, {name: F.lit(field) for name, field in _LINK_FIELD.items()}
    )
    join_keys = [*SCRAPE_KEY, "post_ref"]
    post_refs = posts.select(*SCRAPE_KEY, "post_no", post_ref.alias("post_ref")).filter(
        F.col("post_ref") != ""
    )
    comments = _take_first_items(
        responses, "comments", join_keys, comments_per_post, "comment_no"
    )
    return shuffle_join(comments, post_refs, join_keys).select(
        *SCRAPE_KEY,
        "post_no",
        "comment_no",
        "post_ref",
        comment_id.alias("comment_id"),
        set_json_field(item, link_field, F.col("post_ref").cast("variant")).alias(
            "payload"
        ),
    )


def build_scrape_batches(
    responses: DataFrame,
    posts_per_scrape: int = POSTS_PER_SCRAPE,
    comments_per_post: int = COMMENTS_PER_POST,
) -> DataFrame:
    """Build one batch per scrape for loading, deriving its ID from the scrape's latest response.

    A scrape is marked as failed if it has no parsable post page or, on Instagram, no parsable profile. An account
    without posts produces an empty batch. `posts_per_scrape` and `comments_per_post` bound the batch size.
    """
    posts = materialize(extract_posts(responses, posts_per_scrape))
    items = posts.unionByName(
        collected_comments(responses, posts, comments_per_post),
        allowMissingColumns=True,
    )

    def concat_payloads(condition: Column) -> Column:
        sorted_items = F.array_sort(
            F.collect_list(
                F.when(condition, F.struct("post_no", "comment_no", "payload"))
            )
        )
        return F.array_join(sorted_items["payload"], ",")

    is_post = F.col("comment_no").isNull()
    document = F.format_string(
        _BATCH_JSON_TEMPLATE, concat_payloads(is_post), concat_payloads(~is_post)
    )
    return shuffle_join(
        _summarize_scrapes(responses),
        items.groupBy(*SCRAPE_KEY).agg(document.alias("batch_json")),
        SCRAPE_KEY,
        "left",
    ).select(
        (F.col("last.response_id") + GATHERED_ID_OFFSET).alias("batch_id"),
        F.col("scrape_id").alias("run_id"),
        "platform",
        "last.target_account",
        F.col("last.fetched_at").alias("scraped_at"),
        "error_message",
        F.when(
            F.col("error_message").isNull(),
            F.coalesce("batch_json", F.lit(_BATCH_JSON_TEMPLATE % ("", ""))),
        ).alias("batch_json"),
    )


def _summarize_scrapes(responses: DataFrame) -> DataFrame:
    """Return each scrape's latest response as `last`, with an `error_message` if a required response is missing."""

    def is_parsable(endpoint: str, parse: Callable[[str], Column]) -> Column:
        return (
            (F.col("endpoint") == endpoint) & parse("response_json").isNotNull()
        ).alias(endpoint)

    validated = allow_duplicate_json_keys(responses).select(
        *SCRAPE_KEY,
        F.struct("response_id", "target_account", "fetched_at").alias("response"),
        is_parsable("posts", parse_array),
        is_parsable("profile", parse_object),
    )
    error = F.when(~F.bool_or("posts"), "no readable post page").when(
        (F.col("platform") == INSTAGRAM) & ~F.bool_or("profile"), "no readable profile"
    )
    return validated.groupBy(*SCRAPE_KEY).agg(
        F.max("response").alias("last"), error.alias("error_message")
    )


def _take_first_items(
    responses: DataFrame,
    endpoint: str,
    group_keys: Sequence[str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` elements across the pages of each group as `item`, numbered in `rank_col`."""
    pages = _get_latest_parsable_responses(
        responses,
        endpoint,
        lambda text: F.slice(parse_array(text), 1, n),
        [*group_keys, "page_no"],
    )
    items = pages.select(
        *group_keys,
        "page_no",
        "target_account",
        F.posexplode("content").alias("place", "item"),
    )
    return top_per_key(items, group_keys, ["page_no", "place"], n, rank_col)


def _get_latest_parsable_responses(
    responses: DataFrame,
    endpoint: str,
    parse: Callable[[str], Column],
    request_keys: Sequence[str],
) -> DataFrame:
    """Return the latest parsable response for each request, with the parsed result as `content`."""
    parsed = (
        allow_duplicate_json_keys(responses)
        .filter(F.col("platform").isin(*PLATFORMS) & (F.col("endpoint") == endpoint))
        .withColumn("content", evaluate_once(parse("response_json")))
        .filter(F.col("content").isNotNull())
    )
    return first_per_key(parsed, request_keys, [F.desc("response_id")])
