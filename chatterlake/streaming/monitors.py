"""Real-time comment activity monitors based on event time. All versions of a comment are included."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from chatterlake.functions.keys import surrogate_key
from chatterlake.functions.times import seconds_between
from chatterlake.models.staging import COMMENT_MODELS, POST_MODELS, flatten
from chatterlake.operators.joins import broadcast_if_few_rows, skew_join
from chatterlake.operators.merge import semi_join_keys
from chatterlake.operators.repeats import deduplicate_within_batches
from chatterlake.scoring.scores import Scorer, with_computed_sentiment
from chatterlake.sources.scratch import materialized
from chatterlake.sources.warehouse import GOLD, SILVER, TableSpec, Warehouse

_POST_KEYS = ("platform", "post_id")

HOURLY_MARKS = TableSpec(
    SILVER, "hourly_marks", key=("window_start", "comment_key", "negative")
)
HOURLY_COMMENTS = TableSpec(GOLD, "hourly_comments", key=("platform", "window_start"))
COMMENT_SLOTS = TableSpec(SILVER, "comment_slots", key=(*_POST_KEYS, "slot"))
COMMENT_BURSTS = TableSpec(GOLD, "comment_bursts", key=_POST_KEYS)
POST_TIMES = TableSpec(SILVER, "post_times", key=(*_POST_KEYS, "posted_at"))
COMMENT_TIMES = TableSpec(
    SILVER, "comment_times", key=(*_POST_KEYS, "comment_id", "created_at")
)
EARLY_COMMENTS = TableSpec(
    GOLD, "early_comments", key=(*_POST_KEYS, "comment_id", "delay_seconds")
)


def hourly_stream(
    events: DataFrame, warehouse: Warehouse, scorer: Scorer
) -> DataStreamWriter:
    """Count distinct comments, and those with a negative version, per platform and hour.

    Each micro-batch is scored as a static DataFrame, so any scorer is supported. Marker rows for its comments are
    persisted to a table, which is then used to recompute the counts for the affected hours.
    """
    markers = warehouse.table(HOURLY_MARKS)
    hourly_counts = warehouse.table(HOURLY_COMMENTS)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with materialized(_build_hourly_marks(batch_df, scorer)) as new_markers:
            markers.insert_missing(new_markers)
            hourly_counts.upsert(
                semi_join_keys(
                    markers.read(),
                    new_markers.select(*hourly_counts.key).distinct(),
                    hourly_counts.key,
                )
                .groupBy(
                    *hourly_counts.key,
                    F.expr("window_start + INTERVAL 1 HOUR").alias("window_end"),
                )
                .agg(
                    F.expr("count_if(NOT negative) AS comment_count"),
                    F.count_if("negative").alias("negative_count"),
                )
            )

    return events.writeStream.foreachBatch(process_batch)


def burst_stream(
    events: DataFrame, warehouse: Warehouse, gap_seconds: int = 30 * 60
) -> DataStreamWriter:
    """Sessionize each post's comments into bursts separated by more than `gap_seconds` of inactivity.

    A session window would shuffle all comments of a viral post to one task. To avoid this skew, the stream counts
    comments in tumbling windows (slots) of `gap_seconds`, so a slot never spans two bursts. Bursts are then
    recomputed from the slots of the posts affected by each micro-batch.
    """
    slot_counts = (
        deduplicate_within_batches(_extract_post_comments(events))
        .dropDuplicates()
        .groupBy(
            *_POST_KEYS,
            F.window("created_at", f"{gap_seconds} seconds")["start"].alias("slot"),
        )
        .agg(
            F.min("created_at").alias("first"),
            F.max("created_at").alias("last"),
            F.count("*").alias("comments"),
        )
    )
    slots = warehouse.table(COMMENT_SLOTS)
    bursts = warehouse.table(COMMENT_BURSTS)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with materialized(batch_df) as updates:
            slots.upsert(updates)
            bursts.upsert(
                _merge_slots_into_bursts(
                    semi_join_keys(slots.read(), updates, _POST_KEYS), gap_seconds
                )
            )

    return slot_counts.writeStream.outputMode("update").foreachBatch(process_batch)


def early_comment_stream(
    events: DataFrame, warehouse: Warehouse, within_seconds: int = 24 * 3600
) -> DataStreamWriter:
    """Join comments to posts, in either arrival order, and store those created within `within_seconds` after the post.

    A stream-stream join would keep all comments of a viral post in one task's state. Instead, distinct post and
    comment timestamps are persisted and matched to each micro-batch with batch joins distributed across the cluster.
    """
    posts, comments, early_comments = (
        warehouse.table(spec) for spec in (POST_TIMES, COMMENT_TIMES, EARLY_COMMENTS)
    )
    delay = seconds_between("posted_at", "created_at").cast("bigint")

    def process_batch(batch_df: DataFrame, _: int) -> None:
        batch_posts = flatten(batch_df, POST_MODELS, ["post_id", "created_at"])
        with (
            materialized(
                batch_posts.selectExpr(*_POST_KEYS, "created_at AS posted_at")
                .dropna()
                .distinct()
            ) as new_posts,
            materialized(_extract_post_comments(batch_df).distinct()) as new_comments,
        ):
            posts.insert_missing(new_posts)
            comments.insert_missing(new_comments)
            commented_posts = semi_join_keys(
                posts.read(), new_comments.select(*_POST_KEYS).distinct(), _POST_KEYS
            )
            new_post_pairs = skew_join(
                comments.read(),
                broadcast_if_few_rows(new_posts, new_posts.count()),
                _POST_KEYS,
            )
            pairs = skew_join(new_comments, commented_posts, _POST_KEYS).unionByName(
                new_post_pairs
            )
            early_pairs = pairs.filter(
                (delay >= 0) & (delay < within_seconds)
            ).withColumn("delay_seconds", delay)
            early_comments.upsert(early_pairs.select(*early_comments.key).distinct())

    return events.writeStream.foreachBatch(process_batch)


def _build_hourly_marks(events: DataFrame, scorer: Scorer) -> DataFrame:
    """Build a marker row per comment and hour with `negative` false, plus one with true if any version is negative."""
    comments = (
        flatten(events, COMMENT_MODELS, ["comment_id", "created_at", "comment_text"])
        .dropna(subset=["comment_id", "created_at"])
        .select(
            surrogate_key("comment_id").alias("comment_key"),
            "platform",
            "created_at",
            "comment_text",
        )
        .distinct()
    )
    negative_flags = F.array(
        F.lit(False), F.col("sentiment_label").eqNullSafe("negative")
    )
    window_start = F.window("created_at", "1 hour")["start"]
    return (
        with_computed_sentiment(comments, scorer)
        .withColumn("negative", F.explode(negative_flags))
        .select(
            "platform", window_start.alias("window_start"), "comment_key", "negative"
        )
        .distinct()
    )


def _extract_post_comments(events: DataFrame) -> DataFrame:
    columns = ["post_id", "comment_id", "created_at"]
    return (
        flatten(events, COMMENT_MODELS, columns).select("platform", *columns).dropna()
    )


def _merge_slots_into_bursts(slots: DataFrame, gap_seconds: int) -> DataFrame:
    post_window = Window.partitionBy(*_POST_KEYS).orderBy("slot")
    is_new_burst = seconds_between("previous", "first") > gap_seconds
    return (
        slots.withColumn("previous", F.lag("last").over(post_window))
        .withColumn("burst", F.count_if(is_new_burst).over(post_window))
        .groupBy(*_POST_KEYS, "burst")
        .agg(
            F.min("first").alias("burst_start"),
            F.max("last").alias("burst_end"),
            F.sum("comments").alias("comment_count"),
        )
        .drop("burst")
    )
