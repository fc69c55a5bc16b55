"""Approximate aggregates using sketches: bounded-size summaries that can be merged map-side and across days."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatterlake.dashboard.posts import ACCOUNT_KEY, unpivot_metrics, join_posts
from chatterlake.functions.times import day_of, month_of
from chatterlake.models.comments import COMMENT_FACTS
from chatterlake.operators.merge import semi_join_keys, anti_join_keys
from chatterlake.sources.scratch import materialize
from chatterlake.sources.warehouse import GOLD, SILVER, TableSpec, Warehouse

DAILY_COMMENTER_SKETCHES = TableSpec(
    GOLD, "daily_commenter_sketches", key=("platform", "comment_date")
)
# The version of the comment fact table that the stored sketches were built from.
SKETCH_SOURCE_VERSION = TableSpec(SILVER, "sketched_comments_version")

# 2^14 HyperLogLog registers: at most 16 KB per sketch, for a standard error of 0.8 percent.
LOG2_REGISTERS = 14
QUANTILE_ACCURACY = 10_000
PERCENTILES = (25, 50, 75, 90, 99)


def unique_commenters(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Count comments and estimate distinct commenters per account and month; a null month is the all-time total."""
    monthly_sketches = (
        join_posts(_drop_null_commenter_or_time(comments), posts, ["username"])
        .groupBy(*ACCOUNT_KEY, month_of("created_at").alias("month"))
        .agg(F.count("*").alias("comments"), _commenter_sketch())
    )
    return (
        monthly_sketches.withColumn(
            "month_start", F.explode(F.array("month", F.lit(None)))
        )
        .groupBy(*ACCOUNT_KEY, "month_start")
        .agg(
            F.sum("comments").alias("comment_count"),
            _estimate_distinct_count(F.col("commenters")).alias("unique_commenters"),
        )
    )


def daily_commenter_sketches(comments: DataFrame) -> DataFrame:
    """Compute the comment count and a HyperLogLog sketch of commenters per platform and day."""
    return (
        _drop_null_commenter_or_time(comments)
        .groupBy("platform", day_of("created_at").alias("comment_date"))
        .agg(*_change_detection_aggs(), _commenter_sketch())
    )


def refresh_commenter_sketches(warehouse: Warehouse) -> DataFrame:
    """Incrementally refresh the warehouse's daily sketches from the comment fact table and return them.

    The fact table is not read if its version is unchanged since the last call. Otherwise, sketches are recomputed
    only for days whose comment count or ingestion timestamp checksum changed.
    """
    fact_table, sketch_table, version_table = (
        warehouse.table(spec)
        for spec in (COMMENT_FACTS, DAILY_COMMENTER_SKETCHES, SKETCH_SOURCE_VERSION)
    )
    version = fact_table.version()
    if version_table.exists() and version_table.read().first().version == version:
        return sketch_table.read()
    comments = _drop_null_commenter_or_time(fact_table.read()).withColumn(
        "comment_date", day_of("created_at")
    )
    if sketch_table.exists():
        daily_stats = materialize(
            comments.groupBy(*sketch_table.key).agg(*_change_detection_aggs())
        )
        existing = sketch_table.read()
        affected_comments = semi_join_keys(
            comments,
            daily_stats.subtract(existing.select(*daily_stats.columns)),
            sketch_table.key,
        )
        sketch_table.upsert(
            daily_commenter_sketches(affected_comments),
            deleted_keys=anti_join_keys(existing, daily_stats, sketch_table.key),
        )
    else:
        sketch_table.replace(daily_commenter_sketches(comments))
    version_table.replace(
        warehouse.spark.range(1, numPartitions=1).select(
            F.lit(version).alias("version")
        )
    )
    return sketch_table.read()


def estimate_rolling_reach(sketches: DataFrame, lookback_days: int = 30) -> DataFrame:
    """Estimate daily and rolling distinct commenters (each day plus the prior `lookback_days`) from sketches alone."""
    is_same_day = F.col("later") == 0
    return (
        sketches.withColumn(
            "later", F.explode(F.sequence(F.lit(0), F.lit(lookback_days)))
        )
        .groupBy("platform", F.date_add("comment_date", "later").alias("comment_date"))
        .agg(
            F.sum(F.when(is_same_day, F.col("day_comments"))).alias("day_comments"),
            _estimate_distinct_count(F.when(is_same_day, F.col("commenters"))).alias(
                "day_commenters"
            ),
            _estimate_distinct_count(F.col("commenters")).alias("window_commenters"),
        )
        .filter("day_comments > 0")
    )


def estimate_metric_percentiles(
    posts: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate metric percentiles per platform and month, with a relative rank error up to 1 / `QUANTILE_ACCURACY`."""
    percentile_values = F.percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return (
        posts.select(
            "platform", month_of("date_day").alias("month_start"), unpivot_metrics()
        )
        .filter(F.col("value").isNotNull())
        .groupBy("platform", "month_start", "metric")
        .agg(
            F.count("*").alias("value_count"),
            F.map_from_arrays(F.lit(list(percentiles)), percentile_values).alias(
                "found"
            ),
        )
        .select("*", F.explode("found").alias("percentile_no", "metric_value"))
        .select(
            "platform",
            "month_start",
            "metric",
            "percentile_no",
            "value_count",
            "metric_value",
        )
    )


def estimate_frequent_words(
    tokenized_comments: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Return, per sentiment label, all words with a frequency of at least `min_share` and none below half of it.

    A frequent-items sketch with m counters has an error of at most 3.5 / m of the total word count. Here that is
    under a fifth of `min_share`, so a threshold of 0.75 * `min_share` satisfies both guarantees.
    """
    top_k = round(2 / min_share)
    max_items_tracked = round(20 / min_share)
    return (
        tokenized_comments.select("sentiment_label", F.explode("words").alias("word"))
        .groupBy("sentiment_label")
        .agg(
            F.count("*").alias("total_words"),
            F.expr(f"approx_top_k(word, {top_k}, {max_items_tracked})").alias("top"),
        )
        .select(
            "sentiment_label",
            F.inline("top").alias("word", "estimated_count"),
            "total_words",
        )
        .filter(F.col("estimated_count") >= 0.75 * min_share * F.col("total_words"))
    )


def _drop_null_commenter_or_time(comments: DataFrame) -> DataFrame:
    return comments.filter(
        F.col("commenter_id").isNotNull() & F.col("created_at").isNotNull()
    )


def _change_detection_aggs() -> list[Column]:
    return [
        F.count("*").alias("day_comments"),
        F.sum(F.hash("ingested_at")).alias("ingestion_checksum"),
    ]


def _commenter_sketch() -> Column:
    return F.hll_sketch_agg(F.xxhash64("commenter_id"), LOG2_REGISTERS).alias(
        "commenters"
    )


def _estimate_distinct_count(sketches: Column) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketches))
