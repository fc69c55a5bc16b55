"""Segment commenters by activity, popularity and sentiment."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlake.functions.sentiment import count_labels
from chatterlake.sources.scratch import materialize, materialize_measuring

_COUNTS = ("comment_count", "post_count", "total_likes")
_PROFILE = (*_COUNTS, "net_sentiment")


def build_commenter_profiles(comments: DataFrame) -> DataFrame:
    """Aggregate comment count, distinct post count, total likes and net sentiment for each known commenter."""
    return (
        comments.filter(F.col("commenter_id").isNotNull())
        .groupBy("commenter_user_key")
        .agg(
            F.count("*").alias("comment_count"),
            F.count_distinct("post_key").alias("post_count"),
            F.sum(F.greatest("like_count", F.lit(0))).alias("total_likes"),
            *count_labels(["positive", "negative"]),
        )
        .withColumn(
            "net_sentiment",
            (F.col("positive_count") - F.col("negative_count"))
            / F.col("comment_count"),
        )
        .select("commenter_user_key", *_PROFILE)
    )


def cluster_profiles(
    profiles: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Add `segment_no` by running k-means on the standardized profiles, with log-scaled counts.

    Most profiles are duplicates, so the model is fit on distinct profiles weighted by frequency.
    Segments are numbered from the least to the most active.
    """
    features = {
        **{name: F.log1p(name) for name in _COUNTS},
        "net_sentiment": F.col("net_sentiment"),
    }
    materialized, stats = materialize_measuring(
        profiles,
        *[F.avg(value).alias(f"mean_{name}") for name, value in features.items()],
        *[
            F.stddev_pop(value).alias(f"spread_{name}")
            for name, value in features.items()
        ],
    )
    if not any(stats[f"spread_{name}"] for name in features):
        return materialized.withColumn("segment_no", F.lit(0))
    standardized = [
        (value - stats[f"mean_{n}"]) / (stats[f"spread_{n}"] or 1.0)
        for n, value in features.items()
    ]
    vector = array_to_vector(F.array(*standardized))
    distinct_profiles = materialize(materialized.groupBy(*_PROFILE).count()).withColumn(
        "features", vector
    )
    model = KMeans(k=num_segments, weightCol="count", seed=seed, tol=1e-2).fit(
        distinct_profiles
    )
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_by_cluster = F.lit(
        [sorted(centroids).index(centroid) for centroid in centroids]
    )
    clustered = model.transform(materialized.withColumn("features", vector))
    return clustered.select(
        *profiles.columns, F.get(segment_by_cluster, "prediction").alias("segment_no")
    )
