"""Forecast the expected likes of each post, so that overperforming posts can be identified.

The model predicts ln(1 + likes) as a ridge regression on features known at publish time, plus a per-author effect
(the shrunk mean residual). Author effects are joined as a table, so they scale with the number of authors.
"""

import logging
import math
from dataclasses import dataclass
from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatterlake.functions.text import hashtags
from chatterlake.operators.joins import skew_join
from chatterlake.sources.scratch import materialize_measuring
from chatterlake.vocabulary import TIKTOK

log = logging.getLogger(__name__)

# Shrink each author effect toward zero, as if the author had this many extra posts with a zero residual.
AUTHOR_PRIOR_POSTS = 2.0


@dataclass(frozen=True)
class ForecastErrors:
    """RMSE of ln(1 + likes) for the model and for a baseline that always predicts the training mean."""

    model: float | None
    baseline: float | None


def forecast_likes(
    posts: DataFrame, forecast_from: date
) -> tuple[DataFrame, ForecastErrors]:
    """Train on the rated posts before `forecast_from` and predict likes for posts on or after that date."""
    features = _build_features()
    is_train = F.col("past")
    target = F.col("target")
    examples, train_stats = materialize_measuring(
        posts.filter(F.col("like_count") >= 0).select(
            "post_key",
            "platform",
            "like_count",
            "author_user_key",
            (F.col("date_day") < forecast_from).alias("past"),
            F.log1p("like_count").alias("target"),
            *[
                F.coalesce(value.cast("double"), F.lit(0.0)).alias(name)
                for name, value in features.items()
            ],
        ),
        F.avg(F.when(is_train, target)).alias("mean"),
        F.min(F.when(is_train, target)).alias("min"),
        F.max(F.when(is_train, target)).alias("max"),
    )
    mean = train_stats["mean"] or 0.0
    if train_stats["min"] == train_stats["max"]:
        predictions = examples.withColumn("prediction", F.lit(mean))
    else:
        vectors = VectorAssembler(
            inputCols=list(features), outputCol="features"
        ).transform(examples)
        regression = LinearRegression(labelCol="target", regParam=0.01, solver="normal")
        predictions = regression.fit(vectors.filter(is_train)).transform(vectors)

    effect = F.sum(target - F.col("prediction")) / (F.count("*") + AUTHOR_PRIOR_POSTS)
    author_effects = (
        predictions.filter(is_train)
        .groupBy("author_user_key")
        .agg(effect.alias("effect"))
    )
    estimate = F.col("prediction") + F.coalesce("effect", F.lit(0.0))
    clipped_estimate = F.greatest(F.lit(0.0), F.least(estimate, F.lit(math.log(2**63))))
    forecast = skew_join(
        predictions.filter(~is_train), author_effects, "author_user_key", "left"
    ).select(
        "post_key",
        "platform",
        "like_count",
        F.expm1(clipped_estimate).alias("predicted_likes"),
    )

    def rmse(prediction: Column) -> Column:
        return F.sqrt(F.avg(F.pow(prediction - F.log1p("like_count"), 2)))

    result, errors = materialize_measuring(
        forecast,
        rmse(F.log1p("predicted_likes")).alias("model"),
        rmse(F.lit(mean)).alias("baseline"),
    )
    log.info(
        "Likes forecast: error %(model)s against %(baseline)s for the training mean",
        errors,
    )
    return result, ForecastErrors(**errors)


def _build_features() -> dict[str, Column]:
    on_tiktok = F.col("platform") == TIKTOK
    has_followers = F.col("author_followers") > 0
    log_followers = F.when(has_followers, F.log1p("author_followers"))
    hour_angle = F.hour("created_at") * (2 * math.pi / 24)
    return {
        "on_tiktok": on_tiktok,
        "has_followers": has_followers,
        "has_tiktok_followers": has_followers & on_tiktok,
        "log_followers": log_followers,
        "log_tiktok_followers": F.when(on_tiktok, log_followers),
        "is_video": F.col("post_type") == "GraphVideo",
        "is_carousel": F.col("carousel_slide_count") > 1,
        "is_paid": F.col("is_paid_partnership"),
        "log_caption_length": F.log1p(F.length("post_description")),
        "log_hashtags": F.log1p(F.array_size(hashtags("post_description"))),
        "hour_sine": F.sin(hour_angle),
        "hour_cosine": F.cos(hour_angle),
        "on_weekend": F.weekday("date_day") >= 5,
    }
