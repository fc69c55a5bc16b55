"""Score comments with a custom text model or a client for a hosted model."""

import math
import re
import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import replace
from pkgutil import resolve_name

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlake.operators.joins import MAX_BROADCAST_KEYS, skew_join
from chatterlake.operators.merge import semi_join_keys
from chatterlake.scoring.scores import Scorer
from chatterlake.sources.scratch import materialize_measuring
from chatterlake.sources.table import Table
from chatterlake.sources.warehouse import SILVER, TableSpec, Warehouse

# Returns one score between -1 and 1 for each text in a batch.
TextModel = Callable[[list[str]], Sequence[float]]

MODEL_PREDICTIONS = TableSpec(SILVER, "model_answers", key=("text_hash",))

TEXT_MODEL_SETTING = "spark.chatterlake.textModel"


def make_text_model_scorer(
    warehouse: Warehouse, model: Callable[[], TextModel] | str | None = None
) -> Scorer:
    """Create a scorer with `make_external_scorer`, caching predictions in a warehouse table named after the loader.

    `model` is the model loader or its import path as `package.module:function`. It defaults to the session's
    `TEXT_MODEL_SETTING`, falling back to the example emoji model if that is unset.
    """
    model = (
        model
        or warehouse.spark.conf.get(TEXT_MODEL_SETTING, None)
        or emoji_model_loader()
    )
    load_model = resolve_name(model) if isinstance(model, str) else model
    table_name = "_".join(
        re.findall(
            r"\w+",
            f"{MODEL_PREDICTIONS.name} {load_model.__module__} {load_model.__qualname__}",
        )
    )
    return make_external_scorer(
        load_model, warehouse.table(replace(MODEL_PREDICTIONS, name=table_name))
    )


def make_external_scorer(
    load_model: Callable[[], TextModel],
    cache_table: Table,
    batch_size: int = 256,
    tasks: int | None = None,
    attempts: int = 3,
    retry_seconds: float = 1.0,
    texts_per_task: int = 10_000,
) -> Scorer:
    """Create a scorer that runs inference once per distinct text, since each model call may cost money.

    Predictions are written to `cache_table` (one table per model) before use, so duplicate texts, later runs and
    reruns all reuse them. They are written in chunks of `tasks` tasks (one per core by default) with about
    `texts_per_task` texts each, so a failure wastes at most one chunk of calls. `load_model` runs on the executors,
    once per task. A call that raises `OSError`, such as a network error, is tried up to `attempts` times with
    exponential backoff. Unlike other scorers, this one executes eagerly.
    """

    def predict_with_retry(model: TextModel, texts: list[str]) -> np.ndarray:
        for attempt in range(1, attempts + 1):
            try:
                scores = np.asarray(model(texts), dtype=float)
                break
            except OSError:
                if attempt == attempts:
                    raise
                time.sleep(retry_seconds * 2 ** (attempt - 1))
        if scores.shape != (len(texts),) or not np.all(np.abs(scores) <= 1):
            raise ValueError(
                "The model must give one score between -1 and 1 for each text."
            )
        return scores

    def predict_partition(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = load_model()
        for frame in frames:
            texts = frame["comment_text"].tolist()
            scores = [
                predict_with_retry(model, texts[start : start + batch_size])
                for start in range(0, len(texts), batch_size)
            ]
            yield pd.DataFrame(
                {
                    "text_hash": frame["text_hash"],
                    "sentiment_score": np.concatenate(scores),
                }
            )

    def score(comments: DataFrame) -> DataFrame:
        # The hash is longer than most texts and does not compress, so recompute it where needed instead of storing it.
        text_hash = F.sha2("comment_text", 256).alias("text_hash")
        materialized_comments, input_metrics = materialize_measuring(
            comments, F.approx_count_distinct("comment_text").alias("texts")
        )
        distinct_texts = materialized_comments.select("comment_text").distinct()

        def join_predictions(df: DataFrame, how: str) -> DataFrame:
            predictions = cache_table.read()
            if input_metrics["texts"] <= MAX_BROADCAST_KEYS:
                predictions = semi_join_keys(
                    predictions,
                    distinct_texts.select(text_hash),
                    cache_table.key,
                    input_metrics["texts"],
                )
            predictions = predictions.select(
                F.unhex("text_hash").alias("_digest"), "sentiment_score"
            )
            return skew_join(
                df.withColumn("_digest", F.unhex(text_hash)),
                predictions,
                "_digest",
                how,
            ).drop("_digest")

        uncached_texts = (
            join_predictions(distinct_texts, "left_anti")
            if cache_table.exists()
            else distinct_texts
        )
        # Each chunk is a hash range, so sorting by hash prefix enables data skipping when a chunk is scanned.
        texts_with_hash_prefix = uncached_texts.withColumn(
            "place", F.conv(F.substring(text_hash, 1, 7), 16, 10).cast("int")
        )
        pending_texts, pending_metrics = materialize_measuring(
            texts_with_hash_prefix.sort("place"), F.count("*").alias("texts")
        )
        num_partitions = tasks or comments.sparkSession.sparkContext.defaultParallelism
        num_chunks = max(
            math.ceil(pending_metrics["texts"] / (num_partitions * texts_per_task)),
            0 if cache_table.exists() else 1,
        )
        for chunk_index in range(num_chunks):
            lower_bound = 16**7 * chunk_index // num_chunks
            upper_bound = 16**7 * (chunk_index + 1) // num_chunks
            chunk = pending_texts.where(
                (F.col("place") >= lower_bound) & (F.col("place") < upper_bound)
            ).select("comment_text")
            repartitioned_chunk = chunk.repartition(
                num_partitions, "comment_text"
            ).select(text_hash, "comment_text")
            cache_table.append(
                repartitioned_chunk.mapInPandas(
                    predict_partition, "text_hash string, sentiment_score double"
                )
            )
        return join_predictions(materialized_comments, "inner").select(
            *comments.columns, "sentiment_score"
        )

    return score


def emoji_model_loader() -> Callable[[], TextModel]:
    """Return the loader for a small example model that scores only emoji and is therefore language-independent."""
    positive_emoji = "😀😁😂😊😍🥰😘👍👏🙌🔥✨❤💖💯🎉"
    negative_emoji = "😠😡😤😞😢😭🙄🤦🤮👎💔💩"

    def score(text: str) -> float:
        positive_count = sum(map(text.count, positive_emoji))
        negative_count = sum(map(text.count, negative_emoji))
        return (positive_count - negative_count) / (positive_count + negative_count + 1)

    return lambda: lambda texts: [score(text) for text in texts]
