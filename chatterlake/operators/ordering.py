"""Skew-tolerant alternatives to ordered windows, which would process a hot key in a single task.

Rows are range-partitioned into slices of roughly equal size, one per shuffle partition, and windows run within
each slice. Values needed across slice boundaries come from one summary row per key and slice.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatterlake.operators.joins import shuffle_join
from chatterlake.sources.scratch import materialize


def with_adjacent_rows(
    df: DataFrame, key_col: str, order_col: str, value_cols: Sequence[str] = ()
) -> DataFrame:
    """Add each row's 1-based `position` within its key, along with its `previous` and `next` rows.

    Adjacent rows are structs of `order_col` and `value_cols`. (`key_col`, `order_col`) must be non-null and unique.
    """
    sliced = _assign_range_slices(df, key_col, order_col)
    row_struct = F.struct(order_col, *value_cols)
    cross_slice_window = Window.partitionBy(key_col).orderBy("_slice")
    slice_boundaries = (
        sliced.groupBy(key_col, "_slice")
        .agg(
            F.count("*").alias("size"),
            F.min(row_struct).alias("first"),
            F.max(row_struct).alias("last"),
        )
        .select(
            key_col,
            "_slice",
            (F.sum("size").over(cross_slice_window) - F.col("size")).alias("_offset"),
            F.lag("last").over(cross_slice_window).alias("_before"),
            F.lead("first").over(cross_slice_window).alias("_after"),
        )
    )
    slice_window = Window.partitionBy(key_col, "_slice").orderBy(order_col)
    return shuffle_join(sliced, slice_boundaries, [key_col, "_slice"]).select(
        *df.columns,
        (F.col("_offset") + F.row_number().over(slice_window)).alias("position"),
        F.coalesce(F.lag(row_struct).over(slice_window), "_before").alias("previous"),
        F.coalesce(F.lead(row_struct).over(slice_window), "_after").alias("next"),
    )


def as_of_join(
    events: DataFrame,
    readings: DataFrame,
    key_col: str,
    event_time_col: str,
    reading_time_col: str,
) -> DataFrame:
    """Join each event to its key's latest reading at or before the event time, falling back to the earliest reading.

    Keys and times must be non-null, and readings unique by key and time. Events whose key has no readings get nulls.
    """
    value_cols = [
        column
        for column in readings.columns
        if column not in (key_col, reading_time_col)
    ]
    timeline = events.withColumn("_time", F.col(event_time_col)).unionByName(
        readings.select(
            key_col,
            F.col(reading_time_col).alias("_time"),
            F.struct(reading_time_col, *value_cols).alias("_reading"),
        ),
        allowMissingColumns=True,
    )
    is_event = F.col("_reading").isNull()
    # Readings sort before events with the same timestamp. The hash lets tied events be split across slices.
    sliced = _assign_range_slices(
        timeline, key_col, "_time", is_event, F.xxhash64(*events.columns)
    )

    key_window = Window.partitionBy(key_col)
    prior_slices_window = key_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    fallback_reading = F.coalesce(
        F.max("last").over(prior_slices_window), F.min("first").over(key_window)
    )
    slice_fallbacks = (
        sliced.groupBy(key_col, "_slice")
        .agg(F.min("_reading").alias("first"), F.max("_reading").alias("last"))
        .select(key_col, "_slice", fallback_reading.alias("_carried"))
    )
    running_window = Window.partitionBy(key_col, "_slice").orderBy("_time")
    return (
        shuffle_join(sliced, slice_fallbacks, [key_col, "_slice"])
        .withColumn(
            "_match", F.coalesce(F.max("_reading").over(running_window), "_carried")
        )
        .filter(is_event)
        .select(*events.columns, "_match.*")
    )


def _assign_range_slices(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add `_slice`, the range partition ID. Range boundaries are randomly sampled, so the result is materialized."""
    return materialize(
        df.repartitionByRange(*order_by).withColumn("_slice", F.spark_partition_id())
    )
