"""Consecutive row numbering for low-cardinality or skewed keys."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatterlake.operators.joins import shuffle_join


def null_key_salt(key: str) -> Column:
    """Return a unique salt for each row with a null `key`, to avoid hash skew. Materialize it before use."""
    return F.when(F.col(key).isNull(), F.monotonically_increasing_id())


def number_within(
    df: DataFrame, row_count: int, key: str, id_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Number the rows of each `key` from 0, in a pseudo-random order determined only by `id_cols` and `row_count`.

    The input is read twice and hashed into sqrt(`row_count`) buckets. Rows are numbered within each bucket, then
    offset by the number of rows in the key's earlier buckets. No window partition therefore holds more than about
    sqrt(`row_count`) rows, even if all rows share one key.
    """
    bucketed_df = df.withColumn(
        "bucket", F.pmod(F.xxhash64(*id_cols), F.lit(math.isqrt(row_count) + 1))
    )
    bucket_offset = F.sum("count").over(
        Window.partitionBy(key).orderBy("bucket")
    ) - F.col("count")
    offsets_df = (
        bucketed_df.groupBy(key, "bucket")
        .count()
        .select(key, "bucket", bucket_offset.alias("before"))
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy(key, "bucket").orderBy(*id_cols)
    )
    row_number = F.col("before") + rank_in_bucket - 1
    return shuffle_join(bucketed_df, offsets_df, [key, "bucket"]).select(
        *df.columns, row_number.alias(output_col)
    )
