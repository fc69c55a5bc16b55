"""Top-N selection per key.

Spark plans a filter on `row_number` as a window group limit on both sides of the shuffle. Each map task therefore
emits at most `n` rows per key, so a hot key does not overload a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows per key according to `order_by`, with their 1-based row number in `rank_col`."""
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key according to `order_by`."""
    return top_per_key(df, key_cols, order_by, 1, "_rank").drop("_rank")
