"""Join strategies for tables that both grow with data volume.

Spark estimates the size of parsed payloads from their compressed files, which can lead it to broadcast millions
of comments. These joins therefore shuffle unless the right side has been measured and is small enough to broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 64 * 1024 * 1024
MAX_BROADCAST_KEYS = 500_000


def shuffle_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join for inputs with few rows per key. A side already partitioned by the join key is not reshuffled."""
    return left.hint("merge").join(right, on if isinstance(on, str) else list(on), how)


def skew_join(
    facts: DataFrame, dimension: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join for skewed data, where one key, such as a viral post, may account for much of `facts`.

    Adaptive query execution splits a skewed partition across tasks, but only if both sides come directly from a
    shuffle and no downstream step relies on the join's partitioning. A dimension just deduplicated on the join
    key violates the first condition, and a subsequent `groupBy` the second. Also joining on a hash of the key
    forces dedicated shuffles, so both conditions always hold. It also lets the sort compare numbers, not strings.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    key_hash = f"xxhash64({', '.join(join_keys)}) AS _key_hash"
    left = facts.selectExpr("*", key_hash)
    right = dimension.selectExpr("*", key_hash)
    return shuffle_join(left, right, ["_key_hash", *join_keys], how).drop("_key_hash")


def fits_broadcast(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Return whether `df` fits in `max_bytes` as JSON. This triggers an extra scan, so materialize `df` first."""
    return (
        df.selectExpr("sum(octet_length(to_json(struct(*))))").first()[0] or 0
    ) <= max_bytes


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint to the materialized `df` if it fits in `max_bytes`; otherwise return it unchanged."""
    return F.broadcast(df) if fits_broadcast(df, max_bytes) else df


def broadcast_if_few_rows(df: DataFrame, row_count: int) -> DataFrame:
    """Like `broadcast_if_small`, but based on `row_count` (an upper bound). Use for narrow rows of keys and numbers."""
    return F.broadcast(df) if row_count <= MAX_BROADCAST_KEYS else df
