"""Operators for comparing and merging an incoming batch with a much larger target table.

A plain join would shuffle the whole target. Instead, only the batch's keys are joined to it: they are counted, and
broadcast if there are few enough. Batches are read more than once, so materialize them first. Key comparisons
are null-safe.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlake.operators.joins import broadcast_if_few_rows, shuffle_join


def semi_join_keys(
    df: DataFrame,
    keys_df: DataFrame,
    key_cols: Sequence[str],
    key_count: int | None = None,
) -> DataFrame:
    """Return rows whose key is in `keys_df`. Pass its row count or an upper bound as `key_count`, if known."""
    return _filter_by_keys(df, keys_df, key_cols, key_count, "left_semi")


def anti_join_keys(
    df: DataFrame,
    keys_df: DataFrame,
    key_cols: Sequence[str],
    key_count: int | None = None,
) -> DataFrame:
    """Return rows whose key is not in `keys_df`. Pass its row count or an upper bound as `key_count`, if known."""
    return _filter_by_keys(df, keys_df, key_cols, key_count, "left_anti")


def filter_new_rows(
    batch: DataFrame,
    target: DataFrame,
    key_cols: Sequence[str],
    row_count: int | None = None,
) -> DataFrame:
    """Return `batch` rows whose key is not in `target`. Pass the batch's `row_count` or an upper bound, if known."""
    row_count = batch.count() if row_count is None else row_count
    return anti_join_keys(
        batch,
        semi_join_keys(target.select(*key_cols), batch, key_cols, row_count).distinct(),
        key_cols,
        row_count,
    )


def filter_new_or_updated_rows(
    batch: DataFrame,
    target: DataFrame,
    key_cols: Sequence[str],
    version_cols: Sequence[str],
) -> DataFrame:
    """Return `batch` rows with a new key or with `version_cols` strictly greater than those in `target`.

    Keys must be non-null and unique on both sides. The added `replaces` column holds the existing row, if any.
    """
    existing = semi_join_keys(target, batch, key_cols).select(
        *key_cols, F.struct(*target.columns).alias("replaces")
    )
    existing_version = F.struct(*[f"replaces.{column}" for column in version_cols])
    is_newer = F.col("replaces").isNull() | (F.struct(*version_cols) > existing_version)
    return shuffle_join(batch, existing, key_cols, "left").filter(is_newer)


def apply_upsert(
    target: DataFrame, updates: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return `target` with `updates` upserted by key, projected to the columns of `updates`."""
    unchanged = anti_join_keys(target, updates, key_cols)
    return updates.unionByName(unchanged, allowMissingColumns=True).select(
        *updates.columns
    )


def diff_columns(target: DataFrame, model: DataFrame) -> tuple[list[str], list[str]]:
    """Return the columns added and removed in `model` relative to `target`."""
    old_cols, new_cols = target.columns, model.columns
    return [name for name in new_cols if name not in old_cols], [
        name for name in old_cols if name not in new_cols
    ]


def _filter_by_keys(
    df: DataFrame,
    keys_df: DataFrame,
    key_cols: Sequence[str],
    key_count: int | None,
    how: str,
) -> DataFrame:
    key_struct = f"struct({', '.join(key_cols)}) AS _key"
    lookup_keys = broadcast_if_few_rows(
        keys_df.selectExpr(key_struct),
        keys_df.count() if key_count is None else key_count,
    )
    return shuffle_join(df.selectExpr("*", key_struct), lookup_keys, "_key", how).drop(
        "_key"
    )
