"""Exact medians of groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatterlake.operators.joins import broadcast_if_few_rows, skew_join
from chatterlake.sources.scratch import materialize_measuring

ACCURACY = 20_000

_QUANTILE_STEPS = 1_000
# New bounds span only a few quantile steps, so they enclose less than this fraction of the previous interval's values.
_SHRINK_FACTOR = 0.01


def exact_median(
    df: DataFrame,
    key_cols: Sequence[str],
    value_col: str,
    output_col: str,
    accuracy: int = ACCURACY,
) -> DataFrame:
    """Return the exact median of the non-null values for each non-null key. `df` is read several times.

    Spark's `median` holds every distinct value of a group in one task. To avoid this, a quantile sketch first finds
    bounds guaranteed to contain the median, and values are clamped to those bounds, which leaves the median
    unchanged. The bounds are narrowed until no interval contains more than about `accuracy` values.
    """
    values = df.select(*key_cols, value_col).filter(F.col(value_col).isNotNull())
    null_bound = F.lit(None).cast(values.schema[value_col].dataType)
    with_bounds = values.withColumns({"_low": null_bound, "_high": null_bound})
    while True:
        bounds, metrics = materialize_measuring(
            _narrow_bounds(with_bounds, key_cols, F.col(value_col), accuracy),
            F.count("*").alias("groups"),
            F.max("_inside").alias("inside"),
        )
        with_bounds = skew_join(
            values, broadcast_if_few_rows(bounds, metrics["groups"]), key_cols, "left"
        )
        if (metrics["inside"] or 0) * _SHRINK_FACTOR <= accuracy:
            return with_bounds.groupBy(*key_cols).agg(
                F.median(F.least(F.greatest(value_col, "_low"), "_high")).alias(
                    output_col
                )
            )


def _narrow_bounds(
    with_bounds: DataFrame, key_cols: Sequence[str], value: Column, accuracy: int
) -> DataFrame:
    """Return tighter `_low` and `_high` bounds for each large group. `_inside` counts values within the old bounds."""
    is_below = (value <= F.col("_low")).eqNullSafe(True)
    is_above = (value >= F.col("_high")).eqNullSafe(True)
    value_in_bounds = F.when(~is_below & ~is_above, value)
    probabilities = F.expr(
        "array({})".format(
            ", ".join(
                f"{step / _QUANTILE_STEPS}D" for step in range(_QUANTILE_STEPS + 1)
            )
        )
    )
    group_stats = with_bounds.groupBy(*key_cols, "_low", "_high").agg(
        F.count("*").alias("_size"),
        F.count_if(is_below).alias("_below"),
        F.count(value_in_bounds).alias("_inside"),
        F.percentile_approx(value_in_bounds, probabilities, 10 * _QUANTILE_STEPS).alias(
            "_steps"
        ),
    )

    def get_quantile_index(offset: int) -> Column:
        """Return the quantile index, rounded down, of the value `offset` ranks from the median."""
        return F.floor(
            F.try_divide(F.col("_size") / 2 + offset - F.col("_below"), "_inside")
            * _QUANTILE_STEPS
        )

    def get_quantile(index: Column, min_index: int, max_index: int) -> Column:
        return F.get(
            "_steps",
            F.least(F.greatest(index, F.lit(min_index)), F.lit(max_index)).cast("int"),
        )

    return group_stats.filter(F.col("_size") > accuracy).select(
        *key_cols,
        F.coalesce(
            get_quantile(get_quantile_index(-2) - 1, -1, _QUANTILE_STEPS), "_low"
        ).alias("_low"),
        F.coalesce(
            get_quantile(get_quantile_index(2) + 2, 0, _QUANTILE_STEPS + 1), "_high"
        ).alias("_high"),
        "_inside",
    )
