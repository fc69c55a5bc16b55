"""General helpers for building column expressions."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Evaluate an expensive expression once per row, regardless of how it is used downstream.

    Catalyst inlines a column's expression into every filter that references it, which would repeat a JSON parse
    or a text scan. It does not inline through a generator, so this explodes a single-element array. Use the
    result as a top-level expression in `select` or `withColumn`.
    """
    return F.explode(F.array(expr))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`, which may reference it multiple times."""
    return F.transform(F.array(value), body)[0]


def first_non_empty(*candidates: Column, default: str) -> Column:
    """Return the first candidate that is neither null nor empty, falling back to `default`."""
    return F.coalesce(
        *[F.nullif(candidate, F.lit("")) for candidate in candidates], F.lit(default)
    )


def switch(selector: Column, cases: Mapping[str, Column]) -> Column:
    """Return the case whose key equals `selector`, or null if no key matches."""
    return F.coalesce(*[F.when(selector == key, expr) for key, expr in cases.items()])


def unpivot_columns(
    columns: Mapping[str, Column | str], name_col: str, value_col: str
) -> Column:
    """Return a generator column that unpivots `columns` into one (`name_col`, `value_col`) row per entry."""
    return F.explode(
        F.create_map(
            *[expr for key, col in columns.items() for expr in (F.lit(key), col)]
        )
    ).alias(name_col, value_col)


def percent(numerator: Column, denominator: Column) -> Column:
    """Return `numerator` as a percentage of `denominator`, or null if `denominator` is not positive."""
    return F.when(denominator > 0, numerator * 100.0 / denominator)
