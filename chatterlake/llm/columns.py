"""Column helpers that let operators pass through the caller's columns without name collisions."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatterlake.functions.columns import let


def text_or_empty(name: str) -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add each field of `struct` as a column, overwriting any column with the same name."""
    tmp_col = f"_{uuid.uuid4().hex}"
    rows = rows.withColumn(tmp_col, struct)
    return rows.withColumns(
        {name: F.col(tmp_col)[name] for name in rows.schema[tmp_col].dataType.names}
    ).drop(tmp_col)


def wrap_rows(rows: DataFrame, /, **extra_cols: Column) -> DataFrame:
    """Nest the input columns in a `row` struct to avoid name collisions, and add `extra_cols` alongside it."""
    return rows.select(
        F.struct("*").alias("row"),
        *[column.alias(name) for name, column in extra_cols.items()],
    )


def unwrap_rows(wrapped: DataFrame, *extra_cols: str) -> DataFrame:
    """Restore the input columns from the `row` struct and append `extra_cols`, replacing any with the same name."""
    input_cols = [
        name
        for name in wrapped.schema["row"].dataType.names
        if name.lower() not in extra_cols
    ]
    return wrapped.select(
        *[F.col("row")[name].alias(name) for name in input_cols], *extra_cols
    )


def prefix_sums(numbers: Column) -> Column:
    """Compute the inclusive prefix sums of an array in O(n log n), doubling the stride on each pass."""

    def scan_step(totals: Column, exponent: Column) -> Column:
        stride = F.pow(F.lit(2), exponent).cast("int")
        return F.transform(
            totals,
            lambda total, i: total + F.coalesce(F.get(totals, i - stride), F.lit(0)),
        )

    def scan(values: Column) -> Column:
        exponents = F.sequence(
            F.lit(0), F.log2(F.greatest(F.size(values), F.lit(1))).cast("int")
        )
        return F.aggregate(exponents, values, scan_step)

    return let(numbers.cast("array<bigint>"), scan)


def count_characters(text: Column, char_class: str) -> Column:
    """Count the characters of `text` that match `char_class`, a regex character class without its brackets."""
    return F.length(text) - F.length(F.regexp_replace(text, f"[{char_class}]+", ""))
