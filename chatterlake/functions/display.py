"""Text formatting for dashboard cards and tooltips."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING_PLACEHOLDER = "—"
ELLIPSIS = "…"


def format_compact_number(count: Column) -> Column:
    """Format a count as `1.5M`, `12.0K` or a plain integer.

    The unit is chosen before rounding, so 999,999 becomes `1000.0K`.
    """

    def format_scaled(divisor: int, suffix: str) -> Column:
        return F.concat(
            F.round(count.cast("decimal(19,0)") / divisor, 1).cast("string"),
            F.lit(suffix),
        )

    return (
        F.when(count >= 1_000_000, format_scaled(1_000_000, "M"))
        .when(count >= 1_000, format_scaled(1_000, "K"))
        .otherwise(F.coalesce(count.cast("string"), F.lit(MISSING_PLACEHOLDER)))
    )


def teaser(text: Column, length: int) -> Column:
    """Return the first `length` characters, always followed by an ellipsis."""
    return F.concat_ws("", F.substring(text, 1, length), F.lit(ELLIPSIS))


def truncate_text(text: Column, length: int) -> Column:
    """Truncate text longer than `length` with an ellipsis. Null or empty text becomes a dash."""
    return (
        F.when(F.length(text) > length, teaser(text, length))
        .when(text != "", text)
        .otherwise(MISSING_PLACEHOLDER)
    )


def html_snippet(text: Column, length: int, *, escaped_breaks: bool = False) -> Column:
    """Return the first `length` characters on a single line, with angle brackets escaped.

    Null or empty text becomes a dash. With `escaped_breaks`, a literal backslash followed by `n` is also
    treated as a line break.
    """
    snippet = F.regexp_replace(
        F.substring(text, 1, length), r"\n|\\n" if escaped_breaks else r"\n", " "
    )
    escaped = F.regexp_replace(F.regexp_replace(snippet, "<", "&lt;"), ">", "&gt;")
    return F.when(text != "", escaped).otherwise(MISSING_PLACEHOLDER)


def platform_label() -> Column:
    return F.initcap("platform").alias("platform_label")
