"""URL allow and block rules, indexed by token so that each URL is only checked against candidate rules.

A pattern is a host followed by a path prefix, such as `example.org/news/`. It matches URLs on that host or any
subdomain whose path starts with the prefix. In either part, `*` is a wildcard and `^` matches any position that is
not inside a token. A token is a run of ASCII letters and digits.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatterlake.llm.columns import text_or_empty, unwrap_rows, wrap_rows
from chatterlake.operators.joins import broadcast_if_small, skew_join
from chatterlake.operators.ranking import first_per_key
from chatterlake.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_TOKEN = "[A-Za-z0-9]+"
# A pattern token appears as a complete token in every matching URL, unless it is next to a `*` or ends the path prefix.
_LITERAL_TOKEN = "(?<![A-Za-z0-9*])[A-Za-z0-9]++(?=[^*])"
# Added to every URL as the join key for patterns that have no literal token.
_CATCH_ALL_TOKEN = ""
_TOKEN_BOUNDARY = "(?:(?<![A-Za-z0-9])|(?![A-Za-z0-9]))"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, *, url: str = "url"
) -> DataFrame:
    """Add each URL's `host` and `path`, the pattern of its best matching `rule`, and the resulting `verdict`.

    `rules` has columns `pattern`, `verdict` and `priority`, and can be any size. Matching rules are ranked by highest
    priority, then longest pattern, then `BLOCK` first, then pattern in alphabetical order. If no rule matches,
    `rule` is null and `verdict` is `default`. Rules with a null pattern or verdict are ignored, and null priorities
    rank last.

    The host runs from the first `://` to the next `/`, `?` or `#`, with ASCII letters lowercased. The path runs from
    there to the next `?` or `#`. Both are empty if the URL is null or has no `://`. URLs are deduplicated for matching
    and never truncated. Input columns are preserved unless one of the four output columns overwrites them. Rows are
    shuffled, so drop unneeded columns first. Empty input returns an empty DataFrame.
    """
    host, path = (
        F.regexp_extract(text_or_empty(url), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    rows = wrap_rows(pages, host=_ascii_lower(host), path=path).withColumn(
        "address", F.concat("host", "path")
    )
    tokens = F.array_append(
        F.array_distinct(F.regexp_extract_all("address", F.lit(_TOKEN), 0)),
        _CATCH_ALL_TOKEN,
    )
    address_tokens = materialize(rows.select("address").distinct()).withColumn(
        "token", F.explode(tokens)
    )

    rule_index = broadcast_if_small(
        materialize(index_rules(rules, address_tokens.select("token")))
    )
    matches = skew_join(address_tokens, rule_index, "token").filter(
        F.regexp_like("address", "regex")
    )
    order_by = [
        F.desc_nulls_last("priority"),
        F.length("pattern").desc(),
        F.col("verdict") != BLOCK,
        "pattern",
    ]
    best_matches = first_per_key(
        matches.select("address", "pattern", "verdict", "priority"),
        ["address"],
        order_by,
    )
    classified = skew_join(rows, best_matches, "address", "left").withColumns(
        {"rule": F.col("pattern"), "verdict": F.coalesce("verdict", F.lit(default))}
    )
    return unwrap_rows(classified, "host", "path", "rule", "verdict")


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Add each rule's `regex` and its join key `token`, the literal token that is least frequent in `url_tokens`."""
    host = _ascii_lower(F.substring_index("pattern", "/", 1))
    path = F.substr("pattern", F.length(host) + 1)
    literals = F.regexp_extract_all(
        F.concat(host, F.lit("/"), path), F.lit(_LITERAL_TOKEN), 0
    )
    regex = _build_rule_regex(host, path)
    rule_tokens = (
        rules.select("pattern", "verdict", "priority")
        .dropna(subset=["pattern", "verdict"])
        .withColumn("token", F.explode_outer(literals))
        .fillna({"token": _CATCH_ALL_TOKEN})
    )
    with_counts = skew_join(
        rule_tokens, url_tokens.groupBy("token").count(), "token", "left"
    )
    order_by = [F.asc_nulls_first("count"), F.length("token").desc(), "token"]
    return (
        first_per_key(with_counts, ["pattern", "verdict", "priority"], order_by)
        .drop("count")
        .withColumn("regex", regex)
    )


def _build_rule_regex(host: Column, path: Column) -> Column:
    """Build a rule's regex, wrapping each segment between wildcards in an atomic group to limit backtracking.

    Each group takes its earliest match, which leaves the most input for later groups. Matching is therefore linear
    in the URL length, regardless of the number of wildcards.
    """
    return F.concat(
        F.lit(r"(?s)\A(?>[^/]*?(?<![^.])"),
        _wildcard_to_regex(host, ")(?>[^/]*?"),
        F.lit("(?![^/]))(?>"),
        _wildcard_to_regex(path, ")(?>.*?"),
        F.lit(")"),
    )


def _wildcard_to_regex(pattern: Column, wildcard_regex: str) -> Column:
    escaped = F.regexp_replace(pattern, r"[\p{Punct}&&[^*^]]", r"\\$0")
    return F.replace(
        F.replace(escaped, F.lit("^"), F.lit(_TOKEN_BOUNDARY)),
        F.lit("*"),
        F.lit(wildcard_regex),
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
