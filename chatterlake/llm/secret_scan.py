"""Secret detection: broad regexes extract candidates from text, and a random forest filters out false positives.

The scan uses only row-level Spark SQL expressions, so it requires no shuffle.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatterlake.functions.columns import evaluate_once, let
from chatterlake.llm.columns import (
    count_characters,
    prefix_sums,
    text_or_empty,
    with_struct_fields,
)
from chatterlake.llm.forest import Forest, train_forest
from chatterlake.sources.scratch import materialize_measuring

REDACTED = "[REDACTED]"
# Number of context characters on each side of a candidate used for feature extraction.
CONTEXT_CHARS = 48

# API key prefixes of widely used services.
KEY_PREFIXES = (
    "AKIA",
    "ASIA",
    "AIza",
    "eyJ",
    "gho_",
    "ghp_",
    "glpat-",
    "hf_",
    "npm_",
    "sk-",
    "sk_live_",
    "xoxb-",
)
# Keywords that indicate a credential, and keywords that indicate a random-looking but harmless value.
CREDENTIAL_WORDS = (
    "auth",
    "bearer",
    "credential",
    "key",
    "passwd",
    "password",
    "pwd",
    "secret",
    "token",
)
HARMLESS_WORDS = (
    "base64",
    "checksum",
    "commit",
    "digest",
    "etag",
    "fingerprint",
    "hash",
    "integrity",
    "md5",
    "public",
    "request",
    "revision",
    "sha1",
    "sha256",
    "trace",
    "uuid",
)
# Words commonly found in identifiers and placeholders.
DICTIONARY = (
    "access",
    "account",
    "admin",
    "api",
    "app",
    "application",
    "build",
    "cache",
    "change",
    "class",
    "client",
    "code",
    "config",
    "connection",
    "content",
    "context",
    "controller",
    "create",
    "data",
    "database",
    "default",
    "demo",
    "dummy",
    "enter",
    "env",
    "environ",
    "error",
    "event",
    "example",
    "factory",
    "fake",
    "false",
    "field",
    "file",
    "from",
    "get",
    "goes",
    "handler",
    "header",
    "here",
    "hidden",
    "image",
    "index",
    "input",
    "insert",
    "item",
    "key",
    "list",
    "load",
    "local",
    "main",
    "manager",
    "message",
    "model",
    "name",
    "none",
    "null",
    "object",
    "optional",
    "page",
    "password",
    "path",
    "placeholder",
    "private",
    "process",
    "project",
    "provider",
    "read",
    "redacted",
    "replace",
    "request",
    "required",
    "response",
    "sample",
    "secret",
    "self",
    "server",
    "service",
    "session",
    "set",
    "settings",
    "source",
    "string",
    "test",
    "this",
    "token",
    "true",
    "type",
    "update",
    "user",
    "value",
    "version",
    "with",
    "your",
)

_ASSIGNMENT = r"""[:=] ?["']?"""
_CANDIDATE_PATTERNS = (
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s\\]*+-----END [A-Z ]{0,20}PRIVATE KEY-----",
    rf"""(?<={_ASSIGNMENT})(?<=(?i:{"|".join(CREDENTIAL_WORDS)})["']? ?{_ASSIGNMENT})[^\s"',;]{{6,}}+""",
    r"(?<=:)(?<=://[^\s/:@]{1,40}:)[^\s/@]{4,}+(?=@)",
    r"(?<![\w+/-])(?=[\w+/-]{16})(?=[\w+/-]{20}|[A-Za-z_+/-]*+\d)[\w+/-]++(?:\.[\w-]{16,}+){0,2}={0,2}",
)
# Matches a private key, a value assigned to a credential keyword, a URL password, or any long run of key characters.
CANDIDATE_REGEX = f"(?<![A-Za-z0-9])(?:{'|'.join(_CANDIDATE_PATTERNS)})"


def train_secret_model(
    findings: DataFrame,
    max_rows: int = 50_000,
    num_trees: int = 25,
    max_depth: int = 10,
) -> Forest:
    """Train a random forest on a random sample of at most `max_rows` distinct labelled findings.

    Each finding has a `value`, the text `before` and `after` it, its document's `path`, and an `is_secret` label.
    Unlabelled findings are skipped and other nulls are treated as empty strings. Raises `ValueError` if no labelled
    findings remain.
    """
    text_columns = [
        text_or_empty(name).alias(name) for name in ("value", "before", "after", "path")
    ]
    labelled = (
        findings.select(
            *text_columns, F.col("is_secret").cast("boolean").alias("label")
        )
        .dropna()
        .distinct()
    )
    features = _build_features(
        F.col("value"), F.col("before"), F.col("after"), F.col("path")
    )
    sample = labelled.orderBy(F.xxhash64(*labelled.columns)).limit(max_rows)
    examples, metrics = materialize_measuring(
        sample.select(features.alias("features"), "label"),
        F.count("*").alias("examples"),
    )
    if not metrics["examples"]:
        raise ValueError("There are no labelled findings to learn from.")
    return train_forest(examples, num_trees, max_depth)


def scan_secrets(
    documents: DataFrame,
    model: Forest,
    threshold: float = 0.5,
    *,
    text: str = "text",
    path: str | None = "source",
) -> DataFrame:
    """Add each document's `findings` and a `redacted` copy of its text with every secret replaced by `REDACTED`.

    Each candidate produces one finding: its zero-based character offset `start`, its `length`, the model's `score`,
    and `is_secret`, which is true if the score is at least `threshold`. Findings do not include the secret value.
    `path` optionally names the column containing the document's source path.

    Null text has no findings and stays null; a null path is treated as empty. Texts are never truncated.
    All rows, including duplicates, retain their other columns; the two new columns overwrite any with the same
    names. Empty input returns an empty result.
    """
    content = F.col(text).cast("string")
    source_path = text_or_empty(path) if path else F.lit("")

    def process_candidates(values: Column) -> Column:
        gaps = F.when(F.size(values) > 0, F.split(content, CANDIDATE_REGEX)).otherwise(
            F.array(content)
        )
        return let(
            gaps,
            lambda gaps: let(
                score_candidates(values, gaps),
                lambda scores: build_result(values, gaps, scores),
            ),
        )

    def score_candidates(values: Column, gaps: Column) -> Column:
        def score_candidate(value: Column, i: Column) -> Column:
            before = F.concat_ws("", F.get(values, i - 1), F.get(gaps, i))
            return model.probability(
                _build_features(value, before, F.get(gaps, i + 1), source_path)
            )

        return F.transform(values, score_candidate)

    def build_result(values: Column, gaps: Column, scores: Column) -> Column:
        def build_finding(end: Column, i: Column) -> Column:
            length = F.length(F.get(values, i))
            score = F.get(scores, i)
            fields = {
                "start": end - length,
                "length": length,
                "score": score,
                "is_secret": score >= threshold,
            }
            return F.struct(*[field.alias(name) for name, field in fields.items()])

        def redact_segment(gap: Column, i: Column) -> Column:
            return F.concat_ws(
                "",
                gap,
                F.when(F.get(scores, i) >= threshold, REDACTED).otherwise(
                    F.get(values, i)
                ),
            )

        ends = prefix_sums(
            F.transform(
                values, lambda value, i: F.length(F.get(gaps, i)) + F.length(value)
            )
        )
        redacted = F.when(
            F.size(values) > 0, F.array_join(F.transform(gaps, redact_segment), "")
        ).otherwise(content)
        return F.struct(
            F.transform(ends, build_finding).alias("findings"),
            redacted.alias("redacted"),
        )

    candidates = F.regexp_extract_all(text_or_empty(text), F.lit(CANDIDATE_REGEX), 0)
    return with_struct_fields(
        documents, evaluate_once(let(candidates, process_candidates))
    )


def get_findings_for_review(
    scanned: DataFrame, *, text: str = "text", path: str | None = "source"
) -> DataFrame:
    """Convert `scan_secrets` findings to the input schema of `train_secret_model` for manual review of `is_secret`.

    The returned rows contain unredacted secrets.
    """
    source_path = text_or_empty(path) if path else F.lit("")
    findings = scanned.select(
        F.col(text).alias("text"), source_path.alias("path"), F.inline("findings")
    )
    start = F.col("start").cast("int")
    length = F.col("length")
    before_length = F.least(start, F.lit(CONTEXT_CHARS))
    return findings.select(
        F.substring("text", start + 1, length).alias("value"),
        F.substring("text", start - before_length + 1, before_length).alias("before"),
        F.substring("text", start + length + 1, CONTEXT_CHARS).alias("after"),
        "path",
        "score",
        "is_secret",
    )


def _build_features(
    value: Column, before: Column, after: Column, path: Column
) -> Column:
    def any_of(words: Iterable[str]) -> str:
        return f"(?i:{'|'.join(sorted(words, key=len, reverse=True))})"

    def build_feature_vector(context: Column) -> Column:
        left_context = context[0]
        right_context = context[1]
        length = F.greatest(F.length(value), F.lit(1))
        features = [
            length,
            # Character transitions and character class ratios.
            F.regexp_count(value, F.lit("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+")) / length,
            F.regexp_count(value, F.lit(r"(.)(?=\1)")) / length,
            *[
                count_characters(value, char_class) / length
                for char_class in ("0-9", "A-Z", "0-9A-Fa-f-", "^A-Za-z0-9")
            ],
            value.rlike(f"^(?:{'|'.join(KEY_PREFIXES)}|-----BEGIN)"),
            # Dictionary coverage.
            1 - F.length(F.regexp_replace(value, any_of(DICTIONARY), "")) / length,
            # Path features.
            path.rlike(
                r"(?i)(?<![a-z])(?:docs?|examples?|fixtures?|mocks?|readme|samples?|tests?)(?![a-z])"
            ),
            path.rlike(r"(?i)\.(?:css|lock|map|sum|svg)$"),
            # Context features.
            left_context.rlike(
                rf"{any_of(CREDENTIAL_WORDS)}[\w-]{{0,6}}\W{{0,5}}\z|://[^\s/:@]+:\z"
            ),
            F.concat_ws(" ", left_context, right_context).rlike(
                any_of(CREDENTIAL_WORDS)
            ),
            left_context.rlike(rf"{any_of(HARMLESS_WORDS)}[\w-]{{0,6}}\W{{0,5}}\z"),
            left_context.rlike(rf"{_ASSIGNMENT}\z"),
            left_context.rlike(r"https?://\S*\z") & ~right_context.startswith("@"),
        ]
        return F.array(*[feature.cast("double") for feature in features])

    return let(
        F.array(
            F.right(before, F.lit(CONTEXT_CHARS)), F.left(after, F.lit(CONTEXT_CHARS))
        ),
        build_feature_vector,
    )
