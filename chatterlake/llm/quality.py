"""Heuristic quality rules, run as a short-circuit cascade and implemented entirely as Spark SQL expressions."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from statistics import median

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatterlake.functions.columns import evaluate_once, let
from chatterlake.llm.columns import count_characters, text_or_empty, with_struct_fields

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
REPEAT_WINDOW = 5


def _extract_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def _extract_lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by any n-gram of `REPEAT_WINDOW` words that occurs more than once."""

    def hash_ngram(_: Column, i: Column) -> Column:
        return F.xxhash64(
            *[F.get(words, i + offset) for offset in range(REPEAT_WINDOW)]
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                F.get(sorted_ngrams, i - 1)["window"],
                F.get(sorted_ngrams, i + 1)["window"],
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        lengths = F.transform(
            starts,
            lambda start, i: F.least(
                F.get(starts, i + 1) - start, F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(lengths, F.lit(0), lambda acc, length: acc + length)

    def count_repeats(ngrams: Column) -> Column:
        entries = F.transform(
            ngrams, lambda ngram, i: F.struct(ngram.alias("window"), i.alias("start"))
        )
        return F.when(_count_duplicates(ngrams) == 0, 0).otherwise(
            let(let(F.sort_array(entries), find_duplicate_starts), count_covered_words)
        )

    return let(
        F.transform(F.slice(words, REPEAT_WINDOW, F.size(words)), hash_ngram),
        count_repeats,
    )


MEASURES: Mapping[str, Callable[[Column], Column]] = {
    "n_words": lambda text: F.size(_extract_words(text)),
    "word_chars": lambda text: F.length(
        F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")
    ),
    "n_symbols": lambda text: count_characters(text, r"#*$%&|<>"),
    "n_capitals": lambda text: count_characters(text, r"\p{Lu}"),
    "n_non_letters": lambda text: count_characters(text, r"^a-z\s\p{L}\p{M}"),
    "n_lines": lambda text: F.size(_extract_lines(text)),
    "n_dup_lines": lambda text: let(_extract_lines(text), _count_duplicates),
    "n_teaser_lines": lambda text: F.size(
        F.filter(_extract_lines(text), lambda s: s.endswith("...") | s.endswith("…"))
    ),
    "n_repeat_words": lambda text: let(_extract_words(text), _count_repeated_words),
}


class TextMeasures:
    """The input to a rule: the `text` and its `MEASURES` by name, computed only if the rule is evaluated."""

    def __init__(self, text: Column, precomputed: Sequence[str]):
        self.text = text
        self._ready = precomputed

    def __getitem__(self, name: str) -> Column:
        return (
            F.col(name)
            if name in self._ready
            else MEASURES[name](self.text).cast("bigint")
        )


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Callable[[TextMeasures], Column]


TOO_SHORT = Rule("too_short", lambda m: m["n_words"] < 10)
REPETITIVE = Rule("repetitive", lambda m: 100 * m["n_repeat_words"] > 20 * m["n_words"])

# Adapted from Rae et al. (2021) and Raffel et al. (2020), excluding the English-specific rules.
RULES = (
    TOO_SHORT,
    REPETITIVE,
    Rule("symbols", lambda m: 100 * m["n_symbols"] > 10 * m["n_words"]),
    Rule("duplicate_lines", lambda m: 100 * m["n_dup_lines"] > 30 * m["n_lines"]),
    Rule("teaser_lines", lambda m: 100 * m["n_teaser_lines"] > 30 * m["n_lines"]),
    Rule(
        "word_length",
        lambda m: ~F.try_divide(m["word_chars"], m["n_words"]).between(2, 15),
    ),
    Rule("shouting", lambda m: 100 * m["n_capitals"] > 40 * m["word_chars"]),
    Rule("few_letters", lambda m: 100 * m["n_non_letters"] > 50 * m["word_chars"]),
    Rule("placeholder", lambda m: m.text.rlike("(?i)lorem ipsum")),
)


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's median evaluation time per text, and its rejection rate among texts that pass the earlier rules."""

    rule: Rule
    nanoseconds: float
    rejection: float


def plan_cascade(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    report: Sequence[str] = (),
    sample_rows: int = 2_000,
    *,
    text: str = "text",
) -> list[RuleEstimate]:
    """Profile each rule on about `sample_rows` random rows and order the rules by rejections per unit of cost.

    Rules overlap, so each is chosen greedily by how many of the remaining rows it rejects. The measures in
    `report` are excluded from the cost, since `apply_cascade` computes them for every row anyway.
    """
    nano_time = F.java_method(F.lit("java.lang.System"), F.lit("nanoTime")).cast(
        "bigint"
    )

    def profile_rule(rule: Rule) -> Column:
        # Bind the text to a separate variable so Catalyst cannot share subexpressions between rules.
        is_rejected = let(
            text_or_empty(text),
            lambda bound_text: rule.rejects(TextMeasures(bound_text, report)),
        )
        return F.struct(
            nano_time.alias("began"),
            is_rejected.alias("rejects"),
            nano_time.alias("ended"),
        )

    sample = documents.select(text).sample(
        min(1.0, sample_rows / max(documents.count(), 1)), seed=0
    )
    rows = (
        _with_measures(sample, report, text)
        .select(*[profile_rule(rule) for rule in rules])
        .collect()
    )
    costs = [
        max(median([row[i].ended - row[i].began for row in rows] or [1]), 1)
        for i in range(len(rules))
    ]
    rejected = [
        {row_index for row_index, row in enumerate(rows) if row[i].rejects}
        for i in range(len(rules))
    ]

    remaining, pending_rules, cascade = (
        set(range(len(rows))),
        list(range(len(rules))),
        [],
    )
    while pending_rules:
        best = max(
            pending_rules,
            key=lambda i: (len(rejected[i] & remaining) / costs[i], -costs[i]),
        )
        cascade.append(
            RuleEstimate(
                rules[best],
                costs[best],
                len(rejected[best] & remaining) / max(len(remaining), 1),
            )
        )
        pending_rules.remove(best)
        remaining -= rejected[best]
    return cascade


def apply_cascade(
    documents: DataFrame,
    cascade: Sequence[RuleEstimate],
    report: Sequence[str] = (),
    *,
    text: str = "text",
) -> DataFrame:
    """Add the measures in `report`, `failed_rule` and `kept`, evaluating rules in order until one rejects the text.

    Only `failed_rule` depends on rule order; `kept` is true if the full text passes every rule. Null text is
    treated as empty, with all measures 0, and a rule that evaluates to null does not reject. All rows, including
    duplicates, retain their other columns; the new columns overwrite any with the same names. Empty input returns
    an empty result.
    """
    measures = TextMeasures(text_or_empty(text), report)
    failures = [F.when(step.rule.rejects(measures), step.rule.name) for step in cascade]
    first_failure = evaluate_once(F.coalesce(*failures, F.lit(None).cast("string")))
    evaluated = _with_measures(documents, report, text).withColumn(
        "failed_rule", first_failure
    )
    return evaluated.withColumn("kept", F.col("failed_rule").isNull())


def _with_measures(documents: DataFrame, names: Sequence[str], text: str) -> DataFrame:
    measures = TextMeasures(text_or_empty(text), ())
    fields = F.struct(*[measures[name].alias(name) for name in names])
    return with_struct_fields(documents, evaluate_once(fields)) if names else documents
