import random
import re
from collections import Counter

from pyspark.sql import functions as F

from chatterlake.llm import queries
from chatterlake.llm.quality import (
    RULES,
    RuleEstimate,
    Rule,
    apply_cascade,
    plan_cascade,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    documents,
    get_physical_plan,
    prose,
    with_clashing_columns,
)


def make_ordered_estimates(rules) -> list[RuleEstimate]:
    return [RuleEstimate(rule, 0, 0) for rule in rules]


def brute_force(text: str) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_quality_metrics_match_brute_force(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "a ", "b ", "b ", "A\n", "\n", "#|\r\n", "🙂 \t"]
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 6,
        prose(rng, 10_000) * 2,
        *("".join(rng.choices(fragments, k=60)) for _ in range(200)),
    ]
    corpus = with_clashing_columns(
        documents(spark, [(None, text) for text in texts + EDGE_CASE_TEXTS])
    )
    cascade = plan_cascade(corpus, report=queries.QUALITY_REPORT)
    rows = (
        apply_cascade(corpus, cascade, queries.QUALITY_REPORT)
        .select(*queries.QUALITY_REPORT)
        .collect()
    )
    assert rows == [brute_force(text or "") for text in texts + EDGE_CASE_TEXTS]


def test_each_rule_rejects_its_target_defect_regardless_of_order(spark):
    # Deliberately corrupted variants of one synthetic text.
    words = prose(random.Random(2), 12).split()
    texts = {
        None: " ".join(words),
        "too_short": " ".join(words[:9]),
        "repetitive": " ".join(words + words[:20]),
        "symbols": " | ".join(words),
        "duplicate_lines": "\nmenu\n".join(
            " ".join(words[i : i + 9]) for i in range(0, len(words), 9)
        ),
        "teaser_lines": "...\n".join(
            " ".join(words[i : i + 9]) for i in range(0, len(words), 9)
        ),
        "word_length": " ".join(word * 9 for word in words),
        "shouting": " ".join(words).upper(),
        "few_letters": " ".join(
            f"{word} {1_000_000 + i}" for i, word in enumerate(words)
        ),
        "placeholder": " ".join([*words, "Lorem ipsum"]),
    }
    corpus = documents(spark, enumerate(texts.values()))
    for rules in (RULES, RULES[::-1]):
        rows = (
            apply_cascade(corpus, make_ordered_estimates(rules))
            .select("failed_rule", "kept")
            .collect()
        )
        assert rows == [(name, name is None) for name in texts]


def test_rules_are_ordered_by_marginal_rejection_per_cost(spark):
    def make_expensive(predicate):
        return lambda m: (
            F.length(F.sha2(F.repeat(m.text, 50_000), 512)) > 0
        ) & predicate(m)

    rules = [
        Rule("slow", make_expensive(lambda m: m.text.rlike("[0-6]$"))),
        Rule("idle", lambda m: m.text.rlike("x")),
        Rule("quick", lambda m: m.text.rlike("[0-4]$")),
    ]
    cascade = plan_cascade(
        spark.range(500).select(F.col("id").cast("string").alias("text")), rules
    )
    assert [(step.rule.name, step.rejection) for step in cascade] == [
        ("quick", 0.5),
        ("slow", 0.4),
        ("idle", 0),
    ]


def test_cascade_short_circuits_after_first_failed_rule(spark):
    rules = [
        Rule("first", lambda m: m["n_words"] > 0),
        Rule("trap", lambda m: F.raise_error(m.text).isNull()),
    ]
    assert (
        apply_cascade(documents(spark, [(0, "word")]), make_ordered_estimates(rules))
        .first()
        .failed_rule
        == "first"
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    assert apply_cascade(empty_df, plan_cascade(empty_df)).collect() == []


def test_query_matches_reference_sql_and_labels(spark, sample_inputs):
    result = queries.quality_rules(spark, sample_inputs)
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(result))
    assert_matches_sql(result, sample_inputs, "quality_measures")
    rows = result.join(
        queries.read_table(spark, sample_inputs, "labels"), "doc_id"
    ).collect()
    assert not any(row.kept and row.base_failed for row in rows)
    label_matches = [
        row.kept == bool(row.quality) for row in rows if not row.base_failed
    ]
    assert sum(label_matches) >= 0.98 * len(label_matches)
