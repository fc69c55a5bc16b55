import random
import re

import numpy as np
import pyarrow as pa
import pytest

from chatterlake.llm import queries
from chatterlake.llm.decontamination import find_contamination, find_longest_matches
from chatterlake.llm.suffix_array import (
    INNER_WORDS,
    search_suffix_array,
    build_suffix_array,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    documents,
    get_physical_plan,
    table,
    with_clashing_columns,
)


def benchmark(spark, rows):
    return table(spark, {"item_id": pa.int64(), "text": pa.string()}, rows)


def tokenize(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def find_common_runs(document: list[bytes], item: list[bytes]):
    """Yield the document offset and match length in words for every pair of document and item offsets."""
    for start in range(len(document)):
        for item_start in range(len(item)):
            pairs = list(zip(document[start : start + len(item)], item[item_start:]))
            yield start, next(
                (i for i, (a, b) in enumerate(pairs) if a != b), len(pairs)
            )


def brute_force(text: str | None, items: list[tuple], window: int) -> tuple:
    words = tokenize(text)
    hits = set()
    ids = set()
    longest = 0
    for item_id, item in ((item_id, tokenize(item)) for item_id, item in items):
        for start, length in find_common_runs(words, item):
            if length >= min(window, len(item)):
                hits.update(range(start, start + length))
                ids.add(item_id)
                longest = max(longest, length)
    spans = list(
        zip(
            sorted(i for i in hits if i - 1 not in hits),
            sorted(i + 1 for i in hits if i + 1 not in hits),
        )
    )
    return (
        len(words),
        len(hits),
        spans,
        longest,
        sorted(map(str, ids - {None})),
        20 * len(hits) >= len(words) > 0,
    )


@pytest.fixture(scope="module")
def case() -> tuple[list[str | None], list[tuple]]:
    rng = random.Random(1)

    def random_text(max_words: int) -> str:
        return "".join(
            rng.choices(["a ", "A, ", "b_", "é\n", "c1 "], k=rng.randint(4, max_words))
        )

    items = [*enumerate(random_text(15) for _ in range(12))]
    items += [(20, "ONE"), (21, None), (22, "?"), (None, "漢字"), (23, "a " * 30)]
    texts = [random_text(60) + "x " + random_text(9) for _ in range(60)]
    texts += [*EDGE_CASE_TEXTS, "a " * 200, "one" + " x" * 19, "one" + " x" * 20]
    return texts, items + items[:2]


def test_suffixes_are_sorted():
    rng = np.random.default_rng(2)
    for size in (0, 1, 5, 300):
        words = np.append(rng.choice(3, size, p=[0.03, 0.9, 0.07]), 0)
        with_sentinels = [word or i - len(words) for i, word in enumerate(words)]
        assert build_suffix_array(words).tolist() == sorted(
            np.flatnonzero(words), key=lambda i: with_sentinels[i:]
        )


@pytest.mark.parametrize(
    "sizes", [{}, {"shard_bytes": 300, "block_bytes": 150}], ids=["whole", "in pieces"]
)
def test_contamination_matches_brute_force(spark, case, sizes):
    texts, items = case
    corpus_df = with_clashing_columns(
        documents(spark, [*enumerate(texts), (None, "one"), (3, "one")])
    )
    rows = find_contamination(
        corpus_df, with_clashing_columns(benchmark(spark, items)), window=6, **sizes
    ).collect()
    assert len(rows) == len(texts) + 2
    assert [row[-6:] for row in rows] == [
        brute_force(row.text, items, 6) for row in rows
    ]


@pytest.mark.parametrize("window", [13, INNER_WORDS + 1, 30])
def test_overlapping_excerpts_of_long_items_match_brute_force(spark, window):
    rng = random.Random(3)
    passages = [rng.choices("abc", k=60), rng.choices("abc", k=20) * 3]
    items = list(
        enumerate(map(" ".join, [*passages, passages[0][25:] + passages[1][:25]]))
    )

    def random_excerpt() -> str:
        return " ".join(
            rng.choice(items)[1].split()[rng.randrange(40) :][: rng.randint(10, 60)]
        )

    corpus_df = documents(
        spark, enumerate(f"{random_excerpt()} {random_excerpt()}" for _ in range(25))
    )
    rows = find_contamination(corpus_df, benchmark(spark, items), window).collect()
    assert [row[-6:] for row in rows] == [
        brute_force(row.text, items, window) for row in rows
    ]


def test_long_match_is_extended_only_from_its_first_offset():
    words = np.append(np.random.default_rng(4).integers(1, 50, 500), 0)
    match_starts = [
        matches.starts.tolist()
        for matches in search_suffix_array(words, build_suffix_array(words), words)
    ]
    assert match_starts[INNER_WORDS:] == [[0]] * (500 - INNER_WORDS)


def test_finds_longest_match_and_offsets_per_item(spark, case):
    texts, items = case
    corpus_df = documents(spark, enumerate(texts))
    matches = find_longest_matches(
        corpus_df, benchmark(spark, items), shard_bytes=300, block_bytes=250
    ).collect()
    matches_by_id = {row.item_id: row for row in matches}
    for item_id, item in (
        (item_id, tokenize(item)) for item_id, item in items if tokenize(item)
    ):
        row = matches_by_id[None if item_id is None else str(item_id)]
        assert row.match_words == max(
            length
            for text in texts
            for _, length in find_common_runs(tokenize(text), item)
        )
        document_suffix = tokenize(texts[row.doc_id])[row.document_start :]
        assert (
            document_suffix[: row.match_words]
            == item[row.item_start :][: row.match_words]
        )
    assert len(matches) == 15


def test_finds_match_at_end_of_long_text_but_not_across_documents(spark):
    passage = [f"w{i}" for i in range(13)]
    texts = [
        " ".join(passage[:7]),
        " ".join(passage[7:]),
        "w0 " * 1_000_000 + " ".join(passage),
    ]
    corpus_df = documents(spark, enumerate(texts)).coalesce(1)
    result_df = find_contamination(
        corpus_df, benchmark(spark, [(0, " ".join(passage))])
    )
    assert [row.spans for row in result_df.collect()] == [
        [],
        [],
        [(1_000_000, 1_000_013)],
    ]


def test_empty_tables(spark):
    unmatched_df = find_contamination(
        documents(spark, [(0, "a b")]), benchmark(spark, [])
    )
    assert unmatched_df.first()[2:] == (2, 0, [], 0, [], False)
    assert (
        find_contamination(documents(spark, []), benchmark(spark, [(0, "a")])).collect()
        == []
    )
    assert (
        find_longest_matches(
            documents(spark, [(0, "a b")]), benchmark(spark, [])
        ).collect()
        == []
    )


def test_contamination_query_matches_sql_without_shuffle(spark, sample_inputs):
    result_df = queries.contamination(spark, sample_inputs)
    plan = get_physical_plan(result_df.filter("contaminated"))
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
    assert_matches_sql(result_df, sample_inputs, "contamination")
