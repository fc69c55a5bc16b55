import random
import re
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from chatterlake.llm import near_duplicates, queries
from chatterlake.llm.hamming import SYMBOL_DTYPE, MultiIndex, build_hamming_groups
from chatterlake.llm.linking import OverlapCriterion, link_groups
from chatterlake.llm.near_duplicates import (
    choose_index,
    keep_one_per_class,
    minhash,
    cluster_near_duplicates,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    documents,
    random_words,
    table,
    with_clashing_columns,
)


def brute_force(texts: list[str | None], shingle_size: int) -> list[tuple]:
    tokenized = [
        re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        for text in texts
    ]
    shingles = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in tokenized
    ]
    components = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= 80 * len(
            shingles[a] | shingles[b]
        ):
            low, high = sorted((components[a], components[b]))
            components = [
                low if component == high else component for component in components
            ]
    return [
        (i, len(shingles[i]), component, i == component)
        for i, component in enumerate(components)
    ]


def edited(rng: random.Random, words: list[str], num_edits: int) -> list[str]:
    positions = rng.sample(range(len(words)), num_edits)
    return [
        f"new{rng.random()}" if i in positions else word for i, word in enumerate(words)
    ]


def test_clusters_match_brute_force_when_groups_are_tiled(spark):
    rng = random.Random(1)
    original = random_words(rng, 120)
    passage = random_words(rng, 60)
    chain = [random_words(rng, 100)]
    for _ in range(25):
        chain.append(edited(rng, chain[-1], 2))
    numbered_words = [f"w{i}" for i in range(14)]
    word_lists = [
        *(edited(rng, original, rng.randint(0, 5)) for _ in range(150)),
        *(passage + random_words(rng, rng.randint(5, 60)) for _ in range(100)),
        *chain,
        # A Jaccard similarity of 8/10 exactly meets the threshold; 6/8 falls below it.
        *(numbered_words, numbered_words[:12], numbered_words[:10]),
        long_doc := random_words(rng, 60_000),
        edited(rng, long_doc, 200),
        long_doc[:30_000] + random_words(rng, 30_000),
    ]
    texts = [
        *map(" ".join, word_lists),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE\n",
        "a b",
        "a b c",
        "é",
        "É",
        "x\0",
        "x",
    ]
    rng.shuffle(texts)

    result = cluster_near_duplicates(
        with_clashing_columns(documents(spark, enumerate(texts))), block_bytes=12_000
    )
    assert sorted(result.collect()) == brute_force(texts, 5)


def test_deduplication_keeps_one_row_per_cluster(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A  B"),
        (3, "c"),
        (3, "d"),
        (4, "d"),
        (None, "a b"),
        (5, None),
        (6, None),
    ]
    corpus = with_clashing_columns(documents(spark, rows))
    clusters = cluster_near_duplicates(corpus)
    assert sorted(
        (row.doc_id or 0, row.component_id, row.kept) for row in clusters.collect()
    ) == [
        (0, None, True),
        *[(1, 1, True)] * 2,
        (2, 1, False),
        *[(3, 3, True)] * 2,
        (4, 3, False),
        (5, 5, True),
        (6, 6, True),
    ]
    deduplicated = keep_one_per_class(corpus, clusters)
    assert deduplicated.columns == corpus.columns
    assert sorted((row.doc_id or 0, row.text) for row in deduplicated.collect()) == [
        (0, "a b"),
        (1, "a b"),
        (3, "c"),
        (5, None),
        (6, None),
    ]


def test_exact_duplicate_rows_are_compared_once(spark, monkeypatch):
    compared_nodes = []

    def spy_link_groups(members, *args):
        compared_nodes.extend(row.node for row in members.select("node").collect())
        return link_groups(members, *args)

    monkeypatch.setattr(near_duplicates, "link_groups", spy_link_groups)
    text = " ".join(random_words(random.Random(4), 100))
    clusters = cluster_near_duplicates(
        documents(spark, [(1, text)] * 2_000 + [(2, f"{text} more")])
    )
    assert sorted(clusters.groupBy("doc_id", "component_id").count().collect()) == [
        (1, 1, 2_000),
        (2, 1, 1),
    ]
    assert sorted(compared_nodes) == [1, 2]


@pytest.mark.parametrize(
    "index",
    [MultiIndex(6, 3, 1, 7), MultiIndex(3, 6, 2, 8), MultiIndex(9, 2, 0, 6)],
    ids=str,
)
def test_pairs_within_max_hamming_distance_share_a_group(spark, index):
    rng = np.random.default_rng(2)
    signatures = np.repeat(
        rng.integers(4, size=(20, index.length), dtype=SYMBOL_DTYPE), 6, axis=0
    )
    for signature in signatures[np.arange(len(signatures)) % 6 > 0]:
        signature[
            rng.choice(
                index.length, index.max_distance + rng.integers(-1, 2), replace=False
            )
        ] += 1
    # Worst-case pair: its mismatches exceed the per-chunk error limit in as many chunks as possible.
    positions = (
        np.arange(index.length)
        .reshape(index.chunks, -1)[:, : index.chunk_errors + 1]
        .ravel()
    )
    signatures[1] = signatures[0]
    signatures[1, positions[: index.max_distance]] += 9
    signatures_df = table(
        spark,
        {"node": pa.int64(), "signature": pa.binary()},
        enumerate(map(bytes, signatures)),
    )

    groups = defaultdict(set)
    for row in build_hamming_groups(signatures_df, index).collect():
        groups[row.node].add(row.group)
    distances = (signatures[:, None] != signatures).sum(axis=2)
    close_pairs = [
        pair
        for pair in combinations(range(len(signatures)), 2)
        if distances[pair] <= index.max_distance
    ]
    assert (0, 1) in close_pairs and all(groups[a] & groups[b] for a, b in close_pairs)
    assert set(groups) == {node for pair in close_pairs for node in pair}


def test_link_count_is_linear_for_large_duplicate_group(spark):
    rows = [
        (0, node, np.array([*range(20), 100 + node]).tobytes()) for node in range(3_000)
    ]
    members = table(
        spark, {"group": pa.int64(), "node": pa.int64(), "payload": pa.binary()}, rows
    )
    overlap = OverlapCriterion(
        lambda payload: np.frombuffer(payload, np.int64), lambda sizes, _: sizes - 1
    )
    links = link_groups(members, overlap, block_bytes=25_000).collect()
    assert {link.node for link in links} == set(range(3_000))
    assert all(link.cut for link in links) and len(links) < 4_000


def test_signature_distances_follow_assumed_binomial_distribution():
    index = choose_index(0.8)
    rng = np.random.default_rng(3)
    unions = rng.integers(2**64, size=(3_000, 100), dtype=np.uint64)
    distances = (
        minhash(list(unions[:, :90]), index.length)
        != minhash(list(unions[:, 10:]), index.length)
    ).sum(axis=1)
    assert index == MultiIndex(26, 5, 1, 45)
    assert distances.mean() == pytest.approx(
        26, abs=0.3
    ) and distances.std() == pytest.approx(4.56, abs=0.25)


def test_rejects_index_that_could_miss_pairs():
    with pytest.raises(ValueError):
        MultiIndex(chunks=4, chunk_length=5, chunk_errors=1, max_distance=8)


def test_query_matches_reference_sql(spark, sample_inputs):
    assert_matches_sql(
        queries.near_duplicates(spark, sample_inputs), sample_inputs, "near_duplicates"
    )
