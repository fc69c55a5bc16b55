"""Tests comparing the generic operators with brute-force implementations on small, skewed inputs."""

import random
import statistics
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from chatterlake.operators.graph import connected_components, find_roots, page_rank
from chatterlake.operators.median import exact_median
from chatterlake.operators.merge import filter_new_rows, filter_new_or_updated_rows
from chatterlake.operators.ordering import as_of_join, with_adjacent_rows
from chatterlake.operators.overlap import find_overlapping_sets
from chatterlake.operators.repeats import deduplicate_within_batches
from tests.building import START, table, values
from tests.comparing import naive_page_rank


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, monkeypatch):
    if request.param == "shuffled":
        monkeypatch.setattr("chatterlake.operators.joins.MAX_BROADCAST_KEYS", 0)


@pytest.mark.parametrize("iterations", [0, 7])
def test_page_rank(spark, either_join, iterations):
    rng = random.Random(1)
    edge_weights = Counter(
        (rng.randrange(5, 40), rng.choice([0, rng.randrange(15)])) for _ in range(200)
    )
    edges = table(
        spark,
        "source int, target int, weight long",
        [(*edge, n) for edge, n in edge_weights.items()],
    )
    ranks = dict(values(page_rank(edges, iterations, 0.85), "node", "rank"))
    assert ranks == pytest.approx(naive_page_rank(edge_weights, iterations), rel=1e-9)


def test_find_roots_handles_deep_orphaned_and_cyclic_chains(spark, either_join):
    rng = random.Random(2)
    parents = {node: node - 1 or None for node in range(1, 300)}
    parents |= {node: node - 1 for node in range(1000, 1070)}
    parents |= {
        node: rng.choice([None, 999, *rng.sample(range(2000, 2200), 30)])
        for node in range(2000, 2200)
    }
    parents |= {3000: 3000, 3001: 3002, 3002: 3003, 3003: 3001, 3004: 3003}

    def walk_to_root(node):
        path = [node]
        while parents[path[-1]] is not None:
            parent = parents[path[-1]]
            if parent not in parents or parent in path:
                return None, None, "cyclic" if parent in path else "orphaned"
            path.append(parent)
        return path[-1], len(path) - 1, "rooted"

    result_df = find_roots(table(spark, "node int, parent int", parents.items()))
    assert values(result_df, "node", "root", "depth", "status") == [
        (node, *walk_to_root(node)) for node in sorted(parents)
    ]


def test_connected_components_on_long_chain_star_and_random_edges(spark, either_join):
    rng = random.Random(3)
    chain = rng.sample(range(200), 200)
    edges = [*zip(chain, chain[1:]), *[(499, leaf) for leaf in range(300, 400)]]
    edges += [tuple(rng.sample(range(500, 700), 2)) for _ in range(110)]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        components.update(
            dict.fromkeys(components[a] | components[b], components[a] | components[b])
        )
    result_df = connected_components(
        table(spark, "source int, target int", edges + edges[:5])
    )
    assert values(result_df) == sorted(
        (node, min(component)) for node, component in components.items()
    )


@pytest.mark.parametrize(
    ("min_shared", "tile_size"), [(1, 1000), (3, 1000), (3, 4), (5, 7)]
)
def test_find_overlapping_sets(spark, min_shared, tile_size):
    rng = random.Random(4)
    sets = {
        i: {0, *(int(60 * rng.random() ** 2) for _ in range(rng.randrange(15)))}
        for i in range(50)
    }
    memberships = table(
        spark,
        "set_id int, member int",
        [(i, member) for i in sets for member in sets[i]],
    )
    expected = [(a, b, len(sets[a] & sets[b])) for a, b in combinations(sets, 2)]
    result_df = find_overlapping_sets(memberships, min_shared, tile_size)
    assert values(result_df) == [pair for pair in expected if pair[2] >= min_shared]


def test_members_common_to_all_sets_do_not_cause_join_explosion(spark):
    # A self-join on the two members common to all sets would produce 40 billion rows.
    memberships = spark.range(200_000).select(
        F.col("id").alias("set_id"),
        F.expr("explode(array(-1, -2, IF(id < 3, 0, id)))").alias("member"),
    )
    assert values(find_overlapping_sets(memberships, 3)) == [
        (0, 1, 3),
        (0, 2, 3),
        (1, 2, 3),
    ]


@pytest.mark.parametrize("accuracy", [4, 20, 20_000])
def test_exact_median(spark, accuracy):
    rng = random.Random(5)
    groups = {
        size: [rng.lognormvariate(0, 3) for _ in range(size)]
        for size in (1, 2, 21, 22, 1000, 3001)
    }
    groups[0] = [0.0] * 500 + [9.0] * 500
    rows = [(group, value) for group in groups for value in [*groups[group], None]] + [
        (-1, None)
    ]
    result_df = exact_median(
        table(spark, "k int, v double", rows).repartition(5),
        ["k"],
        "v",
        "median",
        accuracy,
    )
    assert dict(values(result_df)) == pytest.approx(
        {k: statistics.median(v) for k, v in groups.items()}, rel=1e-12
    )


@pytest.fixture
def many_slices(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def make_random_histories(seed: int) -> dict[str, list]:
    rng = random.Random(seed)
    sizes = {"hot": 200, "rare": 3, f"only{seed}": 1}
    return {
        k: [START + timedelta(minutes=5 * m) for m in sorted(rng.sample(range(900), n))]
        for k, n in sizes.items()
    }


def test_adjacent_rows_within_and_across_partitions(spark, many_slices):
    entries = {
        k: [(time, None if i % 3 else i) for i, time in enumerate(times)]
        for k, times in make_random_histories(6).items()
    }
    df = table(
        spark,
        "k string, t timestamp_ntz, v int",
        [(k, *entry) for k in entries for entry in entries[k]],
    )
    expected = [
        (k, position, prev_entry, next_entry)
        for k, history in sorted(entries.items())
        for position, (prev_entry, next_entry) in enumerate(
            zip([None, *history], [*history[1:], None]), start=1
        )
    ]
    assert (
        values(
            with_adjacent_rows(df, "k", "t", ["v"]), "k", "position", "previous", "next"
        )
        == expected
    )


def test_as_of_join_falls_back_to_earliest_reading(spark, many_slices):
    event_times = make_random_histories(7)
    reading_times = defaultdict(list, make_random_histories(8))
    events = [
        (k, time)
        for k in sorted(event_times)
        for time in [START - timedelta(days=1), *event_times[k]]
    ]
    events = sorted([*events, *[("hot", reading_times["hot"][50])] * 200])
    readings = table(
        spark,
        "k string, read_at timestamp_ntz",
        [(k, t) for k, ts in reading_times.items() for t in ts],
    )
    expected = [
        (
            k,
            time,
            max(
                (t for t in reading_times[k] if t <= time),
                default=min(reading_times[k], default=None),
            ),
        )
        for k, time in events
    ]
    events_df = table(
        spark,
        "k string, at timestamp_ntz, no int",
        [(*event, i) for i, event in enumerate(events)],
    )
    assert (
        values(as_of_join(events_df, readings, "k", "at", "read_at").drop("no"))
        == expected
    )


def test_single_key_spans_all_partitions_in_code_point_order(spark, many_slices):
    names = ["", "𝒵", "ｚ", *(f"name{i}" for i in range(500))]
    result_df = with_adjacent_rows(
        table(spark, "k int, name string", [(1, name) for name in names]), "k", "name"
    )
    assert values(result_df, "position", "name") == list(
        enumerate(sorted(names), start=1)
    )
    assert len(result_df.inputFiles()) == 8


def test_deduplicate_within_batches_keeps_every_distinct_row(spark):
    rows = [("hot", START), (None, None), ("rare", None)]
    deduplicated = values(
        deduplicate_within_batches(
            table(spark, "k string, t timestamp_ntz", rows + rows[:2] * 500).coalesce(1)
        )
    )
    assert len(deduplicated) == 3 and set(deduplicated) == set(rows)


def test_merge_key_comparison_is_null_safe(spark):
    source_df = table(spark, "k int", [(1,), (2,), (None,)])
    target_df = table(spark, "k int", [(1,), (1,), (None,), (3,)])
    assert values(filter_new_rows(source_df, target_df, ["k"])) == [(2,)]


def test_only_strictly_newer_versions_replace_existing_rows(spark):
    source_df = table(spark, "k int, version int", [(1, 4), (2, 5), (3, 6), (4, 0)])
    target_df = table(spark, "k int, version int", [(1, 5), (2, 5), (3, 5)])
    assert values(
        filter_new_or_updated_rows(source_df, target_df, ["k"], ["version"])
    ) == [(3, 6, (3, 5)), (4, 0, None)]
