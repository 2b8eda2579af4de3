"""Test connected components, neighbour counts and PageRank against explicit edge-list references."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest

from chartlake.functions.text import WHITE_SPACE
from chartlake.jobs.discovery import collaboration_influence
from chartlake.operators import graph
from tests.support import query_records, collect_sorted_rows

SCHEMA = "scope string, members array<string>"


def make_overlapping_groups() -> list[tuple[str, list[str]]]:
    """Generate groups with a hub node, duplicate members, and overlaps within each scope."""
    rng = random.Random(4)
    names = [f"m{n}" for n in range(60)] + ["hub"] * 30
    groups = [
        (f"s{n % 25}", rng.choices(names, k=rng.choice([1, 2, 3, 12])))
        for n in range(70)
    ]
    return [*groups, ("s0", ["alone"]), ("s0", ["left", "right"]), ("s1", [])]


def links(groups) -> Counter:
    """Return the weight of each directed edge: the number of scopes it appears in."""
    scoped_edges = {
        (scope, *pair)
        for scope, members in groups
        for pair in permutations(set(members), 2)
    }
    return Counter((src, dst) for _, src, dst in scoped_edges)


def solve_exact_page_rank(groups, damping: float = 0.85) -> dict[str, float]:
    names = sorted({name for _, members in groups for name in members})
    node_index = {name: n for n, name in enumerate(names)}
    num_nodes = len(names)
    weights = np.zeros((num_nodes, num_nodes))
    for (src, dst), weight in links(groups).items():
        weights[node_index[src], node_index[dst]] = weight
    weights[:, weights.sum(axis=0) == 0] = 1
    coefficients = np.eye(num_nodes) - damping * weights / weights.sum(axis=0)
    return dict(
        zip(
            names,
            np.linalg.solve(coefficients, np.full(num_nodes, 1 - damping) / num_nodes),
            strict=True,
        )
    )


def test_collaboration_influence_matches_exact_page_rank(spark, delivery):
    groups = [
        (
            row["track_id"],
            {name.strip(WHITE_SPACE) for name in row["artists"].split(";")} - {""},
        )
        for row in query_records(delivery, "FROM raw_tracks WHERE artists IS NOT NULL")
    ]
    scores = dict(collect_sorted_rows(collaboration_influence(spark, delivery)))
    assert scores == pytest.approx(solve_exact_page_rank(groups), rel=1e-7)


def test_page_rank_deduplicates_edges_within_each_scope(frame):
    groups = make_overlapping_groups()
    scores_df = graph.page_rank(frame(SCHEMA, groups), damping=0.5)
    assert dict(collect_sorted_rows(scores_df)) == pytest.approx(
        solve_exact_page_rank(groups, 0.5), rel=1e-7
    )


def test_count_neighbours_deduplicates_across_groups(frame, many_tasks):
    groups = make_overlapping_groups()
    expected = Counter(member for member, _ in links(groups))
    assert (
        dict(collect_sorted_rows(graph.count_neighbours(frame(SCHEMA, groups))))
        == expected
    )


def test_large_group_is_not_exploded_into_pairs(frame):
    members = [f"m{n}" for n in range(30_000)]
    groups = [
        ("all", members),
        *((name, [name, f"friend of {name}"]) for name in members),
    ]
    counts_df = (
        graph.count_neighbours(frame(SCHEMA, groups)).groupBy("partners").count()
    )
    assert collect_sorted_rows(counts_df) == [(1, 30_000), (30_000, 30_000)]
    sizes_df = (
        graph.connected_components(frame(SCHEMA, groups)).groupBy("component").count()
    )
    assert collect_sorted_rows(sizes_df, "count") == [(60_000,)]


def test_large_overlapping_groups_are_not_exploded_into_pairs(frame):
    names = [f"m{n}" for n in range(45_000)]
    groups_df = frame(SCHEMA, [("s", names[:30_000]), ("s", names[15_000:])])
    counts_df = graph.count_neighbours(groups_df).groupBy("partners").count()
    assert collect_sorted_rows(counts_df) == [(29_999, 30_000), (44_999, 15_000)]
    scores = dict(collect_sorted_rows(graph.page_rank(groups_df, damping=0.1)))
    assert (
        scores["m0"] == pytest.approx(scores["m44999"])
        and scores["m0"] < scores["m20000"]
    )


def test_connected_components_handles_long_chains(frame):
    chains = [
        [f"{prefix}{n}" for n in range(size)]
        for prefix, size in dict(a=2000, b=3, c=1).items()
    ]
    groups = [("s", chain[n : n + 2]) for chain in chains for n in range(len(chain))]
    members_by_component = defaultdict(list)
    for member, component in collect_sorted_rows(
        graph.connected_components(frame(SCHEMA, groups))
    ):
        members_by_component[component].append(member)
    assert sorted(members_by_component.values()) == [sorted(chain) for chain in chains]
