"""Test connected components and block-wise comparison against brute-force references."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from chartlake.llm.components import connected_components, compute_star_edges
from chartlake.llm.linking import TILE_KEY, group_by_shared_buckets, tiles
from tests.llm.support import expected_components
from tests.support import collect_sorted_rows

EDGE_SCHEMA = "one bigint, other bigint"


def expected_star_edges(edges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    roots = expected_components({node for edge in edges for node in edge}, edges)
    return sorted((node, root) for node, root in roots.items() if node != root)


@given(st.lists(st.tuples(st.integers(-20, 20), st.integers(-20, 20))))
def test_star_edges_match_reference(edges):
    leaves, roots = compute_star_edges(*np.array(edges, np.int64).reshape(-1, 2).T)
    assert list(zip(leaves, roots, strict=True)) == expected_star_edges(edges)


def test_chains_and_hubs_are_connected_across_tasks(frame, many_tasks):
    rng = random.Random(1)
    chain = rng.sample(range(-100, 100), 200)
    edges = [*pairwise(chain), *((2**62, leaf) for leaf in range(200, 300)), (500, 500)]
    rng.shuffle(edges)
    result = connected_components(frame(EDGE_SCHEMA, edges), links_per_task=80)
    assert collect_sorted_rows(result) == expected_star_edges(edges)


def test_empty_input_returns_no_components(frame):
    assert collect_sorted_rows(connected_components(frame(EDGE_SCHEMA, []))) == []


def test_deduplicates_buckets_with_identical_members(frame):
    rows = [(1, [10, 11, 12]), (2, [10, 11, 13]), (3, [13, 14]), (4, [])]
    groups = group_by_shared_buckets(frame("id bigint, buckets array<bigint>", rows))
    assert collect_sorted_rows(groups, "group", "id") == [
        (10, 1),
        (10, 2),
        (13, 2),
        (13, 3),
    ]


def test_tiles_are_bounded_and_cover_each_pair_once_unless_both_are_settled(spark):
    members = spark.range(120).selectExpr(
        "id", "0 AS group", "1 AS weight", "id >= 30 AS settled"
    )
    members_by_tile = defaultdict(list)
    for *tile, block, member_id in collect_sorted_rows(
        tiles(members, 10), *TILE_KEY, "block", "id"
    ):
        members_by_tile[tuple(tile[1:])].append((member_id, block))
    pair_counts = Counter(
        (left_id, right_id)
        for blocks, rows in members_by_tile.items()
        for (left_id, left_block), (right_id, right_block) in combinations(
            sorted(rows), 2
        )
        if tuple(sorted((left_block, right_block))) == blocks
    )
    assert pair_counts == Counter(
        pair for pair in combinations(range(120), 2) if pair[0] < 30
    )
    assert max(map(len, members_by_tile.values())) < 40
