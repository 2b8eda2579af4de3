"""Graph algorithms over groups of members, where each group forms a clique.

A group of n members implies n * (n - 1) edges. To avoid expanding them, these operators work on
memberships and collapse members that belong to exactly the same groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count, islice
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.operators.joins import lookup_join, union_all
from chartlake.operators.staging import (
    delete_materialized,
    materialize,
    materialize_all,
)

# PageRank iterations chained in one query plan before materializing and checking convergence.
_STEPS_PER_PASS = 6
_MAX_PASSES = 100


def connected_components(groups: DataFrame) -> DataFrame:
    """Label each ``member`` of the ``members`` arrays with an arbitrary id for its ``component``.

    Each pass merges every node into a nearby node chosen by hash, shrinking any graph by a
    constant factor (randomised contraction; Bögeholz, Brand and Todor, 2020). The number of passes
    is therefore logarithmic rather than linear in the length of a chain.
    """
    # Compute the hub before the explode; in the same select it would be recomputed per member.
    with_hubs = groups.withColumn("hub", F.array_min("members"))
    star_edges = with_hubs.select("hub", F.explode("members").alias("member"))
    edges = materialize(_distinct_edges(star_edges, "hub", "member"))
    mappings = []
    for seed in count():
        if edges.isEmpty():
            break
        mapping = materialize(_find_merge_targets(edges, seed))
        mappings.append(mapping)
        previous_edges = remapped = edges
        for endpoint in ("low", "high"):
            remapped = lookup_join(
                remapped, mapping.toDF(endpoint, f"new_{endpoint}"), endpoint
            )
        edges = materialize(_distinct_edges(remapped, "new_low", "new_high"))
        delete_materialized(previous_edges)

    # Compose the mappings in reverse, from the last (smallest) pass back to the original members.
    members = star_edges.select(
        F.col("member").alias("node"), F.col("member").alias("target")
    )
    labels, *earlier_mappings = reversed([members.distinct(), *mappings])
    for mapping in earlier_mappings:
        resolved = lookup_join(
            mapping, labels.toDF("target", "final"), "target", "left"
        )
        labels = resolved.select("node", F.coalesce("final", "target"))
    return labels.toDF("member", "component")


def count_neighbours(groups: DataFrame) -> DataFrame:
    """Count distinct neighbours (``partners``) of each ``member`` sharing a ``members`` array."""
    cover = _NeighbourCover.of(groups.select(F.lit(0).alias("scope"), "members"))
    extra_counts = cover.extras.groupBy("cohort").agg(F.sum("partners").alias("added"))
    counts = lookup_join(cover.anchors, extra_counts, "cohort", "left")
    return counts.selectExpr("member", "partners + coalesce(added, 0) AS partners")


def page_rank(
    groups: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``member``, normalised to sum to 1.

    An edge's weight is the number of distinct ``scope`` values with a ``members`` array containing
    both endpoints. Isolated members distribute their score uniformly. Iteration stops when no
    score changes by more than the relative ``tolerance`` in one step.

    Contributions from isolated members scale all scores by the same factor, so these members are
    excluded from the iteration and the scores are normalised at the end.
    """
    transition = _PageRankTransition.of(_NeighbourCover.of(groups))
    shares = transition.payouts.filter("is_own").selectExpr(
        "member", "strength", "1 / strength AS share", "1 / strength AS previous"
    )
    momentum_weights = _chebyshev_weights(damping)
    for _ in range(_MAX_PASSES):
        previous_shares = shares
        for momentum in islice(momentum_weights, _STEPS_PER_PASS):
            shares = transition.step(shares, damping, momentum)
        shares = materialize(shares)
        delete_materialized(previous_shares)
        if shares.filter(
            f"abs(share - previous) > {tolerance}D * abs(share)"
        ).isEmpty():
            break
    else:
        raise RuntimeError(f"PageRank did not reach a tolerance of {tolerance}")

    members = groups.select(F.explode("members").alias("member")).distinct()
    connected_scores = shares.selectExpr("member", "share * strength AS score")
    scores = materialize(
        members.join(connected_scores, "member", "left").fillna(1 - damping, "score")
    )
    return scores.withColumn(
        "score", F.col("score") / scores.agg(F.sum("score")).scalar()
    )


class _NeighbourCover(NamedTuple):
    """Each member's neighbours within a scope, represented as disjoint groups.

    A member's largest group is its anchor and covers all neighbours in that group. Members with
    identical memberships form a cohort, and additional neighbours from their other groups are
    stored per cohort.
    """

    seats: DataFrame  # scope, group, member; only groups with more than one member
    anchors: DataFrame  # scope, member, cohort, partners, group
    extras: DataFrame  # cohort, group (the neighbouring cohort), partners

    @classmethod
    def of(cls, groups: DataFrame) -> _NeighbourCover:
        memberships = materialize(
            groups.select(
                "scope", F.sort_array(F.array_distinct("members")).alias("members")
            )
            .filter("size(members) > 1")
            .distinct()
            .select(
                "*",
                _group_id(F.col("members")),
                F.expr("size(members) - 1 AS partners"),
            )
            .select("scope", "group", "partners", F.explode("members").alias("member"))
        )
        membership_hashes = (
            F.bit_xor(F.xxhash64(F.lit(seed), "group")) for seed in range(2)
        )
        anchors = materialize(
            memberships.groupBy("scope", "member")
            .agg(
                _group_id(F.struct("scope", *membership_hashes)).alias("cohort"),
                F.max(F.struct("partners", "group")).alias("anchor"),
            )
            .select("scope", "member", "cohort", "anchor.*")
        )
        assignments = anchors.selectExpr("scope", "member", "cohort", "group AS anchor")
        cohorts = materialize(
            lookup_join(memberships, assignments, ["scope", "member"])
            .groupBy("scope", "cohort", "anchor", "group")
            .count()
        )

        # Compute extra neighbours once per (anchor, group) pair and reuse them across cohorts.
        pair_keys = ["scope", "anchor", "group"]
        non_anchors = cohorts.filter("group != anchor")
        group_cohorts = cohorts.selectExpr(
            "scope", "group", "cohort AS reached", "count AS partners"
        )
        candidates = lookup_join(
            non_anchors.select(*pair_keys).distinct(), group_cohorts, ["scope", "group"]
        )
        covered = cohorts.selectExpr("group AS anchor", "cohort AS reached")
        uncovered = lookup_join(candidates, covered, covered.columns, "left_anti")
        cohort_edges = lookup_join(non_anchors, uncovered, pair_keys)
        extras = cohort_edges.selectExpr(
            "cohort", "reached AS group", "partners"
        ).distinct()
        return cls(memberships, anchors, materialize(extras))

    def memberships(self) -> DataFrame:
        """Return (``group``, ``member``) pairs for the groups and cohorts adjacent to any member."""
        cohorts = self.anchors.selectExpr("cohort AS group", "member")
        referenced_cohorts = lookup_join(
            cohorts, self.extras.select("group"), "group", "left_semi"
        )
        return self.seats.select("group", "member").distinct().union(referenced_cohorts)

    def reaches(self) -> DataFrame:
        """Return ``member``-to-``group`` edges per scope, with neighbour counts in ``partners``."""
        extras = lookup_join(
            self.anchors.select("member", "cohort"), self.extras, "cohort"
        )
        return union_all(
            df.selectExpr("member", "group", "partners", f"{is_anchor} AS is_anchor")
            for df, is_anchor in [(self.anchors, True), (extras, False)]
        )


class _PageRankTransition(NamedTuple):
    """A PageRank transition factored into two sparse steps: member to group, then group to member.

    Each member also has a singleton group whose negative weight cancels the self-contribution
    it receives through its anchors.
    """

    payments: DataFrame  # member, group
    payouts: DataFrame  # group, member, weight, is_own, strength

    @classmethod
    def of(cls, cover: _NeighbourCover) -> _PageRankTransition:
        edges = materialize(
            cover.reaches().groupBy("member", "group", "partners", "is_anchor").count()
        )
        singletons = materialize(
            edges.groupBy("member").agg(
                _group_id(F.array("member")),
                F.expr("-sum(if(is_anchor, count, 0)) AS weight"),
                F.expr("sum(count * partners) AS strength"),
            )
        )
        with_strength = lookup_join(
            edges, singletons.select("member", "strength"), "member"
        )
        to_groups = [
            df.select("member", "group") for df in (cover.memberships(), singletons)
        ]
        to_members = [
            with_strength.selectExpr(
                "group", "member", "count AS weight", "false AS is_own", "strength"
            ),
            singletons.selectExpr("*", "true AS is_own"),
        ]
        return cls(*materialize_all([union_all(to_groups), union_all(to_members)]))

    def step(self, shares: DataFrame, damping: float, momentum: float) -> DataFrame:
        """Compute each member's next ``share``: its score over its weighted degree (``strength``).

        The update from the ``previous`` share to the power iteration result is scaled by
        ``momentum``.
        """
        group_totals = (
            lookup_join(self.payments, shares, "member")
            .groupBy("group")
            .agg(F.expr("sum(share) AS share"), F.expr("sum(previous) AS previous"))
        )
        base_sql = f"({1 - damping}D + {damping}D * sum(weight * share)) / strength"
        accelerated_sql = (
            f"{momentum}D * {base_sql} - {momentum - 1}D * sum(if(is_own, previous, 0))"
        )
        return (
            lookup_join(self.payouts, group_totals, "group")
            .groupBy("member", "strength")
            .agg(
                F.expr(f"{accelerated_sql} AS share"),
                F.expr("sum(if(is_own, share, 0)) AS previous"),
            )
        )


def _chebyshev_weights(damping: float) -> Iterator[float]:
    """Yield Chebyshev acceleration weights (Golub and Varga, 1961), valid for undirected graphs.

    Convergence takes a third of the usual iterations. Weights are rounded so that later iterations
    can reuse the same compiled code.
    """
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - damping**2 * weight / 4)
        yield round(weight, 4)


def _group_id(members: Column) -> Column:
    """Hash a value that uniquely identifies a group's members into a 128-bit group id."""
    return F.unhex(F.md5(F.to_json(members))).alias("group")


def _distinct_edges(pairs: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return deduplicated edges as ordered (``low``, ``high``) pairs, excluding self-loops."""
    endpoints = F.least(src_col, dst_col).alias("low"), F.greatest(
        src_col, dst_col
    ).alias("high")
    return pairs.select(*endpoints).filter("low < high").distinct()


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to the ``target`` with the lowest hash within two hops.

    The second hop lets all neighbours of a hub select the same target.
    """

    def sort_key(column: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), column).alias("hash"), F.col(column).alias("name")
        )

    min_key = F.least(F.min(sort_key("neighbour")), sort_key("node"))
    symmetric_edges = edges.selectExpr(
        "stack(2, low, high, high, low) AS (node, neighbour)"
    )
    one_hop = symmetric_edges.groupBy("node").agg(min_key).toDF("neighbour", "lowest")
    two_hop = lookup_join(symmetric_edges, one_hop, "neighbour")
    return two_hop.groupBy("node").agg(F.min("lowest")["name"].alias("target"))
