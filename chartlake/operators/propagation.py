"""Carrying filters and groupings from table to table along declared relationships."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from enum import Enum
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.operators.joins import lookup_join
from chartlake.operators.staging import materialize_all


class Direction(Enum):
    """Which way filters travel along a relationship."""

    FORWARD = "forward"  # from the table that is pointed to, to the one that points
    BACKWARD = "backward"
    BOTH = "both"


@dataclass(frozen=True)
class Relationship:
    """Rows of ``from_table`` point to the rows of ``to_table`` that have an equal key."""

    name: str
    from_table: str
    from_key: str
    to_table: str
    to_key: str
    many_to_many: bool = False


class Filter(NamedTuple):
    """A condition on the rows of one table."""

    table: str
    condition: Column | str


class Field(NamedTuple):
    """A column of one table."""

    table: str
    column: str


class _Hop(NamedTuple):
    source: Field
    target: Field


class FilterContext:
    """Related tables as seen under some filters and grouped by some fields.

    A filter restricts its own table, and every table it can travel to keeps the rows that match a
    remaining row. A grouping field travels the same way and labels the rows it reaches. Several
    matches never multiply a row, and a table that nothing reaches is not joined at all.
    """

    def __init__(
        self,
        table: Callable[[str], DataFrame],
        relationships: Sequence[Relationship],
        filters: Sequence[Filter] = (),
        groups: Mapping[str, Field] | None = None,
        direction: Direction = Direction.FORWARD,
    ) -> None:
        _require_single_paths(relationships)
        self._table = table
        self._filters = filters
        self._groups = groups or {}
        self._hops = _hops(relationships, direction)
        self._origins = {item.table for item in (*filters, *self._groups.values())}

    def rows(self, table: str) -> DataFrame:
        """The table's remaining rows, once for each combination of group labels reaching them.

        The keys that reach the table are materialized first. Their size is then known, so a large
        table is filtered where it lies whenever they are few enough to broadcast.
        """
        rows = self._own_rows(table)
        hops = self._hops_into(table)
        for hop, keys in zip(
            hops, materialize_all([*map(self._keys, hops)]), strict=True
        ):
            rows = rows.join(keys, hop.target.column, self._join_type(hop))
        labels = self.labels(table)
        own = [name for name in self._table(table).columns if name not in labels]
        return rows.select(
            *own, *(F.col(_label_alias(label)).alias(label) for label in labels)
        )

    def totals(self, table: str, additive: Mapping[str, Column]) -> DataFrame:
        """Sums or counts over the table's remaining rows, by the group labels that reach it.

        The table is aggregated by its join keys first, so a hot key enters the joins as one row.
        """
        aggregates = [value.alias(name) for name, value in additive.items()]
        rows = self._own_rows(table)
        if hops := self._hops_into(table):
            keys = dict.fromkeys(hop.target.column for hop in hops)
            partial = rows.groupBy(
                *keys, *map(_label_alias, self._own_labels(table))
            ).agg(*aggregates)
            rows = self._restricted(partial, hops)
            aggregates = [F.sum(name).alias(name) for name in additive]
        labels = (
            F.col(_label_alias(label)).alias(label) for label in self.labels(table)
        )
        return rows.groupBy(*labels).agg(*aggregates)

    def labels(self, table: str, excluding: str | None = None) -> list[str]:
        """The group labels that reach a table, other than by way of table ``excluding``."""
        reached = set(self._own_labels(table))
        for hop in self._hops_into(table, excluding):
            reached.update(self.labels(hop.source.table, table))
        return [label for label in self._groups if label in reached]

    def tables_behind(self, table: str, excluding: str | None = None) -> set[str]:
        """A table and those that filters or groupings pass on their way to it."""
        hops = self._hops_into(table, excluding)
        return {table}.union(
            *(self.tables_behind(hop.source.table, table) for hop in hops)
        )

    def _hops_into(self, table: str, excluding: str | None = None) -> list[_Hop]:
        """The hops along which a filter or grouping arrives at a table."""
        return [
            hop
            for hop in self._hops
            if hop.target.table == table
            and hop.source.table != excluding
            and (
                hop.source.table in self._origins
                or self._hops_into(hop.source.table, table)
            )
        ]

    def _own_labels(self, table: str) -> list[str]:
        return [label for label, field in self._groups.items() if field.table == table]

    def _own_rows(self, table: str) -> DataFrame:
        rows = self._table(table)
        for item in self._filters:
            if item.table == table:
                rows = rows.filter(item.condition)
        for label in self._own_labels(table):
            rows = rows.withColumn(
                _label_alias(label), F.col(self._groups[label].column)
            )
        return rows

    def _restricted(self, rows: DataFrame, hops: Sequence[_Hop]) -> DataFrame:
        # Keys are distinct, so an inner join multiplies nothing. Unlike a semi join, the optimizer
        # does not move it below the aggregation that shields it from hot keys.
        for hop in hops:
            rows = lookup_join(rows, self._keys(hop), hop.target.column)
        return rows

    def _keys(self, hop: _Hop) -> DataFrame:
        """The distinct key values and labels that a hop carries to its target."""
        source, target = hop
        arriving = self._hops_into(source.table, target.table)
        rows = self._own_rows(source.table)
        if arriving:
            keys = dict.fromkeys(
                [source.column, *(other.target.column for other in arriving)]
            )
            distinct = rows.select(
                *keys, *map(_label_alias, self._own_labels(source.table))
            ).distinct()
            rows = self._restricted(distinct, arriving)
        labels = map(_label_alias, self.labels(source.table, target.table))
        return rows.select(
            F.col(source.column).alias(target.column), *labels
        ).distinct()

    def _join_type(self, hop: _Hop) -> str:
        return (
            "inner" if self.labels(hop.source.table, hop.target.table) else "left_semi"
        )


def _label_alias(label: str) -> str:
    """The name a group label travels under, apart from any table's own columns."""
    return f"_group_{label}"


def _hops(relationships: Sequence[Relationship], direction: Direction) -> list[_Hop]:
    hops = []
    for relationship in relationships:
        pointing = Field(relationship.from_table, relationship.from_key)
        pointed_to = Field(relationship.to_table, relationship.to_key)
        if direction is not Direction.BACKWARD:
            hops.append(_Hop(pointed_to, pointing))
        if direction is not Direction.FORWARD:
            hops.append(_Hop(pointing, pointed_to))
    return hops


def _require_single_paths(relationships: Sequence[Relationship]) -> None:
    """Refuse relationships that connect two tables in two ways, as filters would be ambiguous."""
    connected: dict[str, frozenset[str]] = {}
    for relationship in relationships:
        ends = (relationship.from_table, relationship.to_table)
        first, second = (connected.get(table, frozenset([table])) for table in ends)
        if first == second:
            raise ValueError(
                f"relationship {relationship.name} closes a loop between {ends}"
            )
        connected.update(dict.fromkeys(first | second, first | second))
