"""Look up jobs and their reference SQL by name."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame

from chartlake.jobs import (
    business,
    catalog,
    charts,
    cycles,
    discovery,
    estimates,
    listening,
    live,
    merges,
    model,
    ontology,
    quality,
    refresh,
    report,
)

AREAS = (
    cycles,
    catalog,
    refresh,
    merges,
    live,
    model,
    ontology,
    report,
    business,
    charts,
    listening,
    quality,
    estimates,
    discovery,
)


def get_area_jobs(area: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs of a module in ``AREAS``: every public function it defines, keyed by name."""
    return {
        name: member
        for name, member in vars(area).items()
        if inspect.isfunction(member)
        and member.__module__ == area.__name__
        and name[0] != "_"
    }


JOBS = {name: job for area in AREAS for name, job in get_area_jobs(area).items()}

_SQL_FILES = {
    path.stem: path for path in Path(__file__).with_name("sql").glob("*/*.sql")
}
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)

# Jobs whose results can be reproduced exactly by reference SQL.
JOBS_WITH_SQL = tuple(name for name in JOBS if name in _SQL_FILES)


def get_reference_sql(name: str) -> str:
    """Return DuckDB SQL over the source datasets that reproduces a job run with default arguments.

    The queries are written for clarity, not speed, and the tests compare job output against them.
    Dependencies listed in a file's ``-- uses:`` lines are prepended as CTEs; one listed as
    ``<statement> as <table>`` shadows that table.
    """
    ctes: dict[str, str] = {}

    def add_cte(reference: str) -> None:
        query_name, _, alias = reference.partition(" as ")
        sql = _SQL_FILES[query_name].read_text(encoding="utf-8")
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(alias or query_name, sql)

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
