"""Check that every job with a reference SQL query returns exactly the same rows as that query."""

from __future__ import annotations

import pytest

from chartlake.jobs.registry import JOBS, JOBS_WITH_SQL
from tests.support import assert_same_rows, run_cases_concurrently, run_reference_sql


@pytest.fixture(scope="module")
def results(request, spark, sample_delivery, awkward, empty_delivery):
    sources = {"sample": sample_delivery, "awkward": awkward, "empty": empty_delivery}

    def run_case(name: str, delivery: str):
        source = sources[delivery]
        return JOBS[name](spark, source).toArrow(), run_reference_sql(source, name)

    yield from run_cases_concurrently(request, run_case)


@pytest.mark.parametrize("delivery", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(results, name, delivery):
    assert_same_rows(*results[name, delivery].result())
