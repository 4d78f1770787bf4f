"""Every job with reference SQL returns the same rows as that SQL, which
derives the warehouse independently (ordered-subquery prices, regex XML
fields, closed-form forecasts)."""

from __future__ import annotations

import pytest

from bevmart import jobs
from bevmart.plans.oracle import oracle_queries
from tests.compare import assert_same_rows, duck

QUERIES = oracle_queries()


@pytest.fixture(scope="module")
def con(small_root):
    return duck(small_root)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_job_matches_reference_sql(spark, small_root, con, name):
    assert_same_rows(getattr(jobs, name)(spark, small_root), con, QUERIES[name])
