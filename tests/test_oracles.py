"""Every query that SQL can state, checked against its DuckDB statement on the stored tables."""

from __future__ import annotations

import pytest

from lakeprep import jobs
from lakeprep.plans.sql import oracle_queries
from tests.compare import assert_same

ORACLES = oracle_queries()
LIBRARY_QUERIES = sorted(name for name in ORACLES if hasattr(jobs, name))


@pytest.mark.parametrize("name", LIBRARY_QUERIES)
def test_query_matches_oracle(spark, medium_folder, name):
    assert_same(getattr(jobs, name)(spark, medium_folder), medium_folder, ORACLES[name])
