"""The oracle checks again on the odd tables: NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from lakeprep import jobs
from lakeprep.plans.sql import oracle_queries
from tests.compare import assert_same
from tests.conftest import data_root

ORACLES = oracle_queries()
NAMES = sorted(name for name in ORACLES if hasattr(jobs, name))


@pytest.fixture(scope="module")
def odd_folder():
    return os.path.join(data_root(), "odd")


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_oracle_on_odd_tables(spark, odd_folder, name):
    assert_same(getattr(jobs, name)(spark, odd_folder), odd_folder, ORACLES[name])
