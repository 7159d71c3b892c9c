"""Each job against its reference SQL on DuckDB, on a regular and an odd data set."""

import os

import pytest

from candela.plans import forecasting, jobs, queries
from candela.plans.reference_sql import REFERENCE_SQL
from conftest import data_root
from oracle import compare

JOBS = {name: next(getattr(m, name) for m in (queries, forecasting, jobs) if hasattr(m, name)) for name in REFERENCE_SQL}
FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql(spark, name, folder):
    path = os.path.join(data_root(), folder)
    bad, examples, _ = compare(JOBS[name](spark, path), REFERENCE_SQL[name], path)
    assert bad == 0, examples
