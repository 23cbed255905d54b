"""Every job equals its reference SQL (DuckDB over the same tables).

Runs on the sf0.01 tables and on the small ``odd`` copy, which holds
nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from ghgspark.plans import comparison, dashboard, extracts, ingest, normalization, reconciliation
from tests.conftest import assert_same, data_dir, duck

MODULES = [comparison, normalization, reconciliation, dashboard, extracts, ingest]


def _jobs():
    out = []
    for mod in MODULES:
        for name in dir(mod):
            if name.endswith("_job"):
                sql = getattr(mod, name[: -len("_job")].upper() + "_SQL", None)
                if sql is not None:
                    out.append(pytest.param(getattr(mod, name), sql, id=f"{mod.__name__.split('.')[-1]}.{name}"))
    return out


JOBS = _jobs()


def test_every_job_with_sql_is_collected():
    assert len(JOBS) >= 77


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    root = data_dir(request.param)
    return root, duck(root)


@pytest.mark.parametrize("job,sql", JOBS)
def test_job_matches_sql(spark, tables, job, sql):
    root, con = tables
    assert_same(job(spark, root), con, sql)
