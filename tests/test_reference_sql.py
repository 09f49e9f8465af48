"""Every job against its reference SQL (DuckDB) on the small and the odd tables.

The odd tables carry nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import importlib
import inspect

import pytest

from tests_compare import compare

PLAN_MODULES = ["ledger", "portfolio", "customers", "cohorts", "weblog", "ltv", "discounts", "timeseries", "appends", "merchandising",
                "comparisons", "kpis", "summaries", "streams", "intake", "journeys", "profiles",
                "demand"]


def _cases():
    cases = []
    for name in PLAN_MODULES:
        module = importlib.import_module(f"tillroll.plans.{name}")
        for attr in sorted(dir(module)):
            if not attr.endswith("_SQL"):
                continue
            job = getattr(module, attr[:-4].lower(), None)
            if job is not None and inspect.isfunction(job):
                cases.append(pytest.param(job, getattr(module, attr), id=f"{name}.{job.__name__}"))
    return cases


CASES = _cases()


def test_every_job_has_reference_sql():
    assert len(CASES) >= 100


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", CASES)
def test_job_matches_reference_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    problems = compare(job(spark, data_dir), data_dir, sql)
    assert not problems, "\n".join(problems)
