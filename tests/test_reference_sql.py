"""Each job with a SQL statement of its result is compared with DuckDB
running that statement over the same tables."""

import importlib

import pytest

from quarry.plans import available_sql, reference_sql
from tests.conftest import assert_same_rows, duck_run

PLAN_MODULES = ["profiling", "crashes", "flights", "crash_models", "traffic", "intake"]


def job(name):
    for m in PLAN_MODULES:
        mod = importlib.import_module(f"quarry.plans.{m}")
        fn = getattr(mod, name, None)
        if fn is not None and getattr(fn, "__module__", "") == mod.__name__:
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("name", available_sql())
def test_job_matches_sql(spark, sf001, name):
    assert_same_rows(job(name)(spark, sf001), duck_run(sf001, reference_sql(name)))


@pytest.mark.parametrize("name", available_sql())
def test_job_matches_sql_on_odd_rows(spark, data_root, name):
    odd = f"{data_root}/odd"
    assert_same_rows(job(name)(spark, odd), duck_run(odd, reference_sql(name)))
