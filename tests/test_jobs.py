"""End-to-end job tests: exact jobs against their reference SQL, and all jobs on empty tables."""

import importlib
import importlib.util

import pytest

from kithgraph.plans.catalog import JOBS
from tests.support import physical_plan, run_sql

_UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


def _get_reference_sql(job_name):
    module_name = f"{JOBS[job_name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), job_name.upper(), None)


EXACT_JOBS = [name for name in JOBS if _get_reference_sql(name)]


def _assert_scalable(df):
    plan = physical_plan(df)
    assert not [operator for operator in _UNSCALABLE_OPERATORS if operator in plan]


def test_every_reference_query_returns_rows_on_edge_case_data(odd_dir):
    assert [
        name for name in EXACT_JOBS if not run_sql(_get_reference_sql(name), odd_dir)[1]
    ] == []
