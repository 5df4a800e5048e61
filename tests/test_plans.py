"""Physical plans of the extracts: no Python UDF, no cartesian product, sparse aggregation."""

from __future__ import annotations

import pytest

from eavcast.operators import extract, history
from eavcast.sources.store import Store
from tests.conftest import data_dir

BANNED = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def store(spark):
    return Store(spark, data_dir("sf0.001"))


@pytest.mark.parametrize("build", [
    lambda st: extract.extract_form(st, 1),
    lambda st: extract.extract_selected(st, 3),
    lambda st: history.extract_history(st, 11),
])
def test_no_udf_or_product(store, build):
    plan = plan_of(build(store))
    for op in BANNED:
        assert op not in plan, op
    # The only nested-loop join allowed is the catalog-sized prefix match.
    for line in plan.splitlines():
        if "BroadcastNestedLoopJoin" in line:
            assert "StartsWith" in line, line


def scans_of(plan: str, table: str) -> list[str]:
    return [ln for ln in plan.splitlines() if "FileScan" in ln and f"{table}.parquet" in ln]


def test_answers_pruned_and_partially_aggregated(store):
    plan = plan_of(extract.extract_form(store, 1))
    scans = scans_of(plan, "form_responses")
    assert scans
    for ln in scans:
        schema = ln.split("ReadSchema:")[1]
        assert "entered_at" not in schema and "var_name" not in schema
        assert "IsNotNull(form_part_elem_input_id)" in ln
    assert "partial_min" in plan


def test_history_rank_is_group_limited(store):
    plan = plan_of(history.extract_history(store, 11))
    assert "WindowGroupLimit" in plan
