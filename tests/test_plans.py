"""Physical plan properties: everything stays in the JVM and scans read only what they need."""

from __future__ import annotations

import inspect

import pytest

from hrlake.plans import cleaning, documents, marts, reports, warehouse

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
LAZY_MODULES = (warehouse, marts, reports, documents)
EAGER = {"documents_jsonl_roundtrip", "documents_to_staging", "score_candidate_documents",
         "dim_job_salary", "dim_training", "discover_document_schema", "flatten_documents"}


def _queries():
    for module in LAZY_MODULES + (cleaning,):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params == ["spark", "data_dir"] and name not in EAGER \
                    and not name.startswith("_") \
                    and not name.startswith("conform"):
                yield name, fn


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name,fn", list(_queries()), ids=[n for n, _ in _queries()])
def test_no_python_in_plan(spark, small_dir, name, fn):
    plan = plan_text(fn(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES), name


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = plan_text(reports.headcount_by_department(spark, small_dir))
    assert "ReadSchema: struct<employeeid:bigint,department:string>" in plan
    plan = plan_text(marts.employees_by_age(spark, small_dir))
    payroll_scan = [line for line in plan.splitlines() if "payroll.parquet" in line]
    assert payroll_scan and all("salary" not in line and "name" not in line for line in payroll_scan)


def test_fact_join_splits_large_ids(spark, odd_dir):
    plan = plan_text(warehouse.fact_hr(spark, odd_dir))
    assert "xxhash64" in plan and "_cell" in plan
