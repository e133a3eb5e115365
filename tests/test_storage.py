"""Stored outputs: jobs, CSV, snapshots and database tables, read back and compared."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from conftest import assert_matches_sql, duck, rows_of
from hrlake.operators import cleaning, marts
from hrlake.operators.fact import HrFact, StoredFact
from hrlake.plans import jobs
from hrlake.plans import marts as mart_plans
from hrlake.sources.tables import read_table


def _sql_count(data_dir, sql):
    return duck(data_dir).execute(f"SELECT count(*) FROM ({sql})").fetchone()[0]


def test_build_warehouse_counts_and_rerun(spark, odd_dir):
    from hrlake.plans import warehouse as wh
    target = tempfile.mkdtemp(prefix="wh-")
    payroll, training, performance = (read_table(spark, odd_dir, n) for n in ("payroll", "training", "performance"))
    first = {r[0]: r[1] for r in jobs.build_warehouse(spark, payroll, training, performance, target).collect()}
    again = {r[0]: r[1] for r in jobs.build_warehouse(spark, payroll, training, performance, target).collect()}
    assert first == again
    expected = {"dim_employee": wh.DIM_EMPLOYEE_SQL, "dim_job_salary": wh.DIM_JOB_SALARY_SQL,
                "dim_employee_salary": wh.DIM_EMPLOYEE_SALARY_SQL, "dim_training": wh.DIM_TRAINING_SQL,
                "dim_employee_training": wh.DIM_EMPLOYEE_TRAINING_SQL,
                "dim_employee_performance": wh.DIM_EMPLOYEE_PERFORMANCE_SQL,
                "dim_training_review": wh.DIM_TRAINING_REVIEW_SQL, "fact_hr": wh.FACT_HR_SQL}
    assert first == {name: _sql_count(odd_dir, sql) for name, sql in expected.items()}
    keys = spark.read.parquet(f"{target}/key_violations")
    assert_matches_sql(keys, odd_dir, wh.KEY_VIOLATIONS_SQL)
    # Marts over the stored fact equal marts over the factorized fact.
    stored = StoredFact(spark.read.parquet(f"{target}/fact_hr"))
    factorized = HrFact(payroll, training, performance)
    for name, mart in marts.EMPLOYEE_MARTS.items():
        assert rows_of(mart(stored, "2024-10-14")) == rows_of(mart(factorized, "2024-10-14")), name


def test_build_marts_counts_and_rerun(spark, odd_dir):
    target = tempfile.mkdtemp(prefix="marts-")
    fact = HrFact(*(read_table(spark, odd_dir, n) for n in ("payroll", "training", "performance")))
    candidates = read_table(spark, odd_dir, "candidates")
    first = rows_of(jobs.build_marts(spark, fact, candidates, target, "2024-10-14"))
    second = rows_of(jobs.build_marts(spark, fact, candidates, target, "2024-10-14"))
    assert first == second
    jobs.build_marts(spark, fact, candidates, target, "2024-10-07")
    history = spark.read.parquet(f"{target}/published/employee_total")
    assert sorted(r["date"] for r in history.collect()) == [dt.date(2024, 10, 7), dt.date(2024, 10, 14)]
    counts = {r[0]: r[2] for r in first}
    sql = {name: getattr(mart_plans, f"{name.upper()}_SQL") for name in counts}
    assert counts == {name: _sql_count(odd_dir, s) for name, s in sql.items()}


def test_staging_rejects_values_that_cannot_take_their_type(spark):
    from hrlake.sources.tables import PAYROLL_SCHEMA
    rows = [("1", "A", "F", "30", "Ops", "Clerk", "100", "5", "2023-01-31"),
            ("2", "B", "M", "abc", "Ops", "Clerk", "100", "5", "2023-01-31")]
    text = spark.createDataFrame(rows, ",".join(f"{f.name} string" for f in PAYROLL_SCHEMA.fields))
    target = tempfile.mkdtemp(prefix="stage-")
    report = jobs.ingest_staging(spark, {"payroll": text}, target).first()
    assert (report["rows_read"], report["rows_loaded"], report["rows_rejected"]) == (2, 1, 1)
    good, bad = cleaning.read_conformed(spark, f"{target}/payroll", PAYROLL_SCHEMA)
    assert [r["employeeid"] for r in good.collect()] == [1] and good.schema == PAYROLL_SCHEMA
    assert [(r["employeeid"], "age" in r["reason"]) for r in bad.collect()] == [(2, True)]


def test_staging_an_empty_export(spark):
    from hrlake.sources.tables import TRAINING_SCHEMA
    target = tempfile.mkdtemp(prefix="stage-")
    report = jobs.ingest_staging(spark, {"training": spark.createDataFrame([], TRAINING_SCHEMA)}, target).first()
    assert tuple(report) == ("training", 0, 0, 0)
