"""Sketch-based reports against exact counts and ranks."""

from __future__ import annotations

import os

import pytest

from conftest import data_root, duck
from hrlake.plans import reports


@pytest.mark.parametrize("scale", ["odd", "sf0.01", "sf0.1"])
def test_distinct_employee_estimates_within_bound(spark, scale):
    data_dir = os.path.join(data_root(), scale)
    exact = dict(duck(data_dir).execute(
        "SELECT department, COUNT(DISTINCT employeeid) FROM payroll GROUP BY department").fetchall())
    got = {r[0]: r[1] for r in reports.approx_distinct_employees_by_department(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for dept, n in exact.items():
        if n < 100:
            assert got[dept] == n, dept
        else:
            assert abs(got[dept] - n) <= 0.05 * n, dept


@pytest.mark.parametrize("scale", ["odd", "sf0.1"])
def test_salary_quantiles_within_rank_error(spark, scale):
    data_dir = os.path.join(data_root(), scale)
    salaries: dict = {}
    for dept, salary in duck(data_dir).execute(
            "SELECT department, salary FROM payroll WHERE salary IS NOT NULL").fetchall():
        salaries.setdefault(dept, []).append(salary)
    got = {r[0]: (r[1], r[2]) for r in reports.approx_salary_quantiles_by_department(spark, data_dir).collect()}
    assert set(got) == set(salaries)
    for dept, values in salaries.items():
        values.sort()
        n = len(values)
        for q, estimate in zip((0.5, 0.9), got[dept]):
            assert estimate in values
            ranks = [i + 1 for i, v in enumerate(values) if v == estimate]
            assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1, (dept, q)
