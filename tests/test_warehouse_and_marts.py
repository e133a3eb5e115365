"""Warehouse, mart and report queries against their SQL statements on DuckDB."""

from __future__ import annotations

import pytest

from conftest import assert_matches_sql
from hrlake.plans import cleaning, marts, reports, warehouse

CASES = [
    (warehouse.dim_employee, warehouse.DIM_EMPLOYEE_SQL),
    (warehouse.dim_job_salary, warehouse.DIM_JOB_SALARY_SQL),
    (warehouse.dim_employee_salary, warehouse.DIM_EMPLOYEE_SALARY_SQL),
    (warehouse.dim_training, warehouse.DIM_TRAINING_SQL),
    (warehouse.dim_employee_training, warehouse.DIM_EMPLOYEE_TRAINING_SQL),
    (warehouse.dim_employee_performance, warehouse.DIM_EMPLOYEE_PERFORMANCE_SQL),
    (warehouse.dim_training_review, warehouse.DIM_TRAINING_REVIEW_SQL),
    (warehouse.fact_hr, warehouse.FACT_HR_SQL),
    (warehouse.key_violations, warehouse.KEY_VIOLATIONS_SQL),
    (warehouse.staging_types, warehouse.STAGING_TYPES_SQL),
    (marts.employee_total, marts.EMPLOYEE_TOTAL_SQL),
    (marts.employees_by_age, marts.EMPLOYEES_BY_AGE_SQL),
    (marts.employee_average_age, marts.EMPLOYEE_AVERAGE_AGE_SQL),
    (marts.employees_by_age_band, marts.EMPLOYEES_BY_AGE_BAND_SQL),
    (marts.employee_gender_ratio, marts.EMPLOYEE_GENDER_RATIO_SQL),
    (marts.employee_department_ratio, marts.EMPLOYEE_DEPARTMENT_RATIO_SQL),
    (marts.job_title_pay, marts.JOB_TITLE_PAY_SQL),
    (marts.top_salary_by_title, marts.TOP_SALARY_BY_TITLE_SQL),
    (marts.performance_by_title, marts.PERFORMANCE_BY_TITLE_SQL),
    (marts.top_overtime, marts.TOP_OVERTIME_SQL),
    (marts.age_band_by_department, marts.AGE_BAND_BY_DEPARTMENT_SQL),
    (marts.rating_by_title, marts.RATING_BY_TITLE_SQL),
    (marts.candidate_total, marts.CANDIDATE_TOTAL_SQL),
    (marts.candidates_by_gender, marts.CANDIDATES_BY_GENDER_SQL),
    (marts.candidates_by_age, marts.CANDIDATES_BY_AGE_SQL),
    (marts.employee_gender_ratio_per_person, marts.EMPLOYEE_GENDER_RATIO_PER_PERSON_SQL),
    (marts.age_bands, marts.AGE_BANDS_SQL),
    (marts.preview_employees, marts.PREVIEW_EMPLOYEES_SQL),
    (reports.headcount_by_department, reports.HEADCOUNT_BY_DEPARTMENT_SQL),
    (reports.monthly_payroll_cost, reports.MONTHLY_PAYROLL_COST_SQL),
    (reports.training_status_by_program, reports.TRAINING_STATUS_BY_PROGRAM_SQL),
    (reports.candidate_funnel_by_position, reports.CANDIDATE_FUNNEL_BY_POSITION_SQL),
    (reports.interview_before_application, reports.INTERVIEW_BEFORE_APPLICATION_SQL),
    (reports.payroll_repeated_payments, reports.PAYROLL_REPEATED_PAYMENTS_SQL),
    (reports.duplicate_rows_report, reports.DUPLICATE_ROWS_REPORT_SQL),
    (reports.employee_tenure, reports.EMPLOYEE_TENURE_SQL),
    (reports.review_coverage, reports.REVIEW_COVERAGE_SQL),
    (reports.overtime_share_by_department, reports.OVERTIME_SHARE_BY_DEPARTMENT_SQL),
    (reports.attrition_by_department, reports.ATTRITION_BY_DEPARTMENT_SQL),
    (reports.training_completion_by_program, reports.TRAINING_COMPLETION_BY_PROGRAM_SQL),
    (cleaning.fill_unknown, cleaning.FILL_UNKNOWN_SQL),
    (cleaning.drop_incomplete, cleaning.DROP_INCOMPLETE_SQL),
    (cleaning.fill_zero, cleaning.FILL_ZERO_SQL),
    (cleaning.conform_payroll, cleaning.CONFORM_PAYROLL_SQL),
    (cleaning.conform_candidates, cleaning.CONFORM_CANDIDATES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_sql_on_dirty_tables(spark, odd_dir, query, sql):
    df = query(spark, odd_dir)
    assert_matches_sql(df.select(*df.columns), odd_dir, f"SELECT * FROM ({sql})")
