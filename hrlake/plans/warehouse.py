"""Warehouse queries: dimensions, the HR fact, key checks and staging types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hrlake.operators import cleaning, keys, warehouse
from hrlake.operators.fact import HrFact
from hrlake.sources.tables import read_table


def _hr(spark: SparkSession, data_dir: str):
    return (read_table(spark, data_dir, "payroll"), read_table(spark, data_dir, "training"),
            read_table(spark, data_dir, "performance"))


def dim_employee(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.dim_employee(read_table(spark, data_dir, "payroll"))


def dim_job_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.dim_job_salary(read_table(spark, data_dir, "payroll"))


def dim_employee_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.dim_employee_salary(read_table(spark, data_dir, "payroll"))


def dim_training(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.dim_training(read_table(spark, data_dir, "training"))


def dim_employee_training(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.dim_employee_training(read_table(spark, data_dir, "training"))


def dim_employee_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.dim_employee_performance(read_table(spark, data_dir, "performance"))


def dim_training_review(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.dim_training_review(read_table(spark, data_dir, "training"),
                                         read_table(spark, data_dir, "performance"))


def fact_hr(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.fact_hr(*_hr(spark, data_dir))


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL or repeated employeeid per warehouse table whose declared key is employeeid.

    The per-id row counts of the pairing and the fact come from per-employee counts
    (t * max(1, r) and p * that), without materializing either fan-out.
    """
    payroll, training, performance = _hr(spark, data_dir)
    fact = HrFact(payroll, training, performance)
    tables = {
        "dim_employee": warehouse.dim_employee(payroll),
        "dim_employee_salary": warehouse.dim_employee_salary(payroll),
        "dim_employee_training": warehouse.dim_employee_training(training),
        "dim_employee_performance": warehouse.dim_employee_performance(performance),
    }
    report = keys.key_report(tables)
    # The two fan-out tables are counted per id without building them.
    for name, counts in (("dim_training_review", fact.pairing_counts()),
                         ("fact_hr", fact.row_counts(["employeeid"]))):
        report = report.unionByName(
            counts.filter(counts.employeeid.isNull() | (counts.n > 1))
            .selectExpr(f"'{name}' AS table_name", "CAST(employeeid AS BIGINT) AS employeeid", "n AS row_count"))
    return report


def staging_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.staging_types(read_table(spark, data_dir, "payroll"))


# The same results as plain SQL over tables named after the inputs (DuckDB dialect), for tests.

DIM_EMPLOYEE_SQL = """
SELECT DISTINCT employeeid, name AS employeename, gender, age, department, position AS title
FROM payroll
"""

DIM_JOB_SALARY_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY title NULLS FIRST, department NULLS FIRST, salary NULLS FIRST) AS job_id,
       title, department, salary
FROM (SELECT DISTINCT position AS title, department, salary FROM payroll)
"""

DIM_EMPLOYEE_SALARY_SQL = """
SELECT employeeid, name AS employeename, gender, age, department, position AS title,
       salary AS employeesalary, overtimepay AS bonusovertime, paymentdate AS salarydate
FROM payroll
"""

DIM_TRAINING_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY trainingname NULLS FIRST, startdate NULLS FIRST, enddate NULLS FIRST) AS trainingid,
       trainingname, startdate, enddate
FROM (SELECT DISTINCT trainingprogram AS trainingname, startdate, enddate FROM training)
"""

DIM_EMPLOYEE_TRAINING_SQL = """
SELECT employeeid, name AS employeename, trainingprogram AS trainingname, startdate, enddate, status AS iscurrent
FROM training
"""

DIM_EMPLOYEE_PERFORMANCE_SQL = """
SELECT employeeid, name AS employeename, reviewperiod AS trainingreview, rating AS trainingrating,
       comments AS performancecomment
FROM performance
"""

DIM_TRAINING_REVIEW_SQL = """
SELECT t.employeeid, t.name AS employeename, t.trainingprogram AS trainingname, t.startdate, t.enddate,
       t.status AS iscurrent, p.reviewperiod AS trainingreview, p.rating AS trainingrating,
       p.comments AS performancecomment
FROM training t LEFT JOIN performance p ON t.employeeid = p.employeeid
"""

FACT_HR_SQL = """
SELECT py.employeeid, py.name AS employeename, py.gender, py.age, py.department, py.position AS title,
       py.salary AS employeesalary, py.overtimepay AS bonusovertime, py.paymentdate AS salarydate,
       tr.trainingname, tr.startdate, tr.enddate, tr.iscurrent, tr.trainingreview, tr.trainingrating,
       tr.performancecomment
FROM payroll py
LEFT JOIN (SELECT t.employeeid, t.trainingprogram AS trainingname, t.startdate, t.enddate, t.status AS iscurrent,
                  p.reviewperiod AS trainingreview, p.rating AS trainingrating, p.comments AS performancecomment
           FROM training t LEFT JOIN performance p ON t.employeeid = p.employeeid) tr
  ON py.employeeid = tr.employeeid
"""

KEY_VIOLATIONS_SQL = f"""
WITH tables AS (
  SELECT 'dim_employee' AS table_name, employeeid FROM ({DIM_EMPLOYEE_SQL})
  UNION ALL SELECT 'dim_employee_salary', employeeid FROM payroll
  UNION ALL SELECT 'dim_employee_training', employeeid FROM training
  UNION ALL SELECT 'dim_employee_performance', employeeid FROM performance
  UNION ALL SELECT 'dim_training_review', employeeid FROM ({DIM_TRAINING_REVIEW_SQL})
  UNION ALL SELECT 'fact_hr', employeeid FROM ({FACT_HR_SQL})
)
SELECT table_name, employeeid, COUNT(*) AS row_count
FROM tables GROUP BY table_name, employeeid
HAVING employeeid IS NULL OR COUNT(*) > 1
"""

STAGING_TYPES_SQL = """
SELECT employeeid, name, gender, age, department, position, salary, overtimepay,
       CAST(paymentdate AS VARCHAR) AS paymentdate
FROM payroll
"""
