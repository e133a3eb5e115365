"""Mart queries for one run date, computed over the factorized HR fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hrlake.operators import marts
from hrlake.operators.fact import HrFact
from hrlake.operators.warehouse import dim_employee
from hrlake.plans import RUN_DATE
from hrlake.plans.warehouse import DIM_EMPLOYEE_SQL, FACT_HR_SQL
from hrlake.sources.tables import read_table


def _hr_fact(spark: SparkSession, data_dir: str) -> HrFact:
    return HrFact(read_table(spark, data_dir, "payroll"), read_table(spark, data_dir, "training"),
                  read_table(spark, data_dir, "performance"))


def employee_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.employee_total(_hr_fact(spark, data_dir), RUN_DATE)


def employees_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.employees_by_age(_hr_fact(spark, data_dir), RUN_DATE)


def employee_average_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.employee_average_age(_hr_fact(spark, data_dir), RUN_DATE)


def employees_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.employees_by_age_band(_hr_fact(spark, data_dir), RUN_DATE)


def employee_gender_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.employee_gender_ratio(_hr_fact(spark, data_dir), RUN_DATE)


def employee_department_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.employee_department_ratio(_hr_fact(spark, data_dir), RUN_DATE)


def job_title_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.job_title_pay(_hr_fact(spark, data_dir), RUN_DATE)


def top_salary_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.top_salary_by_title(_hr_fact(spark, data_dir), RUN_DATE)


def performance_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.performance_by_title(_hr_fact(spark, data_dir), RUN_DATE)


def top_overtime(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.top_overtime(_hr_fact(spark, data_dir), RUN_DATE)


def age_band_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.age_band_by_department(_hr_fact(spark, data_dir))


def rating_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.rating_by_title(_hr_fact(spark, data_dir))


def candidate_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.candidate_total(read_table(spark, data_dir, "candidates"), RUN_DATE)


def candidates_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.candidates_by_gender(read_table(spark, data_dir, "candidates"), RUN_DATE)


def candidates_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.candidates_by_age(read_table(spark, data_dir, "candidates"), RUN_DATE)


def employee_gender_ratio_per_person(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.employee_gender_ratio_per_person(read_table(spark, data_dir, "payroll"), RUN_DATE)


def age_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.age_bands(read_table(spark, data_dir, "payroll"))


def preview_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    dim = dim_employee(read_table(spark, data_dir, "payroll"))
    return marts.preview(dim, ["employeeid", "employeename", "gender", "age", "department", "title"])


# The same results as plain SQL over tables named after the inputs (DuckDB dialect), for tests.

_FACT = f"WITH fact AS ({FACT_HR_SQL})"
_DATE = f"DATE '{RUN_DATE}'"
_RANGE = """CASE WHEN age BETWEEN 0 AND 19 THEN '1-19' WHEN age BETWEEN 20 AND 24 THEN '20-24'
                 WHEN age BETWEEN 25 AND 39 THEN '25-38' WHEN age >= 40 THEN '>=39' END"""
_GROUP = """CASE WHEN age BETWEEN 0 AND 19 THEN 'teenage' WHEN age BETWEEN 20 AND 24 THEN 'young_adult'
                 WHEN age BETWEEN 25 AND 39 THEN 'adult' WHEN age >= 40 THEN 'older_adult' END"""


def _share(n: str, total: str, places: int) -> str:
    scale = 10 ** places
    return f"CAST((({2 * scale} * {n} + {total}) // (2 * {total})) AS DOUBLE) / {scale}"


EMPLOYEE_TOTAL_SQL = f"{_FACT} SELECT COUNT(*) AS total_company_emp, {_DATE} AS date FROM fact"

EMPLOYEES_BY_AGE_SQL = f"""{_FACT}
SELECT age, COUNT(age) AS total_emp, {_DATE} AS date FROM fact GROUP BY age ORDER BY age NULLS FIRST"""

EMPLOYEE_AVERAGE_AGE_SQL = f"""{_FACT}
SELECT CAST((2 * SUM(CAST(age AS HUGEINT)) + COUNT(age)) // (2 * COUNT(age)) AS DOUBLE) AS avg_emp_age,
       {_DATE} AS date
FROM fact"""

EMPLOYEES_BY_AGE_BAND_SQL = f"""{_FACT}
SELECT age_range, gender, COUNT(age_range) AS count_employee_age, {_DATE} AS date
FROM (SELECT {_RANGE} AS age_range, gender FROM fact) GROUP BY age_range, gender"""

EMPLOYEE_GENDER_RATIO_SQL = f"""{_FACT}, g AS (SELECT gender, COUNT(gender) AS c, COUNT(*) AS n FROM fact GROUP BY gender)
SELECT gender, c AS total_employee_per_department,
       {_share('n', '(SELECT COUNT(*) FROM fact)', 3)} AS gender_ratio, {_DATE} AS date FROM g"""

EMPLOYEE_DEPARTMENT_RATIO_SQL = f"""{_FACT}, g AS (SELECT department, COUNT(*) AS n FROM fact GROUP BY department)
SELECT department, {_share('n', '(SELECT COUNT(*) FROM fact)', 2)} AS department_ratio, {_DATE} AS date FROM g"""

JOB_TITLE_PAY_SQL = f"""{_FACT}
SELECT DISTINCT department, title, employeesalary, bonusovertime, {_DATE} AS date FROM fact"""

TOP_SALARY_BY_TITLE_SQL = f"""{_FACT}
SELECT department, title, MAX(employeesalary) AS high_salary, {_DATE} AS date FROM fact GROUP BY department, title"""

PERFORMANCE_BY_TITLE_SQL = f"""{_FACT}
SELECT DISTINCT department, title, trainingreview, trainingrating, {_DATE} AS date FROM fact"""

TOP_OVERTIME_SQL = f"""{_FACT}
SELECT CAST(ROW_NUMBER() OVER (ORDER BY best_overtime DESC NULLS LAST, employeeid NULLS FIRST,
                               employeename NULLS FIRST, title NULLS FIRST) AS INTEGER) AS rank_no,
       employeeid, employeename, title, best_overtime, {_DATE} AS date
FROM (SELECT employeeid, employeename, title, MAX(bonusovertime) AS best_overtime FROM fact
      GROUP BY employeeid, employeename, title)
ORDER BY rank_no LIMIT 10"""

AGE_BAND_BY_DEPARTMENT_SQL = f"""{_FACT}
SELECT department, {_RANGE} AS age_range, COUNT(*) AS n FROM fact GROUP BY 1, 2"""

RATING_BY_TITLE_SQL = f"""{_FACT}
SELECT department, title, COUNT(trainingrating) AS rated_rows, AVG(trainingrating) AS avg_rating
FROM fact GROUP BY department, title"""

CANDIDATE_TOTAL_SQL = f"SELECT COUNT(*) AS total_interview_candidate, {_DATE} AS date FROM candidates"

CANDIDATES_BY_GENDER_SQL = f"""
SELECT gender, COUNT(gender) AS total_interview_candidate, {_DATE} AS date FROM candidates GROUP BY gender"""

CANDIDATES_BY_AGE_SQL = f"""
SELECT age, COUNT(age) AS total_candidate, {_DATE} AS date FROM candidates GROUP BY age ORDER BY age NULLS FIRST"""

EMPLOYEE_GENDER_RATIO_PER_PERSON_SQL = f"""
WITH d AS ({DIM_EMPLOYEE_SQL}), g AS (SELECT gender, COUNT(gender) AS c, COUNT(*) AS n FROM d GROUP BY gender)
SELECT gender, c AS total_employee_per_department,
       {_share('n', '(SELECT COUNT(*) FROM d)', 3)} AS gender_ratio, {_DATE} AS date FROM g"""

AGE_BANDS_SQL = f"""
SELECT employeeid, paymentdate, age, {_GROUP} AS age_group, {_RANGE} AS age_range FROM payroll"""

PREVIEW_EMPLOYEES_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY employeeid NULLS FIRST, employeename NULLS FIRST, gender NULLS FIRST,
                               age NULLS FIRST, department NULLS FIRST, title NULLS FIRST) AS INTEGER) AS rank_no, *
FROM ({DIM_EMPLOYEE_SQL}) ORDER BY rank_no LIMIT 5"""
