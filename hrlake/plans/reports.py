"""Workforce and recruitment report queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hrlake.operators import analytics
from hrlake.sources.tables import SCHEMAS, read_table


def headcount_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.headcount_by_department(read_table(spark, data_dir, "payroll"))


def approx_distinct_employees_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_distinct_employees_by_department(read_table(spark, data_dir, "payroll"))


def approx_salary_quantiles_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_salary_quantiles_by_department(read_table(spark, data_dir, "payroll"))


def monthly_payroll_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.monthly_payroll_cost(read_table(spark, data_dir, "payroll"))


def training_status_by_program(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.training_status_by_program(read_table(spark, data_dir, "training"))


def candidate_funnel_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.candidate_funnel_by_position(read_table(spark, data_dir, "candidates"))


def interview_before_application(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.interview_before_application(read_table(spark, data_dir, "candidates"))


def duplicate_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.duplicate_rows_report({name: read_table(spark, data_dir, name) for name in SCHEMAS})


def payroll_repeated_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.payroll_repeated_payments(read_table(spark, data_dir, "payroll"))


# The same results as plain SQL over tables named after the inputs (DuckDB dialect), for tests.

HEADCOUNT_BY_DEPARTMENT_SQL = """
SELECT department, COUNT(DISTINCT employeeid) AS employees, COUNT(*) AS payments FROM payroll GROUP BY department"""

MONTHLY_PAYROLL_COST_SQL = """
SELECT department, CAST(date_trunc('month', paymentdate) AS DATE) AS month, COUNT(*) AS payments,
       CAST(SUM(salary) AS BIGINT) AS total_salary, CAST(SUM(overtimepay) AS BIGINT) AS total_overtime
FROM payroll GROUP BY 1, 2"""

TRAINING_STATUS_BY_PROGRAM_SQL = """
SELECT trainingprogram, status, COUNT(*) AS enrolments, COUNT(DISTINCT employeeid) AS employees
FROM training GROUP BY 1, 2"""

CANDIDATE_FUNNEL_BY_POSITION_SQL = """
WITH f AS (
  SELECT position, COUNT(*) AS applications,
         COUNT(*) FILTER (WHERE status = 'Interviewed') AS interviewed,
         COUNT(*) FILTER (WHERE status = 'Rejected') AS rejected,
         COUNT(*) FILTER (WHERE offerstatus = 'Hired') AS hired
  FROM candidates GROUP BY position)
SELECT *, CAST(((2000 * hired + applications) // (2 * applications)) AS DOUBLE) / 1000 AS hire_rate FROM f"""

INTERVIEW_BEFORE_APPLICATION_SQL = """
WITH d AS (
  SELECT candidateid,
         CASE WHEN regexp_full_match(applicationdate, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_STRPTIME(applicationdate, '%Y-%m-%d')::DATE END AS applicationdate,
         CASE WHEN regexp_full_match(interviewdate, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_STRPTIME(interviewdate, '%Y-%m-%d')::DATE END AS interviewdate
  FROM candidates)
SELECT candidateid, applicationdate, interviewdate, CAST(applicationdate - interviewdate AS INTEGER) AS days_early
FROM d WHERE interviewdate < applicationdate"""

PAYROLL_REPEATED_PAYMENTS_SQL = """
WITH v AS (SELECT *, COUNT(*) AS c FROM payroll WHERE paymentdate IS NOT NULL GROUP BY ALL)
SELECT employeeid, paymentdate, CAST(SUM(c) AS BIGINT) AS n_rows, COUNT(*) AS variants,
       CAST(SUM(overtimepay * c) AS BIGINT) AS total_overtime
FROM v GROUP BY employeeid, paymentdate HAVING SUM(c) >= 2"""

DUPLICATE_ROWS_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT COUNT(*) FROM {t}) AS total_rows, "
    f"(SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows, "
    f"(SELECT COUNT(*) FROM {t}) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t})) AS repeated_rows"
    for t in SCHEMAS)


def employee_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.employee_tenure(read_table(spark, data_dir, "payroll"))


def review_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.review_coverage(read_table(spark, data_dir, "payroll"), read_table(spark, data_dir, "performance"))


def overtime_share_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.overtime_share_by_department(read_table(spark, data_dir, "payroll"))


EMPLOYEE_TENURE_SQL = """
WITH d AS (SELECT * FROM payroll WHERE paymentdate IS NOT NULL),
latest AS (SELECT employeeid, department AS latest_department, position AS latest_title FROM d
           QUALIFY ROW_NUMBER() OVER (PARTITION BY employeeid ORDER BY paymentdate DESC,
                                      department DESC NULLS LAST, position DESC NULLS LAST) = 1),
agg AS (SELECT employeeid, MIN(paymentdate) AS first_payment, MAX(paymentdate) AS last_payment,
               COUNT(DISTINCT date_trunc('month', paymentdate)) AS months_paid, COUNT(*) AS payments
        FROM d GROUP BY employeeid)
SELECT agg.*, latest.latest_department, latest.latest_title FROM agg JOIN latest USING (employeeid)"""

REVIEW_COVERAGE_SQL = """
WITH paid AS (SELECT DISTINCT employeeid, CAST(year(paymentdate) AS VARCHAR) || '-Q' || CAST(quarter(paymentdate) AS VARCHAR) AS quarter
              FROM payroll WHERE paymentdate IS NOT NULL),
rv AS (SELECT DISTINCT employeeid,
         CASE WHEN regexp_full_match(reviewperiod, '\\s*([0-9]{4})[-\\s][Qq]([1-4])\\s*')
              THEN regexp_extract(reviewperiod, '([0-9]{4})[-\\s][Qq]([1-4])', 1) || '-Q' || regexp_extract(reviewperiod, '([0-9]{4})[-\\s][Qq]([1-4])', 2)
              WHEN regexp_full_match(reviewperiod, '\\s*[Qq]([1-4])-([0-9]{4})\\s*')
              THEN regexp_extract(reviewperiod, '[Qq]([1-4])-([0-9]{4})', 2) || '-Q' || regexp_extract(reviewperiod, '[Qq]([1-4])-([0-9]{4})', 1)
         END AS quarter
       FROM performance),
j AS (SELECT p.quarter, COUNT(*) AS paid_employees, COUNT(r.employeeid) AS reviewed_employees
      FROM paid p LEFT JOIN (SELECT * FROM rv WHERE quarter IS NOT NULL) r
        ON p.employeeid = r.employeeid AND p.quarter = r.quarter GROUP BY p.quarter)
SELECT quarter, paid_employees, reviewed_employees,
       CAST(((2000 * reviewed_employees + paid_employees) // (2 * paid_employees)) AS DOUBLE) / 1000 AS coverage FROM j"""

OVERTIME_SHARE_BY_DEPARTMENT_SQL = """
WITH t AS (SELECT department, year(paymentdate) AS year, CAST(SUM(salary) AS BIGINT) AS total_salary,
                  CAST(SUM(overtimepay) AS BIGINT) AS total_overtime
           FROM payroll WHERE salary IS NOT NULL AND overtimepay IS NOT NULL AND paymentdate IS NOT NULL
           GROUP BY 1, 2)
SELECT department, year, total_salary, total_overtime,
       CASE WHEN total_salary + total_overtime > 0 THEN
       CAST(((2000 * total_overtime + (total_salary + total_overtime)) // (2 * (total_salary + total_overtime))) AS DOUBLE) / 1000 END AS overtime_share
FROM t"""


def attrition_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.attrition_by_department(read_table(spark, data_dir, "payroll"))


ATTRITION_BY_DEPARTMENT_SQL = f"""
WITH t AS ({EMPLOYEE_TENURE_SQL}),
m AS (SELECT MAX(date_trunc('month', last_payment)) AS last_month FROM t)
SELECT latest_department AS department, latest_title AS title,
       CAST(date_trunc('month', last_payment) AS DATE) AS leave_month, COUNT(*) AS leavers
FROM t, m WHERE date_trunc('month', last_payment) < m.last_month GROUP BY 1, 2, 3"""


def training_completion_by_program(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.training_completion_by_program(read_table(spark, data_dir, "training"))


TRAINING_COMPLETION_BY_PROGRAM_SQL = """
WITH t AS (
  SELECT trainingprogram, COUNT(*) AS enrolments,
         COUNT(*) FILTER (WHERE status = 'Completed') AS completed,
         COUNT(*) FILTER (WHERE status = 'Ongoing') AS ongoing,
         COUNT(*) FILTER (WHERE status = 'Planned') AS planned
  FROM training GROUP BY trainingprogram)
SELECT *, CAST(((2000 * completed + enrolments) // (2 * enrolments)) AS DOUBLE) / 1000 AS completion_rate FROM t"""


def training_overdue(spark: SparkSession, data_dir: str, run_date: str = "2025-01-31") -> DataFrame:
    return analytics.training_overdue(read_table(spark, data_dir, "training"), read_table(spark, data_dir, "payroll"), run_date)


TRAINING_OVERDUE_SQL = """
WITH latest AS (
  SELECT employeeid, department FROM payroll
  QUALIFY ROW_NUMBER() OVER (PARTITION BY employeeid ORDER BY paymentdate DESC NULLS LAST, department DESC NULLS LAST) = 1)
SELECT trainingprogram, department, COUNT(*) AS overdue, COUNT(DISTINCT t.employeeid) AS employees, DATE '2025-01-31' AS date
FROM training t LEFT JOIN latest USING (employeeid)
WHERE status = 'Ongoing' AND enddate < DATE '2025-01-31' GROUP BY 1, 2"""


def salary_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.salary_history(read_table(spark, data_dir, "payroll"))


SALARY_HISTORY_SQL = """
WITH states AS (
  SELECT employeeid, paymentdate, department, position, salary FROM payroll WHERE paymentdate IS NOT NULL
  QUALIFY ROW_NUMBER() OVER (PARTITION BY employeeid, paymentdate
    ORDER BY department DESC NULLS LAST, position DESC NULLS LAST, salary DESC NULLS LAST) = 1),
steps AS (
  SELECT *, LAG(paymentdate) OVER w AS previous_date, LAG(department) OVER w AS old_department,
         LAG(position) OVER w AS old_title, LAG(salary) OVER w AS old_salary
  FROM states WINDOW w AS (PARTITION BY employeeid ORDER BY paymentdate))
SELECT employeeid, paymentdate AS changed_on, previous_date, old_department, department AS new_department,
       old_title, position AS new_title, old_salary, salary AS new_salary
FROM steps WHERE previous_date IS NOT NULL AND (old_department IS DISTINCT FROM department
  OR old_title IS DISTINCT FROM position OR old_salary IS DISTINCT FROM salary)"""


def training_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.training_effect(read_table(spark, data_dir, "training"), read_table(spark, data_dir, "performance"))


TRAINING_EFFECT_SQL = """
WITH reviews AS (
  SELECT employeeid, rating, CASE
    WHEN regexp_full_match(reviewperiod, '[0-9]{4}[- ][Qq][1-4]')
      THEN CAST(left(reviewperiod, 4) AS INT) * 4 + CAST(right(reviewperiod, 1) AS INT)
    WHEN regexp_full_match(reviewperiod, '[Qq][1-4]-[0-9]{4}')
      THEN CAST(right(reviewperiod, 4) AS INT) * 4 + CAST(substr(reviewperiod, 2, 1) AS INT) END AS q
  FROM performance WHERE rating IS NOT NULL),
rated AS (SELECT employeeid, q, AVG(rating) AS rating FROM reviews WHERE q IS NOT NULL GROUP BY 1, 2),
completed AS (
  SELECT ROW_NUMBER() OVER () AS id, employeeid, trainingprogram, year(startdate) * 4 + quarter(startdate) AS s,
         year(enddate) * 4 + quarter(enddate) AS e
  FROM training WHERE status = 'Completed' AND startdate <= enddate),
compared AS (
  SELECT id, trainingprogram, arg_max(rating, q) FILTER (q < s) AS b, arg_min(rating, q) FILTER (q > e) AS a
  FROM completed LEFT JOIN rated USING (employeeid) GROUP BY 1, 2)
SELECT trainingprogram, COUNT(*) AS completions, COUNT(a + b) AS compared,
       AVG(b) FILTER (a IS NOT NULL) AS avg_before, AVG(a) FILTER (b IS NOT NULL) AS avg_after
FROM compared GROUP BY 1"""
