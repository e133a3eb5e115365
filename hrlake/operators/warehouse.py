"""The HR warehouse: seven dimensions and the fact, built from staged payroll, training and reviews.

Dimensions keep the staged values unchanged; distinct dimensions deduplicate whole rows
(NULLs equal), never by id alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hrlake.operators.keys import with_dense_key
from hrlake.operators.skew import skew_split_join

EMPLOYEE_SALARY_COLUMNS = ("employeeid", "employeename", "gender", "age", "department", "title",
                           "employeesalary", "bonusovertime", "salarydate")
REVIEW_COLUMNS = ("trainingreview", "trainingrating", "performancecomment")
TRAINING_COLUMNS = ("employeeid", "employeename", "trainingname", "startdate", "enddate", "iscurrent")
FACT_COLUMNS = EMPLOYEE_SALARY_COLUMNS + TRAINING_COLUMNS[2:] + REVIEW_COLUMNS


def dim_employee_salary(payroll: DataFrame) -> DataFrame:
    """Every payroll row, renamed to the warehouse's column names."""
    return payroll.select(
        "employeeid", F.col("name").alias("employeename"), "gender", "age", "department",
        F.col("position").alias("title"), F.col("salary").alias("employeesalary"),
        F.col("overtimepay").alias("bonusovertime"), F.col("paymentdate").alias("salarydate"))


def dim_employee(payroll: DataFrame) -> DataFrame:
    """Each distinct combination of employee attributes (an employee who moved has several rows)."""
    return (payroll.select("employeeid", F.col("name").alias("employeename"), "gender", "age",
                           "department", F.col("position").alias("title"))
            .distinct())


def dim_job_salary(payroll: DataFrame) -> DataFrame:
    """Distinct (title, department, salary) with a surrogate ``job_id`` numbered from 1."""
    jobs = payroll.select(F.col("position").alias("title"), "department", "salary").distinct()
    return with_dense_key(jobs, "job_id", ["title", "department", "salary"])


def dim_employee_training(training: DataFrame) -> DataFrame:
    """Every training enrolment, renamed; ``iscurrent`` holds the status text."""
    return training.select(
        "employeeid", F.col("name").alias("employeename"), F.col("trainingprogram").alias("trainingname"),
        "startdate", "enddate", F.col("status").alias("iscurrent"))


def dim_training(training: DataFrame) -> DataFrame:
    """Distinct (programme, start, end) with a surrogate ``trainingid`` numbered from 1."""
    programmes = training.select(F.col("trainingprogram").alias("trainingname"), "startdate", "enddate").distinct()
    return with_dense_key(programmes, "trainingid", ["trainingname", "startdate", "enddate"])


def dim_employee_performance(performance: DataFrame) -> DataFrame:
    """Every review row without gender, renamed."""
    return performance.select(
        "employeeid", F.col("name").alias("employeename"), F.col("reviewperiod").alias("trainingreview"),
        F.col("rating").alias("trainingrating"), F.col("comments").alias("performancecomment"))


def dim_training_review(training: DataFrame, performance: DataFrame, **skew) -> DataFrame:
    """Each training enrolment paired with every review of the same employee (left join on id).

    Reviews of employees without training are dropped, as the pairing starts from training.
    Ids with very many pairs are split across tasks.
    """
    left = dim_employee_training(training)
    right = dim_employee_performance(performance).drop("employeename")
    return skew_split_join(left, right, "employeeid", "left", **skew).select(*TRAINING_COLUMNS, *REVIEW_COLUMNS)


def pairing_counts(training: DataFrame, performance: DataFrame) -> DataFrame:
    """Rows per employeeid of the training-and-review pairing: t * max(1, r) (NULL ids: t)."""
    trainings = training.groupBy("employeeid").agg(F.count(F.lit(1)).alias("_t"))
    reviews = performance.groupBy("employeeid").agg(F.count(F.lit(1)).alias("_r"))
    return trainings.join(reviews, "employeeid", "left").select(
        "employeeid", (F.col("_t") * F.greatest(F.coalesce(F.col("_r"), F.lit(0)), F.lit(1))).cast("bigint").alias("n"))


def fact_hr(payroll: DataFrame, training: DataFrame, performance: DataFrame, **skew) -> DataFrame:
    """Each payment joined with every training-and-review pair of the same employee.

    Ids with very many fact rows are split across tasks (see ``skew_split_join``); their number is
    known from per-employee counts, without building the pairs. The fan-out is p x t x max(1, r)
    rows per employee; marts that only count or dedupe should use ``hrlake.operators.fact.HrFact``.
    """
    pairs = dim_training_review(training, performance, **skew).drop("employeename")
    return skew_split_join(dim_employee_salary(payroll), pairs, "employeeid", "left",
                           right_counts=pairing_counts(training, performance), **skew).select(*FACT_COLUMNS)
