"""Dated marts over the HR fact and the recruitment file.

Every employee mart takes a fact view (``HrFact`` or ``StoredFact``) and counts fact rows,
i.e. payments x training-and-review pairs, not people. Each mart ends with a ``date`` column
holding the run date. Counts of a column count its non-NULL values, so a NULL group is kept
with count 0, while shares divide by all rows. Shares and means are rounded half up on the
exact fraction.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hrlake.functions.bands import AGE_BANDS, age_group, age_range
from hrlake.functions.rounding import mean_half_up, share_half_up
from hrlake.operators.warehouse import dim_employee

RunDate = dt.date | str


def stamp_run_date(df: DataFrame, run_date: RunDate) -> DataFrame:
    """Append the run date as column ``date``."""
    return df.withColumn("date", F.lit(str(run_date)).cast("date"))


def _nonnull_count(key: str, n: str = "n"):
    return F.when(F.col(key).isNull(), F.lit(0)).otherwise(F.col(n)).cast("bigint")


def _with_share(grouped: DataFrame, places: int, out: str) -> DataFrame:
    # The total is an uncorrelated scalar subquery over the grouped rows: no single-task
    # window and no join; Spark computes it once and inlines the value.
    total = grouped.agg(F.sum("n")).scalar()
    return (grouped.withColumn("_total", total)
            .withColumn(out, share_half_up(F.col("n"), F.col("_total"), places)).drop("_total"))


def employee_total(fact, run_date: RunDate) -> DataFrame:
    """Number of fact rows (0 for an empty fact)."""
    counts = fact.row_counts([])
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_company_emp"))
    return stamp_run_date(total, run_date)


def employees_by_age(fact, run_date: RunDate) -> DataFrame:
    """Fact rows per age value, ascending with NULL first (the NULL group counts 0)."""
    counts = fact.row_counts(["age"]).select("age", _nonnull_count("age").alias("total_emp"))
    return stamp_run_date(counts, run_date).orderBy(F.col("age").asc_nulls_first())


def employee_average_age(fact, run_date: RunDate) -> DataFrame:
    """Mean of the non-NULL ages over fact rows, rounded half up to a whole number."""
    counts = fact.row_counts(["age"])
    totals = counts.agg(
        F.sum(F.col("age").cast("decimal(38,0)") * F.col("n")).alias("_s"),
        F.sum(F.when(F.col("age").isNotNull(), F.col("n"))).alias("_n"))
    return stamp_run_date(totals.select(mean_half_up("_s", "_n").alias("avg_emp_age")), run_date)


def employees_by_age_band(fact, run_date: RunDate, bands=AGE_BANDS) -> DataFrame:
    """Fact rows per (age band, gender); a NULL band counts 0."""
    counts = fact.row_counts(["age_range", "gender"], {"age_range": age_range(F.col("age"), bands)})
    out = counts.select("age_range", "gender", _nonnull_count("age_range").alias("count_employee_age"))
    return stamp_run_date(out, run_date)


def employee_gender_ratio(fact, run_date: RunDate) -> DataFrame:
    """Fact rows per gender and each gender's share of all fact rows (3 decimals)."""
    grouped = _with_share(fact.row_counts(["gender"]), 3, "gender_ratio")
    out = grouped.select("gender", _nonnull_count("gender").alias("total_employee_per_department"),
                         "gender_ratio")
    return stamp_run_date(out, run_date)


def employee_department_ratio(fact, run_date: RunDate) -> DataFrame:
    """Each department's share of all fact rows (2 decimals)."""
    grouped = _with_share(fact.row_counts(["department"]), 2, "department_ratio")
    return stamp_run_date(grouped.select("department", "department_ratio"), run_date)


def job_title_pay(fact, run_date: RunDate) -> DataFrame:
    """Distinct (department, title, salary, overtime) combinations, by ascending salary."""
    pay = fact.payroll_rows().select("department", "title", "employeesalary", "bonusovertime").distinct()
    return stamp_run_date(pay, run_date).orderBy(F.col("employeesalary").asc_nulls_first())


def top_salary_by_title(fact, run_date: RunDate) -> DataFrame:
    """Highest salary per (department, title), by descending salary."""
    top = fact.payroll_rows().groupBy("department", "title").agg(F.max("employeesalary").alias("high_salary"))
    return stamp_run_date(top, run_date).orderBy(F.col("high_salary").desc_nulls_last())


def performance_by_title(fact, run_date: RunDate) -> DataFrame:
    """Distinct (department, title, review period, rating), by ascending review period."""
    pairs = fact.review_pairs(["department", "title"])
    return stamp_run_date(pairs, run_date).orderBy(F.col("trainingreview").asc_nulls_first())


def top_overtime(fact, run_date: RunDate, k: int = 10,
                 by: tuple[str, ...] = ("employeeid", "employeename", "title")) -> DataFrame:
    """The ``k`` groups with the highest overtime bonus, ties broken by the group columns.

    The top-k is taken per partition and merged, so no task sorts all groups.
    """
    best = fact.payroll_rows().groupBy(*by).agg(F.max("bonusovertime").alias("best_overtime"))
    order = [F.col("best_overtime").desc_nulls_last()] + [F.col(c).asc_nulls_first() for c in by]
    top = best.orderBy(*order).limit(k)
    ranked = top.withColumn("rank_no", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return stamp_run_date(ranked.select("rank_no", *by, "best_overtime"), run_date).orderBy("rank_no")


def age_band_by_department(fact, bands=AGE_BANDS) -> DataFrame:
    """Fact rows per (department, age band), NULLs included."""
    counts = fact.row_counts(["department", "age_range"], {"age_range": age_range(F.col("age"), bands)})
    return counts.select("department", "age_range", "n")


def rating_by_title(fact) -> DataFrame:
    """Rated fact rows and their mean rating per (department, title)."""
    totals = fact.rating_totals(["department", "title"])
    return totals.select("department", "title", "rated_rows",
                         F.when(F.col("rated_rows") > 0, F.col("rating_sum") / F.col("rated_rows"))
                         .alias("avg_rating"))


def candidate_total(candidates: DataFrame, run_date: RunDate) -> DataFrame:
    """Number of candidate rows, with no filter on status."""
    total = candidates.agg(F.count(F.lit(1)).alias("total_interview_candidate"))
    return stamp_run_date(total, run_date)


def candidates_by_gender(candidates: DataFrame, run_date: RunDate) -> DataFrame:
    """Candidate rows per gender value (the NULL group counts 0)."""
    counts = candidates.groupBy("gender").agg(F.count("gender").alias("total_interview_candidate"))
    return stamp_run_date(counts, run_date)


def candidates_by_age(candidates: DataFrame, run_date: RunDate) -> DataFrame:
    """Candidate rows per age, ascending with NULL first (the NULL group counts 0)."""
    counts = candidates.groupBy("age").agg(F.count("age").alias("total_candidate"))
    return stamp_run_date(counts, run_date).orderBy(F.col("age").asc_nulls_first())


def employee_gender_ratio_per_person(payroll: DataFrame, run_date: RunDate) -> DataFrame:
    """As ``employee_gender_ratio``, but over employee-dimension rows instead of fact rows."""
    grouped = dim_employee(payroll).groupBy("gender").agg(F.count(F.lit(1)).alias("n"))
    grouped = _with_share(grouped, 3, "gender_ratio")
    out = grouped.select("gender", _nonnull_count("gender").alias("total_employee_per_department"),
                         "gender_ratio")
    return stamp_run_date(out, run_date)


def age_bands(payroll: DataFrame, bands=AGE_BANDS) -> DataFrame:
    """Every payroll row with its age group and age range."""
    return payroll.select("employeeid", "paymentdate", "age",
                          age_group(F.col("age"), bands).alias("age_group"),
                          age_range(F.col("age"), bands).alias("age_range"))


def preview(df: DataFrame, order_by: list[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in a repeatable order (ascending, NULLs first), ranked from 1."""
    order = [F.col(c).asc_nulls_first() for c in order_by]
    top = df.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank_no"), *df.columns) \
        .orderBy("rank_no")


EMPLOYEE_MARTS = {
    "employee_total": employee_total,
    "employees_by_age": employees_by_age,
    "employee_average_age": employee_average_age,
    "employees_by_age_band": employees_by_age_band,
    "employee_gender_ratio": employee_gender_ratio,
    "employee_department_ratio": employee_department_ratio,
    "job_title_pay": job_title_pay,
    "top_salary_by_title": top_salary_by_title,
    "performance_by_title": performance_by_title,
    "top_overtime": top_overtime,
}

CANDIDATE_MARTS = {
    "candidate_total": candidate_total,
    "candidates_by_gender": candidates_by_gender,
    "candidates_by_age": candidates_by_age,
}
