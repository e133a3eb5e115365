"""Workforce and recruitment reports beyond the published marts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hrlake.functions.rounding import share_half_up
from hrlake.functions.text import iso_date, payment_quarter, quarter_number, review_quarter

# Relative standard error of the distinct-count sketch: 2^14 registers give about 0.8%.
HLL_LG_CONFIG_K = 14
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def headcount_by_department(payroll: DataFrame) -> DataFrame:
    """Distinct employees and payments per department (an employee who moved counts in each)."""
    return payroll.groupBy("department").agg(
        F.countDistinct("employeeid").alias("employees"), F.count(F.lit(1)).alias("payments"))


def approx_distinct_employees_by_department(payroll: DataFrame, lg_config_k: int = HLL_LG_CONFIG_K) -> DataFrame:
    """Distinct employees per department from mergeable HLL sketches.

    Each task builds one small sketch per department, so the shuffle carries sketches, not
    ids. Below a few hundred ids the sketch keeps exact coupons, so small counts are exact.
    """
    sketches = payroll.groupBy("department").agg(F.hll_sketch_agg("employeeid", lg_config_k).alias("_s"))
    return sketches.select("department", F.hll_sketch_estimate("_s").cast("bigint").alias("approx_employees"))


def approx_salary_quantiles_by_department(payroll: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median and 90th-percentile salary per department from mergeable quantile summaries."""
    q = F.percentile_approx("salary", [0.5, 0.9], accuracy)
    out = payroll.filter(F.col("salary").isNotNull()).groupBy("department").agg(q.alias("_q"))
    return out.select("department", F.col("_q")[0].cast("int").alias("salary_p50"),
                      F.col("_q")[1].cast("int").alias("salary_p90"))


def monthly_payroll_cost(payroll: DataFrame) -> DataFrame:
    """Payments and salary and overtime totals per (department, month)."""
    return (payroll.withColumn("month", F.trunc("paymentdate", "month"))
            .groupBy("department", "month")
            .agg(F.count(F.lit(1)).alias("payments"),
                 F.sum("salary").cast("bigint").alias("total_salary"),
                 F.sum("overtimepay").cast("bigint").alias("total_overtime")))


def training_status_by_program(training: DataFrame) -> DataFrame:
    """Enrolments and distinct employees per (programme, status)."""
    return training.groupBy("trainingprogram", "status").agg(
        F.count(F.lit(1)).alias("enrolments"), F.countDistinct("employeeid").alias("employees"))


def candidate_funnel_by_position(candidates: DataFrame) -> DataFrame:
    """Applications, interviews, rejections, hires and hire rate per position."""
    def flag(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")
    out = candidates.groupBy("position").agg(
        F.count(F.lit(1)).alias("applications"),
        flag(F.col("status") == "Interviewed").alias("interviewed"),
        flag(F.col("status") == "Rejected").alias("rejected"),
        flag(F.col("offerstatus") == "Hired").alias("hired"))
    return out.withColumn("hire_rate", share_half_up("hired", "applications", 3))


def interview_before_application(candidates: DataFrame) -> DataFrame:
    """Rows whose valid interview date precedes the valid application date, with days early."""
    dated = candidates.select("candidateid", iso_date(F.col("applicationdate")).alias("applicationdate"),
                              iso_date(F.col("interviewdate")).alias("interviewdate"))
    return (dated.filter(F.col("interviewdate") < F.col("applicationdate"))
            .withColumn("days_early", F.datediff("applicationdate", "interviewdate").cast("int")))


def _whole_row(df: DataFrame) -> list[Column]:
    """Short grouping columns that are equal for equal rows (NULLs equal, text compared exactly) and only for those.

    Simple columns are replaced by two 64-bit hashes with different seeds: among ten billion different rows, the
    chance that any two agree in both is below 10^-18. Hashes pass over NULLs, so each column's NULL flag is
    hashed too. Nested columns may hold NULLs further down and are compared as they are.
    """
    nested = [f.name for f in df.schema if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType))]
    values = [part for c in df.columns if c not in nested for part in (F.col(c), F.col(c).isNull())]
    return [F.xxhash64(F.lit(seed), *values).alias(f"_hash{seed}") for seed in (1, 2)] + [F.col(c) for c in nested]


def duplicate_rows_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Total, distinct and repeated whole rows per table.

    Rows are grouped by their hashes, so long texts stay where they are read. Copies are combined
    map-side, so a row repeated millions of times costs one partial count per task.
    """
    parts = []
    for name, df in tables.items():
        copies = df.groupBy(*_whole_row(df)).agg(F.count(F.lit(1)).alias("_c"))
        parts.append(copies.agg(F.coalesce(F.sum("_c"), F.lit(0)).cast("bigint").alias("total_rows"),
                                F.count(F.lit(1)).alias("distinct_rows"))
                     .select(F.lit(name).alias("table_name"), "total_rows", "distinct_rows",
                             (F.col("total_rows") - F.col("distinct_rows")).alias("repeated_rows")))
    return reduce(DataFrame.unionByName, parts)


def payroll_repeated_payments(payroll: DataFrame) -> DataFrame:
    """(employee, pay date) pairs held by two or more rows, with their distinct variants."""
    variants = (payroll.filter(F.col("paymentdate").isNotNull())
                .groupBy(*payroll.columns).agg(F.count(F.lit(1)).alias("_c")))
    out = variants.groupBy("employeeid", "paymentdate").agg(
        F.sum("_c").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("variants"),
        F.sum(F.col("overtimepay") * F.col("_c")).cast("bigint").alias("total_overtime"))
    return out.filter(F.col("n_rows") >= 2)


def employee_tenure(payroll: DataFrame) -> DataFrame:
    """Per employee: first and last pay date, months and payments, and latest department and title.

    The latest attributes are those of the most recent dated payment (ties broken by the
    larger department, then title; NULL ranks lowest). ``max_by`` combines per task, so the agency pool's
    many rows cost one partial row per task.
    """
    dated = payroll.filter(F.col("paymentdate").isNotNull())
    recency = F.struct(F.col("paymentdate"), F.col("department").isNotNull(), F.col("department"),
                       F.col("position").isNotNull(), F.col("position"))
    latest = F.max_by(F.struct(F.col("department"), F.col("position")), recency)
    out = dated.groupBy("employeeid").agg(
        F.min("paymentdate").alias("first_payment"), F.max("paymentdate").alias("last_payment"),
        F.countDistinct(F.trunc("paymentdate", "month")).alias("months_paid"),
        F.count(F.lit(1)).alias("payments"), latest.alias("_latest"))
    return out.select("employeeid", "first_payment", "last_payment", "months_paid", "payments",
                      F.col("_latest.department").alias("latest_department"),
                      F.col("_latest.position").alias("latest_title"))


def review_coverage(payroll: DataFrame, performance: DataFrame) -> DataFrame:
    """Per quarter: employees paid in it, how many of them have a review for it, and the share.

    Review periods written 'YYYY-Qn', 'YYYY Qn' or 'Qn-YYYY' (any case) count; others do not.
    Both sides are reduced to distinct (employee, quarter) pairs before the join.
    """
    paid = (payroll.filter(F.col("paymentdate").isNotNull())
            .select("employeeid", payment_quarter(F.col("paymentdate")).alias("quarter")).distinct())
    reviewed = (performance.select("employeeid", review_quarter(F.col("reviewperiod")).alias("quarter"))
                .filter(F.col("quarter").isNotNull()).distinct().withColumn("_reviewed", F.lit(1)))
    joined = paid.join(reviewed, ["employeeid", "quarter"], "left")
    out = joined.groupBy("quarter").agg(F.count(F.lit(1)).alias("paid_employees"),
                                        F.count("_reviewed").alias("reviewed_employees"))
    return out.withColumn("coverage", share_half_up("reviewed_employees", "paid_employees", 3))


def overtime_share_by_department(payroll: DataFrame) -> DataFrame:
    """Per department and year: salary and overtime totals and overtime's share of their sum (3 decimals).

    Only rows with both amounts and a pay date count.
    """
    rows = payroll.filter(F.col("salary").isNotNull() & F.col("overtimepay").isNotNull()
                          & F.col("paymentdate").isNotNull())
    out = rows.groupBy("department", F.year("paymentdate").alias("year")).agg(
        F.sum("salary").cast("bigint").alias("total_salary"), F.sum("overtimepay").cast("bigint").alias("total_overtime"))
    return out.withColumn("overtime_share",
                          share_half_up("total_overtime", F.col("total_salary") + F.col("total_overtime"), 3))


def attrition_by_department(payroll: DataFrame) -> DataFrame:
    """Leavers per (department, title, month of leaving).

    A leaver is an employee whose last dated payment falls in a month before the latest
    month in payroll; department and title are those of that last payment (as in
    ``employee_tenure``). The latest month is a scalar subquery over the per-employee rows.
    """
    tenure = employee_tenure(payroll)
    last_month = tenure.agg(F.max(F.trunc("last_payment", "month"))).scalar()
    leavers = tenure.withColumn("leave_month", F.trunc("last_payment", "month")).filter(
        F.col("leave_month") < last_month)
    return (leavers.groupBy(F.col("latest_department").alias("department"), F.col("latest_title").alias("title"),
                            "leave_month")
            .agg(F.count(F.lit(1)).alias("leavers")))


def training_completion_by_program(training: DataFrame) -> DataFrame:
    """Per programme: enrolments, completed, ongoing and planned (status text exact) and the completion rate.

    The rate is completed / enrolments rounded half up to 3 decimals; other spellings of a
    status ('completed', 'In Progress', NULL) count as enrolments only.
    """
    def flag(value: str):
        return F.sum(F.when(F.col("status") == value, 1).otherwise(0)).cast("bigint")
    out = training.groupBy("trainingprogram").agg(
        F.count(F.lit(1)).alias("enrolments"), flag("Completed").alias("completed"),
        flag("Ongoing").alias("ongoing"), flag("Planned").alias("planned"))
    return out.withColumn("completion_rate", share_half_up("completed", "enrolments", 3))


def training_overdue(training: DataFrame, payroll: DataFrame, run_date: str) -> DataFrame:
    """Ongoing enrolments past their end date, per programme and department of the latest payment.

    Payroll is first reduced to one row an employee, so many payments count an enrolment once.
    """
    latest = (payroll.groupBy("employeeid").agg(F.max(F.struct("paymentdate", "department")).alias("_last"))
              .select("employeeid", F.col("_last.department").alias("department")))
    day = F.lit(run_date).cast("date")
    overdue = training.filter((F.col("status") == "Ongoing") & (F.col("enddate") < day))
    return (overdue.join(latest, "employeeid", "left").groupBy("trainingprogram", "department")
            .agg(F.count(F.lit(1)).alias("overdue"), F.countDistinct("employeeid").alias("employees")).withColumn("date", day))


def salary_history(payroll: DataFrame) -> DataFrame:
    """Each change of department, title or salary from one pay date of an employee to the next.

    One state is kept for each employee and pay date before anything is ordered, so an id with very
    many payments has no more rows to order than there are days.
    """
    state = F.struct("department", "position", "salary")
    states = (payroll.filter(F.col("paymentdate").isNotNull()).groupBy("employeeid", "paymentdate")
              .agg(F.max(state).alias("_new")))
    in_order = Window.partitionBy("employeeid").orderBy("paymentdate")
    steps = states.withColumn("_old", F.lag("_new").over(in_order)).withColumn("previous_date", F.lag("paymentdate").over(in_order))
    changed = steps.filter(F.col("previous_date").isNotNull() & ~F.col("_old").eqNullSafe(F.col("_new")))
    both = [F.col(f"_{age}.{field}").alias(f"{age}_{name}") for field, name in
            (("department", "department"), ("position", "title"), ("salary", "salary")) for age in ("old", "new")]
    return changed.select("employeeid", F.col("paymentdate").alias("changed_on"), "previous_date", *both)


def training_effect(training: DataFrame, performance: DataFrame) -> DataFrame:
    """Ratings before and after each completed training, per programme.

    An employee's rating of a quarter is the mean of their reviews for it. Each completion takes the
    latest rated quarter that ended before it began and the earliest that began after it ended. An
    employee's ratings fit in one row, as there is at most one for each quarter, and equal
    completions are counted before they meet them, so no employee's rows pile up in a task.
    """
    ratings = (performance.select("employeeid", "rating", quarter_number(F.col("reviewperiod")).alias("quarter"))
               .where("rating IS NOT NULL AND quarter IS NOT NULL")
               .groupBy("employeeid", "quarter").agg(F.avg("rating").alias("rating"))
               .groupBy("employeeid").agg(F.sort_array(F.collect_list(F.struct("quarter", "rating"))).alias("ratings")))

    def quarter_of(day: str):
        return (F.year(day) * 4 + F.quarter(day) - 1).alias(day)
    completions = (training.where("status = 'Completed' AND startdate <= enddate")
                   .groupBy("employeeid", "trainingprogram", quarter_of("startdate"), quarter_of("enddate"))
                   .agg(F.count(F.lit(1)).alias("n")))
    rated = completions.join(ratings, "employeeid", "left").select(
        "trainingprogram", "n",
        F.try_element_at(F.filter("ratings", lambda r: r["quarter"] < F.col("startdate")), F.lit(-1))["rating"].alias("before"),
        F.try_element_at(F.filter("ratings", lambda r: r["quarter"] > F.col("enddate")), F.lit(1))["rating"].alias("after"))
    both = F.when(F.col("before").isNotNull() & F.col("after").isNotNull(), F.col("n"))
    return rated.groupBy("trainingprogram").agg(
        F.sum("n").alias("completions"), F.coalesce(F.sum(both), F.lit(0)).alias("compared"),
        (F.sum(both * F.col("before")) / F.sum(both)).alias("avg_before"),
        (F.sum(both * F.col("after")) / F.sum(both)).alias("avg_after"))
