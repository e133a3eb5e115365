"""Cleaning and conforming queries over the recruitment file and payroll."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hrlake.operators import cleaning
from hrlake.session import scratch_path
from hrlake.sources.tables import PAYROLL_SCHEMA, read_table


def fill_unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.fill_unknown(read_table(spark, data_dir, "candidates"))


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.drop_incomplete(read_table(spark, data_dir, "candidates"))


def fill_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.fill_zero(read_table(spark, data_dir, "candidates"))


def conform_payroll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payroll rows that fit the warehouse types and text limits; the rest go to a quarantine table."""
    checked = cleaning.conform(read_table(spark, data_dir, "payroll"), PAYROLL_SCHEMA)
    good, _ = cleaning.store_conformed(checked, scratch_path(spark, "conform_payroll"))
    return good


def conform_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates typed for the warehouse; rows with bad dates or over-long text are quarantined."""
    checked = cleaning.conform_candidates(read_table(spark, data_dir, "candidates"))
    good, _ = cleaning.store_conformed(checked, scratch_path(spark, "conform_candidates"))
    return good


# The same results as plain SQL over tables named after the inputs (DuckDB dialect), for tests.

_CANDIDATE_COLUMNS = ("candidateid", "name", "gender", "age", "position", "applicationdate", "status",
                      "interviewdate", "offerstatus")
_TEXT = ("name", "gender", "position", "applicationdate", "status", "interviewdate", "offerstatus")

FILL_UNKNOWN_SQL = "SELECT " + ", ".join(
    c if c in ("candidateid", "age") else f"COALESCE({c}, 'unknown value') AS {c}"
    for c in _CANDIDATE_COLUMNS) + " FROM candidates"

DROP_INCOMPLETE_SQL = "SELECT * FROM candidates WHERE " + " AND ".join(
    f"{c} IS NOT NULL" for c in _CANDIDATE_COLUMNS)

FILL_ZERO_SQL = "SELECT " + ", ".join(
    f"COALESCE({c}, 0) AS {c}" if c in ("candidateid", "age") else f"COALESCE({c}, '0') AS {c}"
    for c in _CANDIDATE_COLUMNS) + " FROM candidates"

CONFORM_PAYROLL_SQL = """
SELECT * FROM payroll
WHERE COALESCE(length(name) <= 255, TRUE) AND COALESCE(length(gender) <= 255, TRUE)
  AND COALESCE(length(department) <= 255, TRUE) AND COALESCE(length(position) <= 255, TRUE)"""

_MARKERS = "('', 'unknown value', 'NA', 'N/A', 'n/a', 'NULL', 'None', 'NaN')"


def _unmarked(c: str) -> str:
    return f"CASE WHEN {c} IN {_MARKERS} THEN NULL ELSE {c} END"


def _date(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN TRY_STRPTIME({c}, '%Y-%m-%d')::DATE END")


CONFORM_CANDIDATES_SQL = f"""
WITH u AS (SELECT candidateid, age, {", ".join(f"{_unmarked(c)} AS {c}" for c in _TEXT)} FROM candidates),
t AS (SELECT *, {_date('applicationdate')} AS app_d, {_date('interviewdate')} AS int_d FROM u)
SELECT candidateid, name, gender, age, position, app_d AS applicationdate, status, int_d AS interviewdate, offerstatus
FROM t
WHERE (applicationdate IS NULL OR app_d IS NOT NULL) AND (interviewdate IS NULL OR int_d IS NOT NULL)
  AND {" AND ".join(f"COALESCE(length({c}) <= 255, TRUE)" for c in _TEXT)}"""
