"""Checks of raw tables, and what became of each candidate between file, topic and document store."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hrlake.functions.json_types import INT, STR, field, json_type, parse_whole
from hrlake.functions.text import MISSING_MARKERS, iso_date, too_long
from hrlake.sources.topic import decode

#: Text columns that should hold dates, columns that should hold a known employee, and dates in order.
DATE_TEXT = {"candidates": ("applicationdate", "interviewdate")}
EMPLOYEE_TABLES = ("performance", "training")
ORDERED_DATES = {"training": ("startdate", "enddate")}

#: A JSON number without fraction or exponent.
WHOLE_NUMBER = r"^-?(0|[1-9][0-9]*)\z"


def column_checks(table: str, df: DataFrame) -> dict[tuple[str, str], Column]:
    """(column, check) -> condition that a row fails, for every check of a table.

    ``_known`` tells whether payroll has the row's employee.
    """
    checks = {}
    for f in df.schema.fields:
        value = F.col(f.name)
        is_text = isinstance(f.dataType, T.StringType)
        missing = value.isNull() | value.isin(*MISSING_MARKERS) if is_text else value.isNull()
        checks[f.name, "missing"] = missing
        if is_text:
            checks[f.name, "too_long"] = too_long(value)
        if f.name in DATE_TEXT.get(table, ()):
            day = iso_date(value)
            checks[f.name, "not_a_date"] = ~missing & (day.isNull() | (F.year(day) < 1))
    if table in EMPLOYEE_TABLES:
        checks["employeeid", "unmatched"] = F.col("_known").isNull()
    if table in ORDERED_DATES:
        first, last = ORDERED_DATES[table]
        checks[last, "bad_order"] = F.col(last) < F.col(first)
    return checks


def check_tables(spark: SparkSession, tables: dict[str, DataFrame], target: str) -> DataFrame:
    """Run every check of every table, keep the failing rows and count them.

    All checks of a table are conditions of one scan. A failing row is stored once for each check that it
    fails under ``<target>/<table>``, with ``column_name`` and ``check_name`` before its own columns; the
    counts come from what was stored. ``tables`` must hold payroll, whose ids the others refer to.
    Returns (table_name, column_name, check_name, rows_checked, rows_failed), checks without failures included.
    """
    known = tables["payroll"].select("employeeid").distinct().withColumn("_known", F.lit(True))
    reports = []
    for name, df in tables.items():
        checks = column_checks(name, df)
        failed = F.filter(F.array(*[F.when(failing, F.struct(F.lit(column).alias("column_name"), F.lit(check).alias("check_name")))
                                    for (column, check), failing in checks.items()]), lambda x: x.isNotNull())
        rows = df.join(known, "employeeid", "left") if name in EMPLOYEE_TABLES else df
        (rows.select(F.explode(failed).alias("_failed"), *df.columns).select("_failed.*", *df.columns)
         .write.mode("overwrite").parquet(f"{target}/{name}"))
        counts = spark.read.parquet(f"{target}/{name}").groupBy("column_name", "check_name").agg(F.count(F.lit(1)).alias("rows_failed"))
        all_checks = spark.createDataFrame(list(checks), "column_name string, check_name string")
        reports.append(all_checks.join(counts, ["column_name", "check_name"], "left").crossJoin(
            df.agg(F.count(F.lit(1)).alias("rows_checked"))).select(
                F.lit(name).alias("table_name"), "column_name", "check_name", "rows_checked",
                F.coalesce("rows_failed", F.lit(0)).cast("bigint").alias("rows_failed")))
    return reduce(DataFrame.unionByName, reports)


def document_candidate(doc: Column) -> Column:
    """The candidate id of a JSON document: a whole number, or text that is exactly one, within 64 bits."""
    value = field(parse_whole(doc), "$.CandidateID")
    text = F.try_variant_get(value, "$", "string")
    return (F.when(json_type(value) == INT, F.try_variant_get(value, "$", "bigint"))
            .when((json_type(value) == STR) & text.rlike(WHOLE_NUMBER), text.try_cast("bigint")))


def reconcile_candidates(candidates: DataFrame, messages: DataFrame, documents: DataFrame) -> DataFrame:
    """Per candidate: rows in the recruitment file, accepted topic records and stored documents.

    Records that cannot be decoded and documents without a candidate id are counted under a NULL id,
    so every column adds up to its store. The three stores are counted before they meet: a
    candidate with very many records costs one partial count per task, and nothing is joined.
    """
    records = decode(messages.dropDuplicates(["msg_partition", "msg_offset"]))
    ids = {
        "file_rows": candidates.select("candidateid"),
        "topic_records": records.select(F.when(F.col("_reason").isNull(), F.col("candidateid")).alias("candidateid")),
        "documents": documents.select(document_candidate(F.col("doc")).alias("candidateid")),
    }
    counted = [rows.select("candidateid", *[F.lit(int(name == own)).cast("bigint").alias(name) for name in ids])
               for own, rows in ids.items()]
    return reduce(DataFrame.unionByName, counted).groupBy("candidateid").agg(*[F.sum(name).alias(name) for name in ids])
