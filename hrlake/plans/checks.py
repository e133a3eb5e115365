"""Queries that check the inputs against their rules and against each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hrlake.functions.text import MAX_TEXT_LENGTH, MISSING_MARKERS
from hrlake.operators import checks
from hrlake.plans.streams import ACCEPTED_RECORDS_SQL
from hrlake.session import scratch_path
from hrlake.sources.tables import SCHEMAS, read_table

CHECKED_TABLES = ("payroll", "performance", "training", "candidates")


def data_quality_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failures per table, column and check; the failing rows are stored."""
    tables = {name: read_table(spark, data_dir, name) for name in CHECKED_TABLES}
    return checks.check_tables(spark, tables, scratch_path(spark, "failed_checks"))


def reconcile_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each candidate occurs in the recruitment file, on the topic and in the document store."""
    return checks.reconcile_candidates(*(read_table(spark, data_dir, name)
                                         for name in ("candidates", "candidate_messages", "candidate_documents")))


def _check_sql(table: str, column: str, check: str, failing: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, '{check}' AS check_name, COUNT(*) AS rows_checked, "
            f"COUNT(*) FILTER ({failing}) AS rows_failed FROM {table}")


def _checks_sql() -> str:
    markers = ", ".join(f"'{m}'" for m in MISSING_MARKERS)
    parts = []
    for table in CHECKED_TABLES:
        for f in SCHEMAS[table].fields:
            is_text = f.dataType.simpleString() == "string"
            missing = f"{f.name} IS NULL" + f" OR {f.name} IN ({markers})" * is_text
            parts.append(_check_sql(table, f.name, "missing", missing))
            if is_text:
                parts.append(_check_sql(table, f.name, "too_long", f"length({f.name}) > {MAX_TEXT_LENGTH}"))
    for column in ("applicationdate", "interviewdate"):
        parts.append(_check_sql("candidates", column, "not_a_date", f"""{column} NOT IN ({markers}) AND NOT (
            regexp_full_match({column}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {column} >= '0001' AND TRY_CAST({column} AS DATE) IS NOT NULL)"""))
    for table in ("performance", "training"):
        parts.append(_check_sql(table, "employeeid", "unmatched", "employeeid NOT IN (SELECT employeeid FROM payroll)"))
    parts.append(_check_sql("training", "enddate", "bad_order", "enddate < startdate"))
    return "\nUNION ALL ".join(parts)


DATA_QUALITY_CHECK_SQL = _checks_sql()

RECONCILE_CANDIDATES_SQL = f"""
WITH accepted AS ({ACCEPTED_RECORDS_SQL}),
records AS (SELECT DISTINCT msg_partition, msg_offset FROM candidate_messages),
ids AS (
  SELECT candidateid, 1 AS f, 0 AS t, 0 AS d FROM candidates
  UNION ALL SELECT candidateid, 0, 1, 0 FROM records LEFT JOIN accepted USING (msg_partition, msg_offset)
  UNION ALL SELECT CASE
      WHEN json_type(doc, '$.CandidateID') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(doc, '$.CandidateID') AS BIGINT)
      WHEN json_type(doc, '$.CandidateID') = 'VARCHAR'
        AND regexp_full_match(json_extract_string(doc, '$.CandidateID'), '-?(0|[1-9][0-9]*)')
        THEN TRY_CAST(json_extract_string(doc, '$.CandidateID') AS BIGINT) END, 0, 0, 1
    FROM candidate_documents)
SELECT candidateid, CAST(SUM(f) AS BIGINT) AS file_rows, CAST(SUM(t) AS BIGINT) AS topic_records, CAST(SUM(d) AS BIGINT) AS documents
FROM ids GROUP BY candidateid"""
