"""Checks, reconciliation and training effects against SQL and on small rows made up for these tests."""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import assert_matches_sql, duck, rows_of
from hrlake.operators import analytics, checks
from hrlake.plans import checks as plans
from hrlake.plans import reports
from hrlake.sources.tables import (
    CANDIDATE_DOCUMENTS_SCHEMA, CANDIDATE_MESSAGES_SCHEMA, CANDIDATES_SCHEMA, PAYROLL_SCHEMA, PERFORMANCE_SCHEMA, TRAINING_SCHEMA)

CASES = [(plans.data_quality_check, plans.DATA_QUALITY_CHECK_SQL), (plans.reconcile_candidates, plans.RECONCILE_CANDIDATES_SQL),
         (reports.training_effect, reports.TRAINING_EFFECT_SQL)]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["odd_dir", "sf001_dir"])
def test_query_matches_sql(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(query(spark, data_dir), data_dir, sql)


def test_counts_of_the_three_stores_add_up(spark, odd_dir):
    sums = plans.reconcile_candidates(spark, odd_dir).groupBy().sum("file_rows", "topic_records", "documents").first()
    want = duck(odd_dir).execute("SELECT (SELECT COUNT(*) FROM candidates), (SELECT COUNT(*) FROM (SELECT DISTINCT msg_partition, "
                                 "msg_offset FROM candidate_messages)), (SELECT COUNT(*) FROM candidate_documents)").fetchone()
    assert tuple(sums) == want


def test_ids_of_documents(spark):
    good = ['{"CandidateID": 7}', '{"CandidateID": "7"}']
    bad = ['{"CandidateID": 7.0}', '{"CandidateID": "07"}', '{"CandidateID": "7\\n"}', '{"CandidateID": null}', "{}", "7", "[7]",
           '{"CandidateID": 99999999999999999999}', '{"CandidateID": " 7"}', '{"other": {"CandidateID": 7}}', ""]
    docs = spark.createDataFrame([(str(i), d) for i, d in enumerate(good + bad)], CANDIDATE_DOCUMENTS_SCHEMA)
    none = [spark.createDataFrame([], s) for s in (CANDIDATES_SCHEMA, CANDIDATE_MESSAGES_SCHEMA)]
    assert rows_of(checks.reconcile_candidates(*none, docs)) == [(None, 0, 0, len(bad)), (7, 0, 0, len(good))]


def test_failing_rows_are_kept_with_their_checks(spark, tmp_path):
    day = dt.date(2024, 5, 1)
    tables = {
        "payroll": spark.createDataFrame([(1, "A", "F", 30, "d", "p", 1, 1, day)], PAYROLL_SCHEMA),
        "performance": spark.createDataFrame([], PERFORMANCE_SCHEMA),
        "training": spark.createDataFrame([(1, "é" * 256, "t", day, day, "NA"), (2, "B", "t", day, dt.date(2024, 4, 30), "x"),
                                           (2, "B", "t", None, day, "x")], TRAINING_SCHEMA),
        "candidates": spark.createDataFrame(
            [(1, "A", "F", 30, "p", text, "s", None, "o") for text in ("0000-01-01", "0001-01-01", "2024-02-30", "2024-02-29", " 2024-01-01", "2024-01-01\n")],
            CANDIDATES_SCHEMA),
    }
    report = {tuple(r)[:3]: tuple(r)[3:] for r in checks.check_tables(spark, tables, str(tmp_path)).collect()}
    assert report["candidates", "applicationdate", "not_a_date"] == (6, 4)
    assert report["candidates", "interviewdate", "not_a_date"] == (6, 0)
    assert report["performance", "rating", "missing"] == (0, 0)
    kept = spark.read.parquet(f"{tmp_path}/training").select("column_name", "check_name", "employeeid")
    assert rows_of(kept) == sorted([("name", "too_long", 1), ("status", "missing", 1), ("employeeid", "unmatched", 2), ("employeeid", "unmatched", 2),
                                    ("enddate", "bad_order", 2), ("startdate", "missing", 2)], key=lambda r: [(1, repr(v)) for v in r])


def test_ratings_around_a_training(spark):
    """Quarters that overlap the training do not count, gaps are bridged and reviews of one quarter are averaged."""
    training = spark.createDataFrame(
        [(1, "A", "safety", dt.date(2023, 4, 1), dt.date(2023, 6, 30), "Completed")] * 2
        + [(2, "B", "safety", dt.date(2023, 5, 1), dt.date(2023, 5, 1), "Completed"), (1, "A", None, dt.date(2023, 5, 2), dt.date(2023, 5, 1), "Completed"),
           (1, "A", "late", dt.date(2030, 1, 1), dt.date(2030, 1, 2), "Completed"), (1, "A", "safety", None, None, "Completed")], TRAINING_SCHEMA)
    performance = spark.createDataFrame(
        [(1, "A", "F", period, rating, None) for period, rating in
         (("2022-Q3", 1.0), ("2023 q1", 2.0), ("Q1-2023", 3.0), ("2023-Q2", 9.0), ("2024-Q1", 4.0), ("2024-Q2", 5.0), (" 2023-Q3", 7.0), ("2023-Q3", None))]
        + [(2, "B", "F", "2023-Q1", 1.0, None)], PERFORMANCE_SCHEMA)
    assert rows_of(analytics.training_effect(training, performance)) == [("late", 1, 0, None, None), ("safety", 3, 2, 2.5, 4.0)]
