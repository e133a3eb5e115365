"""Exact rounding, whole JSON values, names of flattened columns and pay history."""

from __future__ import annotations

import os
from fractions import Fraction

import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from conftest import assert_matches_sql
from hrlake.functions.json_types import json_type, parse_whole
from hrlake.functions.rounding import mean_half_up, share_half_up
from hrlake.operators import analytics, documents
from hrlake.plans import reports
from hrlake.sources import jsonl


def half_up(x: Fraction) -> int:
    return (2 * x.numerator + x.denominator) // (2 * x.denominator)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10**15), st.integers(1, 10**15)), min_size=20, max_size=60))
def test_shares_and_means_round_the_exact_fraction(spark, pairs):
    pairs = [(min(p), max(p)) for p in pairs] + [(1000, 2000001), (3849999975, 100000000)]
    rows = spark.createDataFrame(pairs, "n long, total long").select(
        "n", "total", share_half_up("n", "total", 3).alias("share"), mean_half_up("n", "total").alias("mean")).collect()
    for r in rows:
        exact = Fraction(r["n"], r["total"])
        assert r["share"] == half_up(exact * 1000) / 1000 and r["mean"] == half_up(exact)


def test_text_behind_a_json_value_is_rejected(spark, tmp_path):
    # Made up: broken and whole values.
    values = ['{"a":1}', ' {"a":[1,2]} ', '7', '{"a":1} x', '{"a":1}{"b":2}', '{"a":1}] x', '{"a":1},0] x', '{"a":1},2', '', None]
    rows = spark.createDataFrame([(v,) for v in values], "value string").select("value", parse_whole(F.col("value")).isNotNull().alias("ok"))
    assert [r["ok"] for r in rows.collect()] == [True] * 3 + [False] * 7
    path = str(tmp_path / "dump")
    spark.createDataFrame([('{"_id":"1"} garbage',)], "value string").write.text(path)
    with pytest.raises(Exception, match="(?i)json"):
        jsonl.read_documents(spark, path).collect()


def frame(spark, *texts):
    return spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "doc_id string, doc string")


def test_flattened_names_never_collide(spark):
    docs = frame(spark, '{"age":1,"age_int":5,"Name":"x"}', '{"age":"old","name":"y","doc_id":3}')
    flat = documents.flatten_root(docs)
    assert len({c.lower() for c in flat.columns}) == len(flat.columns) == 7
    first = flat.where("doc_id = '0'").first()
    assert first["age_int"] == 5 and first["age_int_2"] == 1
    with pytest.raises(ValueError, match="two arrays"):
        documents.discover_schema(frame(spark, '{"a_b":[1]}', '{"a":{"b":[2]}}'))


def test_deep_documents_and_long_integers(spark):
    deep = '{"a":' * 70 + "1" + "}" * 70
    rows = documents.discover_schema(frame(spark, deep)).collect()
    assert [(r["path"], r["type"]) for r in rows] == [("_".join("a" * 70), "int")]
    kinds = spark.createDataFrame([("99999999999999999999",), ("30.0",), ("30",)], "v string").select(json_type(F.parse_json("v")))
    assert [r[0] for r in kinds.collect()] == ["int", "float", "int"]


@pytest.mark.parametrize("query, sql", [(reports.training_overdue, reports.TRAINING_OVERDUE_SQL),
                                        (reports.salary_history, reports.SALARY_HISTORY_SQL)])
@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_history_reports_match_sql(spark, query, sql, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_matches_sql(query(spark, data_dir), data_dir, sql)


def test_repeated_rows_are_counted_exactly(spark):
    tables = {
        "texts": spark.createDataFrame([("a", None), (None, "a"), ("a", ""), ("", "a"), ("ab", ""), ("a", "b"), (None, None),
                                        ("a", None), (None, None), ("A", None), ("a ", None)], "x string, y string"),
        "numbers": spark.createDataFrame([(1, 0.0), (1, -0.0), (0, 1.0), (1, float("nan")), (1, float("nan")), (1, None),
                                          (None, 1.0), (None, 0.0)], "x int, y double"),
        "lists": spark.createDataFrame([(1, [1, None]), (1, [None, 1]), (1, [1]), (1, [1]), (1, None), (1, [])], "x int, y array<int>"),
        "empty": spark.createDataFrame([], "x int, y string"),
    }
    found = {r["table_name"]: tuple(r)[1:] for r in analytics.duplicate_rows_report(tables).collect()}
    assert found == {name: (df.count(), df.distinct().count(), df.count() - df.distinct().count()) for name, df in tables.items()}
    assert found["texts"] == (11, 9, 2) and found["numbers"] == (8, 6, 2) and found["empty"] == (0, 0, 0)


def test_repeated_rows_are_found_without_moving_texts(spark):
    table = spark.range(9).selectExpr("id", "repeat('text', CAST(id AS INT)) AS words")
    plan = analytics.duplicate_rows_report({"t": table})._jdf.queryExecution().executedPlan().toString()
    moved = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert moved and not any("words" in line for line in moved)
