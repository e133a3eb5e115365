"""Hand-built cases for the rules that are easy to get wrong, and property checks."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from conftest import rows_of
from hrlake.operators import cleaning, keys, marts, skew, warehouse
from hrlake.operators.fact import HrFact, StoredFact
from hrlake.operators.skew import skew_split_join
from hrlake.sources.tables import CANDIDATES_SCHEMA, PAYROLL_SCHEMA, PERFORMANCE_SCHEMA, TRAINING_SCHEMA
from hrlake.streaming import candidates as stream
from hrlake.sources.tables import CANDIDATE_MESSAGES_SCHEMA

DAY = "2024-10-14"
D = dt.date(2024, 1, 31)


def payroll_rows(spark, rows):
    return spark.createDataFrame(rows, PAYROLL_SCHEMA)


def pay(i, gender="F", age=30, dept="Ops", title="Clerk", salary=100, bonus=5, day=D, name=None):
    return (i, name or f"E{i}", gender, age, dept, title, salary, bonus, day)


def empty(spark, schema):
    return spark.createDataFrame([], schema)


def test_age_band_boundaries(spark):
    ages = [0, 19, 20, 24, 25, 39, 40, -1, None]
    df = payroll_rows(spark, [pay(i, age=a) for i, a in enumerate(ages)])
    got = {r["employeeid"]: (r["age_group"], r["age_range"]) for r in marts.age_bands(df).collect()}
    assert [got[i][1] for i in range(len(ages))] == ["1-19", "1-19", "20-24", "20-24", "25-38", "25-38", ">=39", None, None]
    assert got[5][0] == "adult" and got[6][0] == "older_adult" and got[0][0] == "teenage"


def test_fan_out_of_payments_trainings_reviews(spark):
    payroll = payroll_rows(spark, [pay(1, day=dt.date(2024, 1, 31)), pay(1, day=dt.date(2024, 2, 29)),
                                   pay(2), pay(3)])
    training = spark.createDataFrame([(1, "E1", "Safety", D, None, "Ongoing"), (1, "E1", "Excel", D, D, "Completed")],
                                     TRAINING_SCHEMA)
    performance = spark.createDataFrame(
        [(1, "E1", "F", q, 4.0, None) for q in ("2023-Q1", "2023-Q2", "2023-Q3")] + [(2, "E2", "F", "2023-Q1", 3.0, "ok")],
        PERFORMANCE_SCHEMA)
    assert warehouse.dim_training_review(training, performance).count() == 6
    fact = warehouse.fact_hr(payroll, training, performance)
    assert fact.filter("employeeid = 1").count() == 12
    # Employee 2 has a payment and a review but no training: one row, review lost.
    two = fact.filter("employeeid = 2").collect()
    assert len(two) == 1 and two[0]["employeename"] == "E2" and two[0]["trainingreview"] is None
    counts = {r["employeeid"]: r["n"] for r in HrFact(payroll, training, performance).row_counts(["employeeid"]).collect()}
    assert counts == {1: 12, 2: 1, 3: 1}
    report = keys.key_report({"fact_hr": fact})
    assert [(r["employeeid"], r["row_count"]) for r in report.collect()] == [(1, 12)]


def test_dimension_keeps_changed_attributes(spark):
    df = payroll_rows(spark, [pay(1, title="Clerk"), pay(1, title="Lead"), pay(1, title="Lead")])
    assert warehouse.dim_employee(df).count() == 2


def _fact(spark, payroll):
    return HrFact(payroll, empty(spark, TRAINING_SCHEMA), empty(spark, PERFORMANCE_SCHEMA))


def test_gender_ratio_and_average_age(spark):
    df = payroll_rows(spark, [pay(1, "F", 38), pay(2, "M", 39), pay(3, "M", None), pay(4, None, 38)])
    ratio = {r["gender"]: (r["total_employee_per_department"], r["gender_ratio"])
             for r in marts.employee_gender_ratio(_fact(spark, df), DAY).collect()}
    assert ratio == {"F": (1, 0.25), "M": (2, 0.5), None: (0, 0.25)}
    three = payroll_rows(spark, [pay(1, age=38), pay(2, age=39), pay(3, age=None)])
    assert marts.employee_average_age(_fact(spark, three), DAY).first()["avg_emp_age"] == 39.0


def test_department_share_rounds_the_exact_fraction(spark):
    rows = [pay(i, dept="Legal" if i < 29 else "Ops") for i in range(200)]
    got = {r["department"]: r["department_ratio"]
           for r in marts.employee_department_ratio(_fact(spark, payroll_rows(spark, rows)), DAY).collect()}
    assert got["Legal"] == 0.15 and got["Ops"] == 0.86


def test_marts_on_an_empty_fact(spark):
    fact = _fact(spark, empty(spark, PAYROLL_SCHEMA))
    assert marts.employee_total(fact, DAY).first()["total_company_emp"] == 0
    assert marts.employee_average_age(fact, DAY).first()["avg_emp_age"] is None
    for name in ("employees_by_age", "employees_by_age_band", "employee_gender_ratio", "employee_department_ratio",
                 "job_title_pay", "top_salary_by_title", "performance_by_title", "top_overtime"):
        assert marts.EMPLOYEE_MARTS[name](fact, DAY).count() == 0, name


def test_top_overtime_breaks_ties_by_id(spark):
    df = payroll_rows(spark, [pay(100 - i, bonus=50) for i in range(11)] + [pay(500, bonus=None)])
    top = marts.top_overtime(_fact(spark, df), DAY).collect()
    assert [r["rank_no"] for r in top] == list(range(1, 11))
    assert [r["employeeid"] for r in top] == sorted(100 - i for i in range(11))[:10]


def test_conform_rejects_bad_types_and_long_text(spark):
    schema = ",".join(f"{f.name} string" for f in PAYROLL_SCHEMA.fields)
    rows = [("1", "A", "F", "30", "Ops", "Clerk", "100", "5", "2024-01-31"),
            ("2", "B", "F", "abc", "Ops", "Clerk", "100", "5", "2024-01-31"),
            ("3", "x" * 256, "F", "30", "Ops", "Clerk", "100", "5", "2024-01-31"),
            ("4", "é" * 255, "F", "30", "Ops", "Clerk", "100", "5", "2024-01-31")]
    checked = cleaning.conform(spark.createDataFrame(rows, schema), PAYROLL_SCHEMA)
    good, bad = cleaning.split_conformed(checked)
    assert sorted(r["employeeid"] for r in good.collect()) == [1, 4]
    reasons = {r["employeeid"]: r["reason"] for r in bad.collect()}
    assert any("age" in r for r in reasons.values()) and any("name" in r for r in reasons.values())


def test_conform_candidates_dates_and_markers(spark):
    rows = [(1, "A", "unknown value", 30, "Dev", "2023-07-20", "Applied", "n/a", None),
            (2, "B", "M", 30, "Dev", "20/07/2023", "Applied", None, None),
            (3, "C", "M", 30, "Dev", "2023-13-45", "Applied", None, None),
            (4, "D", "NA", 30, "Dev", "2024-02-29", "Applied", "", "Hired")]
    good, bad = cleaning.split_conformed(cleaning.conform_candidates(spark.createDataFrame(rows, CANDIDATES_SCHEMA)))
    got = {r["candidateid"]: r for r in good.collect()}
    assert set(got) == {1, 4} and bad.count() == 2
    assert got[1]["gender"] is None and got[1]["interviewdate"] is None
    assert got[4]["applicationdate"] == dt.date(2024, 2, 29) and got[4]["gender"] is None


def test_five_sample_candidates_fill_and_drop(spark):
    # Made up for this test: four missing values in three rows.
    rows = [(1, "A", "Female", 29, "Archivist", "2024-02-01", "Interviewed", "2024-02-20", "Hired"),
            (2, "B", "Male", 52, "Welder", "2024-03-04", "Applied", "2024-05-06", None),
            (3, "C", "Female", 45, "Night Nurse", "2023-12-12", "Interviewed", "2024-01-15", None),
            (4, "D", "Male", 50, "Archivist", "2024-04-02", "Applied", "2024-04-30", "Hired"),
            (5, "E", "Male", 42, "Tailor", "2024-06-18", "Applied", None, None)]
    df = spark.createDataFrame(rows, CANDIDATES_SCHEMA)
    filled = cleaning.fill_unknown(df).collect()
    assert sum(v == "unknown value" for r in filled for v in r) == 4
    assert sorted(r["candidateid"] for r in cleaning.drop_incomplete(df).collect()) == [1, 4]
    zeros = cleaning.fill_zero(df).filter("candidateid = 5").first()
    assert zeros["interviewdate"] == "0" and zeros["offerstatus"] == "0"


def _message(partition, offset, key, value, minute):
    return (partition, offset, key, value, dt.datetime(2024, 1, 1, 0, minute))


def test_stream_ingest_resumes_without_loss_or_repeats(spark):
    # Made-up topic records: three good (two sharing a key), one malformed, one landed twice.
    good = '{{"CandidateID": {i}, "Name": "N{i}", "Gender": "F", "Age": 30, "Position": "Dev", ' \
           '"ApplicationDate": "2024-01-01", "Status": "Applied", "InterviewDate": "unknown value", ' \
           '"OfferStatus": null}}'
    first = [_message(0, 0, "1", good.format(i=1), 1), _message(0, 1, "1", good.format(i=1), 2),
             _message(1, 0, "2", good.format(i=2), 3), _message(1, 1, "3", '{"CandidateID": 3, "Name": ', 4),
             _message(1, 0, "2", good.format(i=2), 3)]
    root = tempfile.mkdtemp(prefix="topic-")
    spark.createDataFrame(first, CANDIDATE_MESSAGES_SCHEMA).write.parquet(f"{root}/topic/part=a")
    docs, rejects, raw = f"{root}/docs", f"{root}/rejects", f"{root}/raw"

    def run():
        stream.run_until_caught_up(stream.read_topic(spark, f"{root}/topic"), stream.land(raw), f"{root}/ck/land")
        from hrlake.plans.streams import RAW_SCHEMA
        stream.run_until_caught_up(stream.read_table_stream(spark, raw, RAW_SCHEMA), stream.ingest(docs, rejects),
                                   f"{root}/ck/ingest")

    run()
    spark.createDataFrame([_message(0, 2, "4", good.format(i=4), 5)], CANDIDATE_MESSAGES_SCHEMA) \
        .write.parquet(f"{root}/topic/part=b")
    run()
    run()
    stored = stream.documents(spark, docs)
    assert stored.count() == 4
    assert sorted(r["candidateid"] for r in stored.collect()) == [1, 1, 2, 4]
    assert stream.rejects(spark, rejects).count() == 1


def test_split_join_equals_plain_join(spark):
    left = spark.createDataFrame([(1, i) for i in range(50)] + [(2, 7), (2, 7), (4, 1), (None, 8)], "k int, a int")
    right = spark.createDataFrame([(1, "x"), (1, "y"), (3, "z"), (None, "n")] + [(2, f"r{i}") for i in range(40)],
                                  "k int, b string")
    counts = left.groupBy("k").count().withColumnRenamed("count", "n")
    for how in ("inner", "left"):
        plain = rows_of(left.join(right, "k", how))
        for rows_per_task in (1, 4, 30, 90, 1_000_000):
            assert plain == rows_of(skew_split_join(left, right, "k", how, rows_per_task=rows_per_task))
        assert plain == rows_of(skew_split_join(left, right, "k", how, left_counts=counts, rows_per_task=9))


def test_keys_are_split_by_their_pairs(spark):
    """No key here holds 1% of either side; one has very many pairs, others are large on one side only."""
    sizes = [(k, 1, 1) for k in range(50_000)] + [(-1, 400, 400), (-2, 450, 2), (-3, 3, 450), (-4, 450, 0)]
    counts = [spark.createDataFrame([(r[0], r[i]) for r in sizes if r[i]], "k int, n long") for i in (1, 2)]
    found = {r["k"]: (r["_left"], r["_right"]) for r in skew.split_keys(*counts, "k", rows_per_task=100).collect()}
    assert set(found) == {-1, -2, -3}
    for k, l, r in sizes[-4:-1]:
        across, down = found[k]
        assert l / across * r / down <= 100 and across * down <= 2 * l * r / 100 + 1, k


def test_rows_are_sent_with_only_the_number_of_their_cell(spark):
    left = spark.range(40).selectExpr("id % 4 AS k", "id AS v")
    splits = spark.createDataFrame([(1, 2, 3)], "k long, _left long, _right long")
    for own, other, copies in (("_left", "_right", 3), ("_right", "_left", 2)):
        placed = skew._into_cells(left, "k", splits, own, other)
        assert [(f.name, f.dataType.simpleString()) for f in placed.schema] == [("k", "bigint"), ("v", "bigint"), ("_cell", "bigint")]
        cells = [(r["k"], r["_cell"]) for r in placed.collect()]
        assert sorted(k for k, _ in cells) == [0] * 10 + [1] * 10 * copies + [2] * 10 + [3] * 10
        assert {c for k, c in cells if k == 1} == set(range(1, 7)) and {c for k, c in cells if k != 1} == {0}


def test_split_keys_have_a_proven_bound(spark, monkeypatch):
    monkeypatch.setattr(skew, "MOST_SPLIT", 10)
    counts = spark.range(1000).selectExpr("id AS k", "IF(id < 5, 100, 10) AS n")
    found = skew.split_keys(counts, counts, "k", rows_per_task=1).collect()
    assert len(found) <= 10


def test_no_task_gets_more_than_its_share_of_pairs(spark):
    left = spark.range(2000).selectExpr("1 AS k", "id AS a").unionByName(spark.range(500).selectExpr("id + 2 AS k", "id AS a"))
    right = spark.range(300).selectExpr("1 AS k", "id AS b")
    joined = skew_split_join(left.repartition(4), right, "k", "inner", rows_per_task=10_000)
    plan = joined._jdf.queryExecution().analyzed().toString()
    assert "_cell" in plan
    cells = skew._into_cells(left, "k", skew.split_keys(skew.key_counts(left, "k"), skew.key_counts(right, "k"), "k", 10_000), "_left", "_right")
    others = skew._into_cells(right, "k", skew.split_keys(skew.key_counts(left, "k"), skew.key_counts(right, "k"), "k", 10_000), "_right", "_left")
    pairs = [r["count"] for r in cells.join(others, ["k", "_cell"]).groupBy("k", "_cell").count().collect()]
    assert sum(pairs) == 600_000 and max(pairs) < 20_000


def test_dense_keys_do_not_depend_on_the_split(spark):
    base = spark.createDataFrame([(f"t{i % 13}", i % 5, None if i % 7 == 0 else i) for i in range(300)],
                                 "title string, dept int, salary int").distinct()
    one = keys.with_dense_key(base.repartition(1), "job_id", ["title", "dept", "salary"], partitions=3)
    many = keys.with_dense_key(base.repartition(9), "job_id", ["title", "dept", "salary"], partitions=5)
    assert rows_of(one) == rows_of(many)
    ids = sorted(r["job_id"] for r in one.collect())
    assert ids == list(range(1, base.count() + 1))


ids = st.sampled_from([1, 2, 3, None])
texts = st.sampled_from(["A", "a", " A", None])
pay_rows = st.lists(st.tuples(ids, texts, st.sampled_from([None, 17, 39, 40]), texts,
                              st.sampled_from([None, 100, 200]), st.sampled_from([None, 5, 9])), max_size=12)
train_rows = st.lists(st.tuples(ids, texts), max_size=5)
review_rows = st.lists(st.tuples(ids, texts, st.sampled_from([None, 1.5, 4.0])), max_size=6)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(pay_rows, train_rows, review_rows)
def test_factorized_marts_equal_marts_over_the_materialized_fact(spark, p, t, r):
    payroll = spark.createDataFrame([(i, "N", g, a, dpt, "T", s, b, D) for i, g, a, dpt, s, b in p], PAYROLL_SCHEMA)
    training = spark.createDataFrame([(i, "N", prog, D, None, "Ongoing") for i, prog in t], TRAINING_SCHEMA)
    performance = spark.createDataFrame([(i, "N", "F", period, rating, None) for i, period, rating in r],
                                        PERFORMANCE_SCHEMA)
    factorized = HrFact(payroll, training, performance)
    stored = StoredFact(warehouse.fact_hr(payroll, training, performance))
    for name, mart in marts.EMPLOYEE_MARTS.items():
        assert rows_of(mart(factorized, DAY)) == rows_of(mart(stored, DAY)), name
    assert rows_of(marts.rating_by_title(factorized)) == rows_of(marts.rating_by_title(stored))
    assert rows_of(marts.age_band_by_department(factorized)) == rows_of(marts.age_band_by_department(stored))


def test_late_record_never_replaces_newer_state(spark):
    # Made-up topic records for one candidate: the newer one lands first, a late older one after.
    value = ('{{"CandidateID": 7, "Name": "N", "Gender": "{g}", "Age": 30, "Position": "Dev", '
             '"ApplicationDate": "2024-01-01", "Status": "{s}", "InterviewDate": null, "OfferStatus": null}}')
    root = tempfile.mkdtemp(prefix="state-")
    newer = [_message(0, 5, "7", value.format(g="F", s="Interviewed"), 30)]
    older = [_message(1, 9, "7", value.format(g="M", s="Applied"), 10), _message(1, 10, "8", None, 11)]
    spark.createDataFrame(newer, CANDIDATE_MESSAGES_SCHEMA).write.parquet(f"{root}/raw/msg_partition=0/offset_bucket=0")
    spark.createDataFrame(older, CANDIDATE_MESSAGES_SCHEMA).write.parquet(f"{root}/raw/msg_partition=1/offset_bucket=0")
    from hrlake.plans.streams import DOCS_SCHEMA, RAW_SCHEMA
    raw = stream.read_table_stream(spark, f"{root}/raw", RAW_SCHEMA, max_files_per_trigger=1)
    stream.run_until_caught_up(raw, stream.ingest(f"{root}/docs", f"{root}/rejects"), f"{root}/ck/ingest")
    docs = stream.read_table_stream(spark, f"{root}/docs", DOCS_SCHEMA, max_files_per_trigger=1)
    stream.run_until_caught_up(docs, stream.latest_state(f"{root}/state"), f"{root}/ck/state")
    state = stream.current_state(spark, f"{root}/state").collect()
    assert [(r["candidateid"], r["gender"], r["status"]) for r in state] == [(7, "F", "Interviewed")]
    counts = stream.count_stream(stream.read_table_stream(spark, f"{root}/docs", DOCS_SCHEMA, max_files_per_trigger=1),
                                 "gender")
    stream.run_until_caught_up(counts, stream.running_counts("gender", f"{root}/counts"), f"{root}/ck/counts",
                               output_mode="update")
    assert sorted(map(tuple, stream.latest_counts(spark, f"{root}/counts", "gender").collect())) == [("F", 1), ("M", 1)]
    assert stream.rejects(spark, f"{root}/rejects").first()["reason"] == "value is NULL"


def test_interrupted_state_write_loses_no_candidate(spark):
    root = f"{tempfile.mkdtemp(prefix='state-')}/state"
    rows = lambda ids, offset: spark.range(*ids).selectExpr(
        "0 AS msg_partition", f"id + {offset} AS msg_offset", "CAST(id AS STRING) AS key", "id AS candidateid",
        *[f"CAST({offset} AS {kind}) AS {c}" for c, kind in (
            ("name", "STRING"), ("gender", "STRING"), ("age", "INT"), ("position", "STRING"), ("applicationdate", "STRING"),
            ("status", "STRING"), ("interviewdate", "STRING"), ("offerstatus", "STRING"))],
        "TIMESTAMP '2024-01-01' AS msg_ts")
    upsert = stream.latest_state(root)
    state = lambda: {r["candidateid"]: r["name"] for r in stream.current_state(spark, root).collect()}
    upsert(rows((0, 20), 0), 0)
    broken = rows((10, 30), 100).withColumn("name", F.expr("IF(candidateid = 29, raise_error('stopped'), name)"))
    with pytest.raises(Exception, match="stopped"):
        upsert(broken, 1)
    assert state() == {i: "0" for i in range(20)}
    for _ in range(2):
        upsert(rows((10, 30), 100), 1)
        assert state() == {i: "0" if i < 10 else "100" for i in range(30)}


def test_prepared_fact_gives_the_same_marts(spark, odd_dir):
    from hrlake.sources.tables import read_table
    fact = HrFact(*(read_table(spark, odd_dir, n) for n in ("payroll", "training", "performance")))
    prepared = fact.prepared()
    for name, mart in marts.EMPLOYEE_MARTS.items():
        assert rows_of(mart(prepared, DAY)) == rows_of(mart(fact, DAY)), name
    assert rows_of(marts.age_band_by_department(prepared)) == rows_of(marts.age_band_by_department(fact))
    assert rows_of(marts.rating_by_title(prepared)) == rows_of(marts.rating_by_title(fact))
    plan = marts.employees_by_age_band(prepared, DAY)._jdf.queryExecution().executedPlan().toString()
    assert "payroll.parquet" not in plan
