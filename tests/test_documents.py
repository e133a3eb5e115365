"""Document flattening against DuckDB's JSON functions and a plain-Python walk."""

from __future__ import annotations

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import assert_matches_sql, duck
from hrlake.operators import documents
from hrlake.plans import documents as doc_plans

SQL_CASES = [
    (doc_plans.document_scan, doc_plans.DOCUMENT_SCAN_SQL),
    (doc_plans.document_age_types, doc_plans.DOCUMENT_AGE_TYPES_SQL),
    (doc_plans.document_salary_types, doc_plans.DOCUMENT_SALARY_TYPES_SQL),
    (doc_plans.document_contact, doc_plans.DOCUMENT_CONTACT_SQL),
    (doc_plans.document_skills, doc_plans.DOCUMENT_SKILLS_SQL),
    (doc_plans.document_interviews, doc_plans.DOCUMENT_INTERVIEWS_SQL),
    (doc_plans.document_interview_panel, doc_plans.DOCUMENT_INTERVIEW_PANEL_SQL),
    (doc_plans.documents_jsonl_roundtrip, doc_plans.DOCUMENTS_JSONL_ROUNDTRIP_SQL),
]


@pytest.mark.parametrize("query,sql", SQL_CASES, ids=[q.__name__ for q, _ in SQL_CASES])
def test_document_queries_match_sql(spark, odd_dir, query, sql):
    assert_matches_sql(query(spark, odd_dir), odd_dir, sql)


def _kind(value):
    if isinstance(value, bool):
        return "bool"
    if isinstance(value, int):
        return "int"
    if isinstance(value, float):
        return "float"
    if isinstance(value, str):
        return "str"
    return None


def walk(value, table, path, out):
    """Brute-force statement of the naming rules."""
    if isinstance(value, dict):
        for key, item in value.items():
            walk(item, table, f"{path}_{key}" if path else key, out)
    elif isinstance(value, list):
        child = f"{table}_{path or 'val'}"
        for item in value:
            walk(item, child, "", out)
    elif _kind(value):
        out[(table, path or "val", _kind(value))] += 1


def test_discovered_schema_matches_python_walk(spark, odd_dir):
    expected = Counter()
    for (doc,) in duck(odd_dir).execute("SELECT doc FROM candidate_documents").fetchall():
        walk(json.loads(doc), "candidate_documents", "", expected)
    got = {(r[0], r[1], r[2]): r[3] for r in doc_plans.discover_document_schema(spark, odd_dir).collect()}
    assert got == dict(expected)


def test_mixed_types_nesting_and_empty_arrays(spark):
    # Made-up documents covering mixed types, empty arrays and nested arrays.
    rows = [("a", '{"_id": "a", "age": 30, "tags": [], "x": {"y": [[1, "b"]]}}'),
            ("b", '{"_id": "b", "age": "30", "tags": ["p", "q"], "x": {"y": []}}'),
            ("c", '{"_id": "c", "age": null, "tags": [1.5]}')]
    docs = spark.createDataFrame(rows, "doc_id string, doc string")
    types = {(r[0], r[1], r[2]): r[3] for r in documents.discover_schema(docs).collect()}
    assert types[("candidate_documents", "age", "int")] == 1
    assert types[("candidate_documents", "age", "str")] == 1
    assert types[("candidate_documents_tags", "val", "str")] == 2
    assert types[("candidate_documents_tags", "val", "float")] == 1
    assert types[("candidate_documents_x_y_val", "val", "int")] == 1
    root = {r["doc_id"]: r for r in documents.flatten_root(docs).collect()}
    assert (root["a"]["age_int"], root["a"]["age_str"]) == (30, None)
    assert (root["b"]["age_int"], root["b"]["age_str"]) == (None, "30")
    assert (root["c"]["age_int"], root["c"]["age_str"]) == (None, None)
    tables = documents.child_tables(docs)
    tags = sorted((r["doc_id"], r["pos"], r["val_str"], r["val_float"]) for r in tables["candidate_documents_tags"].collect())
    assert tags == [("b", 0, "p", None), ("b", 1, "q", None), ("c", 0, None, 1.5)]
    assert tables["candidate_documents"].count() == 3


def test_colliding_names_fail(spark):
    # Made-up document whose two key paths flatten to one name.
    docs = spark.createDataFrame([("a", '{"a_b": 1, "a": {"b": 2}}')], "doc_id string, doc string")
    with pytest.raises(Exception, match="two document paths"):
        documents.discover_schema(docs).collect()


def test_roundtrip_detects_changed_types(spark):
    a = spark.createDataFrame([("1", '{"v": 30}')], "doc_id string, doc string")
    b = spark.createDataFrame([("1", '{ "v" : 30.0 }')], "doc_id string, doc string")
    c = spark.createDataFrame([("1", '{"v":30}')], "doc_id string, doc string")
    digest = lambda df: df.select(documents.canonical_digest(df.doc)).first()[0]
    assert digest(a) != digest(b) and digest(a) == digest(c)


@pytest.mark.parametrize("one, other, same", [
    ("[4,4.0]", "[4.0,4]", False), ("[4,4.0]", "[ 4, 4.0 ]", True), ("[1e2]", "[100]", False),
    (r'{"a\"1.5":"2.5","b":-3}', r'{"b":-3,"a\"1.5":"2.5"}', True), ('{"a":"4.0"}', '{"a":4.0}', False),
    ('["' + r"\n" * 20_000 + '",1,1.0]', '["' + r"\n" * 20_000 + '",1.0,1]', False)])
def test_digest_tells_types_at_every_depth(spark, one, other, same):
    docs = spark.createDataFrame([(one, other)], "one string, other string")
    a, b = docs.select(documents.canonical_digest(docs.one), documents.canonical_digest(docs.other)).first()
    assert (a == b) is same


def test_score_documents_and_staging_tables(spark, odd_dir):
    scored = doc_plans.score_candidate_documents(spark, odd_dir)
    n_docs = duck(odd_dir).execute("SELECT count(*) FROM candidate_documents").fetchone()[0]
    int_age = duck(odd_dir).execute(
        "SELECT count(*) FROM candidate_documents WHERE json_type(doc, '$.Age') IN ('BIGINT','UBIGINT')").fetchone()[0]
    assert scored.count() == n_docs
    assert scored.filter("hire_probability IS NOT NULL").count() == int_age
    staged = {r["table_name"]: r["row_count"] for r in doc_plans.documents_to_staging(spark, odd_dir).collect()}
    assert staged["candidate_documents"] == n_docs
    skills = duck(odd_dir).execute(
        "SELECT coalesce(sum(json_array_length(doc, '$.skills')), 0) FROM candidate_documents "
        "WHERE json_type(doc, '$.skills') = 'ARRAY'").fetchone()[0]
    assert staged.get("candidate_documents_skills", 0) == skills


def test_numbers_have_the_type_they_are_written_with(spark):
    from hrlake.functions.json_types import json_type, parse_whole
    big, nines = "9" * 40, "9" * 20
    cases = {
        "7": "int", big: "int", "-" + big: "int", nines: "int", "9" * 38: "int", nines + ".0": "float", nines + ".000": "float", big + ".0": "float",
        "-" + nines + ".0": "float", nines + ".5": "float", "1e40": "float", nines + "e0": "float", f'"{nines}.0"': "str", f'"a\\"{big}"': "str",
        f"{nines} 1": None, f'{nines}"': None, "5,0]": None, "[5,0]": "array", "[5, 0 ],0]": None, f'{{"a": {nines}.0}}"': None,
    }
    df = spark.createDataFrame([(t,) for t in cases], "text string")
    assert {r[0]: r[1] for r in df.select("text", json_type(parse_whole(F.col("text")))).collect()} == cases
    kept = spark.createDataFrame([(f'{{"a": "{nines}.0 {big}", "b": {nines}.0}}',)], "text string").select(
        F.expr("1"), F.try_variant_get(parse_whole(F.col("text")), "$.a", "string"), F.try_variant_get(parse_whole(F.col("text")), "$.b", "double")).first()
    assert tuple(kept)[1:] == (f"{nines}.0 {big}", 1e20)
