"""Candidate document queries: scan, schema discovery, flattening, typed fields, dump and scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hrlake.operators import documents, ml
from hrlake.plans import jobs
from hrlake.plans.model import saved_hire_model
from hrlake.session import scratch_path
from hrlake.sources import jsonl
from hrlake.sources.tables import read_table


def _docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "candidate_documents")


def document_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.document_stats(_docs(spark, data_dir))


def discover_document_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.discover_schema(_docs(spark, data_dir))


def flatten_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.flatten_root(_docs(spark, data_dir))


def document_contact(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.contact(_docs(spark, data_dir))


def document_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.skills(_docs(spark, data_dir))


def document_interviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.interviews(_docs(spark, data_dir))


def document_interview_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.interview_panel(_docs(spark, data_dir))


def document_age_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.field_types(_docs(spark, data_dir), "Age", "age")


def document_salary_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.field_types(_docs(spark, data_dir), "expected_salary", "expected_salary")


def documents_jsonl_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump every document to JSON Lines, read the dump back strictly, and check each document."""
    docs = _docs(spark, data_dir)
    path = scratch_path(spark, "documents_jsonl")
    jsonl.write_documents(docs, path)
    back = jsonl.read_documents(spark, path)
    stored = docs.select("doc_id", documents.canonical_digest(F.col("doc")).alias("_a"))
    dumped = back.select("doc_id", documents.canonical_digest(F.col("doc")).alias("_b"))
    joined = stored.join(dumped, "doc_id", "left")
    return joined.select("doc_id", F.coalesce(F.col("_a") == F.col("_b"), F.lit(False)).alias("same"))


def documents_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every document into the root and child tables, store them, and count their rows."""
    return jobs.documents_to_staging(spark, _docs(spark, data_dir), scratch_path(spark, "document_staging"))


def score_candidate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with the saved hiring model of the recruitment file; store with the root table."""
    model = saved_hire_model(spark, data_dir)
    rows = documents.flatten_root(_docs(spark, data_dir), documents.model_inputs())
    path = scratch_path(spark, "scored_documents")
    ml.score_beside(model, rows, documents.MODEL_INPUTS).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("doc_id", "hire_probability", "predicted_hire")


# The same results as plain SQL with DuckDB JSON functions over candidate_documents, for tests.

def _typed(expr_doc: str, path: str, name: str) -> str:
    t = f"json_type({expr_doc}, '{path}')"
    return ", ".join([
        f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract({expr_doc}, '{path}') AS BIGINT) END AS {name}_int",
        f"CASE WHEN {t} = 'DOUBLE' THEN CAST(json_extract({expr_doc}, '{path}') AS DOUBLE) END AS {name}_float",
        f"CASE WHEN {t} = 'VARCHAR' THEN json_extract_string({expr_doc}, '{path}') END AS {name}_str",
        f"CASE WHEN {t} = 'BOOLEAN' THEN CAST(json_extract({expr_doc}, '{path}') AS BOOLEAN) END AS {name}_bool",
    ])


DOCUMENT_SCAN_SQL = """
SELECT doc_id, CAST(len(json_keys(doc)) AS INTEGER) AS n_fields, CAST(length(doc) AS INTEGER) AS n_chars
FROM candidate_documents"""

DOCUMENT_AGE_TYPES_SQL = f"SELECT doc_id, {_typed('doc', '$.Age', 'age')} FROM candidate_documents"

DOCUMENT_SALARY_TYPES_SQL = (
    f"SELECT doc_id, {_typed('doc', '$.expected_salary', 'expected_salary')} FROM candidate_documents")

DOCUMENT_CONTACT_SQL = """
SELECT doc_id,
  CASE WHEN json_type(doc, '$.contact.city') = 'VARCHAR' THEN json_extract_string(doc, '$.contact.city') END AS contact_city,
  CASE WHEN json_type(doc, '$.contact.remote') = 'BOOLEAN' THEN CAST(json_extract(doc, '$.contact.remote') AS BOOLEAN) END AS contact_remote,
  CASE WHEN json_type(doc, '$.contact.phone') = 'VARCHAR' THEN json_extract_string(doc, '$.contact.phone') END AS contact_phone,
  CASE WHEN json_type(doc, '$.contact.source.channel') = 'VARCHAR' THEN json_extract_string(doc, '$.contact.source.channel') END AS contact_source_channel,
  CASE WHEN json_type(doc, '$.contact.source.referrer_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(doc, '$.contact.source.referrer_id') AS BIGINT) END AS contact_source_referrer_id
FROM candidate_documents"""

DOCUMENT_SKILLS_SQL = """
WITH d AS (SELECT doc_id, json_extract(doc, '$.skills') AS s FROM candidate_documents
           WHERE json_type(doc, '$.skills') = 'ARRAY')
SELECT doc_id, CAST(i AS INTEGER) AS pos,
       CASE WHEN json_type(s, '$[' || i || ']') = 'VARCHAR' THEN json_extract_string(s, '$[' || i || ']') END AS val
FROM d, range(CAST(json_array_length(s) AS BIGINT)) AS r(i)"""

DOCUMENT_INTERVIEWS_SQL = """
WITH d AS (SELECT doc_id, json_extract(doc, '$.interviews') AS a FROM candidate_documents
           WHERE json_type(doc, '$.interviews') = 'ARRAY'),
e AS (SELECT doc_id, CAST(i AS INTEGER) AS pos, json_extract(a, '$[' || i || ']') AS x
      FROM d, range(CAST(json_array_length(a) AS BIGINT)) AS r(i))
SELECT doc_id, pos,
  CASE WHEN json_type(x, '$.round') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(x, '$.round') AS BIGINT) END AS round,
  CASE WHEN json_type(x, '$.score') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(x, '$.score') AS BIGINT) END AS score_int,
  CASE WHEN json_type(x, '$.score') = 'DOUBLE' THEN CAST(json_extract(x, '$.score') AS DOUBLE) END AS score_float
FROM e"""

DOCUMENT_INTERVIEW_PANEL_SQL = """
WITH d AS (SELECT doc_id, json_extract(doc, '$.interviews') AS a FROM candidate_documents
           WHERE json_type(doc, '$.interviews') = 'ARRAY'),
e AS (SELECT doc_id, CAST(i AS INTEGER) AS interview_pos, json_extract(a, '$[' || i || ']') AS x
      FROM d, range(CAST(json_array_length(a) AS BIGINT)) AS r(i)),
p AS (SELECT doc_id, interview_pos, json_extract(x, '$.panel') AS m FROM e WHERE json_type(x, '$.panel') = 'ARRAY')
SELECT doc_id, interview_pos, CAST(j AS INTEGER) AS pos,
       CASE WHEN json_type(m, '$[' || j || ']') = 'VARCHAR' THEN json_extract_string(m, '$[' || j || ']') END AS val
FROM p, range(CAST(json_array_length(m) AS BIGINT)) AS r(j)"""

DOCUMENTS_JSONL_ROUNDTRIP_SQL = "SELECT doc_id, TRUE AS same FROM candidate_documents"
