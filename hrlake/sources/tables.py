"""The six raw inputs and their declared column types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PAYROLL_SCHEMA = T.StructType([
    T.StructField("employeeid", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("department", T.StringType()),
    T.StructField("position", T.StringType()),
    T.StructField("salary", T.IntegerType()),
    T.StructField("overtimepay", T.IntegerType()),
    T.StructField("paymentdate", T.DateType()),
])

PERFORMANCE_SCHEMA = T.StructType([
    T.StructField("employeeid", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("reviewperiod", T.StringType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("comments", T.StringType()),
])

TRAINING_SCHEMA = T.StructType([
    T.StructField("employeeid", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("trainingprogram", T.StringType()),
    T.StructField("startdate", T.DateType()),
    T.StructField("enddate", T.DateType()),
    T.StructField("status", T.StringType()),
])

CANDIDATES_SCHEMA = T.StructType([
    T.StructField("candidateid", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("position", T.StringType()),
    T.StructField("applicationdate", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("interviewdate", T.StringType()),
    T.StructField("offerstatus", T.StringType()),
])

CANDIDATE_MESSAGES_SCHEMA = T.StructType([
    T.StructField("msg_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("msg_ts", T.TimestampType()),
])

CANDIDATE_DOCUMENTS_SCHEMA = T.StructType([
    T.StructField("doc_id", T.StringType()),
    T.StructField("doc", T.StringType()),
])

SCHEMAS = {
    "payroll": PAYROLL_SCHEMA,
    "performance": PERFORMANCE_SCHEMA,
    "training": TRAINING_SCHEMA,
    "candidates": CANDIDATES_SCHEMA,
    "candidate_messages": CANDIDATE_MESSAGES_SCHEMA,
    "candidate_documents": CANDIDATE_DOCUMENTS_SCHEMA,
}

HR_SOURCES = ("payroll", "performance", "training")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))
