"""JSON Lines dumps of a document collection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hrlake.functions.json_types import parse_or_fail
from hrlake.operators.documents import jsonl_lines


def write_documents(docs: DataFrame, path: str) -> None:
    """Write each document (column ``doc``, JSON text) as one line, replacing an old dump."""
    jsonl_lines(docs).write.mode("overwrite").text(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read a dump back as (doc_id from each object's ``_id``, doc); an unparsable line fails the read."""
    lines = spark.read.text(path)
    parsed = lines.select(F.col("value").alias("doc"), parse_or_fail(F.col("value")).alias("_v"))
    return parsed.select(F.try_variant_get(F.col("_v"), "$._id", "string").alias("doc_id"), "doc")


def read_collection(spark: SparkSession, source: str, fmt: str = "parquet",
                    options: dict[str, str] | None = None) -> DataFrame:
    """Every document of a collection as (doc_id, doc JSON text), unfiltered.

    'parquet' reads a stored (doc_id, doc) table, 'jsonl' a JSON Lines dump; any other
    format (for example 'mongodb' with its connector options) is loaded through Spark and
    each row serialized to JSON, its ``_id`` becoming doc_id.
    """
    if fmt == "parquet":
        return spark.read.parquet(source).select("doc_id", "doc")
    if fmt == "jsonl":
        return read_documents(spark, source)
    rows = spark.read.format(fmt).options(**(options or {})).load(source)
    return rows.select(F.col("_id").cast("string").alias("doc_id"),
                       F.to_json(F.struct(*[F.col(c) for c in rows.columns])).alias("doc"))
