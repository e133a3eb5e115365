"""End-to-end jobs: staging, warehouse, marts and the dashboard export.

Each job takes input DataFrames and a target folder, writes its tables (replacing earlier
runs) and returns a small report read back from what it stored.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hrlake.operators import cleaning, keys, marts, warehouse
from hrlake.operators.fact import HrFact
from hrlake.sources import csv, snapshots
from hrlake.session import checkpoint_root
from hrlake.sources.tables import SCHEMAS
from hrlake.operators.warehouse import FACT_COLUMNS


def _count_rows(spark: SparkSession, label_col: str, label: str, path: str) -> DataFrame:
    return spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(label).alias(label_col), "row_count")


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


# Independent table writes of one job are submitted as concurrent Spark jobs, so small
# tables do not wait for each other; each write is still a distributed job.
PARALLEL_WRITES = 4


def _run_all(tasks) -> list:
    with ThreadPoolExecutor(max_workers=PARALLEL_WRITES) as pool:
        return list(pool.map(lambda task: task(), tasks))


def read_exports(spark: SparkSession, folder: str, fmt: str = "parquet",
                 names: tuple[str, ...] = ("payroll", "performance", "training")) -> dict[str, DataFrame]:
    """The HR exports of a folder: ``<name>.parquet`` tables, or ``<name>.csv`` files with a header.

    CSV columns are read as text (null tokens become NULL) so that ``ingest_staging`` can
    quarantine values that do not fit their declared type instead of failing the read.
    """
    if fmt == "csv":
        return {n: csv.read_csv_text(spark, f"{folder.rstrip('/')}/{n}.csv", SCHEMAS[n]) for n in names}
    return {n: spark.read.parquet(f"{folder.rstrip('/')}/{n}.parquet") for n in names}


def ingest_staging(spark: SparkSession, sources: dict[str, DataFrame], target: str) -> DataFrame:
    """Stage each source whole under its declared types, in one write to ``<target>/<source>``.

    Rows with a value that cannot take its type are kept apart in the same table with a reason;
    ``cleaning.read_conformed`` reads either part. Returns (source, rows_read, rows_loaded,
    rows_rejected) counted from the stored tables.
    """
    reports = []
    for name, df in sources.items():
        good, bad = cleaning.store_conformed(cleaning.conform(df, SCHEMAS[name], max_text=None), f"{target}/{name}")
        # Only the partition column is read, so the counts come from the files' footers.
        counted = good.select(F.lit(1).alias("_ok")).unionAll(bad.select(F.lit(0)))
        reports.append(counted.agg(F.count(F.lit(1)).alias("rows_read"), F.count_if(F.col("_ok") == 1).alias("rows_loaded"))
                       .select(F.lit(name).alias("source"), "rows_read", "rows_loaded",
                               (F.col("rows_read") - F.col("rows_loaded")).alias("rows_rejected")))
    return _union(reports)


def build_warehouse(spark: SparkSession, payroll: DataFrame, training: DataFrame, performance: DataFrame,
                    target: str) -> DataFrame:
    """Store the seven dimensions, the fact and a key report; return (table_name, row_count)."""
    tables = {
        "dim_employee": warehouse.dim_employee(payroll),
        "dim_job_salary": warehouse.dim_job_salary(payroll),
        "dim_employee_salary": warehouse.dim_employee_salary(payroll),
        "dim_training": warehouse.dim_training(training),
        "dim_employee_training": warehouse.dim_employee_training(training),
        "dim_employee_performance": warehouse.dim_employee_performance(performance),
        "dim_training_review": warehouse.dim_training_review(training, performance),
        "fact_hr": warehouse.fact_hr(payroll, training, performance),
    }
    _run_all([lambda n=name, df=df: df.write.mode("overwrite").parquet(f"{target}/{n}")
              for name, df in tables.items()])
    stored = {name: spark.read.parquet(f"{target}/{name}") for name in tables}
    keyed = {n: stored[n] for n in ("dim_employee", "dim_employee_salary", "dim_employee_training",
                                    "dim_employee_performance", "dim_training_review", "fact_hr")}
    keys.key_report(keyed).write.mode("overwrite").parquet(f"{target}/key_violations")
    return _union([_count_rows(spark, "table_name", n, f"{target}/{n}") for n in tables])


def run_date_once(spark: SparkSession, run_date: dt.date | str | None) -> str:
    """The job's run date: the given one, or today's date read once for the whole run."""
    if run_date is not None:
        return str(run_date)
    return str(spark.sql("SELECT current_date() AS d").first()["d"])


def build_marts(spark: SparkSession, fact: HrFact, candidates: DataFrame, target: str,
                run_date: dt.date | str | None = None, publish_url: str | None = None) -> DataFrame:
    """Compute every mart for one run date, store it as that date's partition and publish its history.

    Snapshots go to ``<target>/snapshots/<mart>`` (rerunning a date replaces only that date);
    the full history of each mart is published to ``<target>/published/<mart>`` or, with
    ``publish_url``, to a database table of the mart's name. Returns (mart, date, row_count)
    counted from the stored partition.
    """
    day = run_date_once(spark, run_date)
    if isinstance(fact, HrFact):
        fact = fact.prepared()
    computed = {name: fn(fact, day) for name, fn in marts.EMPLOYEE_MARTS.items()}
    computed.update({name: fn(candidates, day) for name, fn in marts.CANDIDATE_MARTS.items()})

    def store(name: str, mart: DataFrame) -> DataFrame:
        path = f"{target}/snapshots/{name}"
        snapshots.write_snapshot(mart, path)
        if publish_url:
            snapshots.publish_history(spark, path, publish_url, name)
        else:
            snapshots.publish_history_files(spark, path, f"{target}/published/{name}")
        stored = snapshots.read_history(spark, path).filter(F.col("date") == F.lit(day).cast("date"))
        return (stored.agg(F.count(F.lit(1)).alias("row_count"))
                .select(F.lit(name).alias("mart"), F.lit(day).cast("date").alias("date"), "row_count"))

    return _union(_run_all([lambda n=name, m=mart: store(n, m) for name, mart in computed.items()]))


def bi_export(spark: SparkSession, fact: DataFrame, candidates: DataFrame, target: str) -> DataFrame:
    """Export the full fact and candidate tables as two CSV data sets; return (file, row_count).

    Rows are counted while they are written. The fact repeats each payment for every training and
    review, so plain text would take many times the room of the inputs: files are gzipped.
    """
    files = {"employees": fact.select(*FACT_COLUMNS), "candidates": candidates}
    reports = []
    for name, df in files.items():
        written = Observation(f"{name} written")
        csv.write_csv(df.observe(written, F.count(F.lit(1)).alias("n")), f"{target}/{name}", "gzip")
        reports.append((name, written.get.get("n", 0)))
    return spark.createDataFrame(reports, "file string, row_count long")


def ingest_candidates(spark: SparkSession, candidates: DataFrame, topic_path: str, target: str,
                      document_format: str = "parquet") -> DataFrame:
    """Recruitment file -> candidate topic -> documents, surviving restarts.

    Publishes every row with missing text marked, then runs the landing and ingest streams
    until they have caught up (checkpoints under ``target``). Documents are stored as files of
    ``document_format`` (parquet, orc or json). Returns them.
    """
    from hrlake.sources import topic
    from hrlake.sources.tables import CANDIDATE_MESSAGES_SCHEMA
    from hrlake.streaming import candidates as stream
    from pyspark.sql import types as T

    topic.publish(topic.encode_candidates(cleaning.fill_unknown(candidates)), topic_path)
    raw, docs, rejects = f"{target}/raw", f"{target}/documents", f"{target}/rejects"
    stream.run_until_caught_up(stream.read_topic(spark, topic_path), stream.land(raw), f"{target}/checkpoints/land")
    raw_schema = T.StructType(CANDIDATE_MESSAGES_SCHEMA.fields + [T.StructField("offset_bucket", T.LongType())])
    stream.run_until_caught_up(stream.read_table_stream(spark, raw, raw_schema), stream.ingest(docs, rejects, document_format),
                               f"{target}/checkpoints/ingest")
    return stream.documents(spark, docs, document_format)


def documents_to_staging(spark: SparkSession, docs: DataFrame, target: str, model=None,
                         jdbc_url: str | None = None, root_table: str = "candidate_documents") -> DataFrame:
    """Flatten every document into the root table and one table per array, and store them.

    With ``model`` (a fitted hiring model) the root table also gets hire_probability and
    predicted_hire; with ``jdbc_url`` the root table is loaded into that database as
    ``root_table`` (created from its types when absent, appended otherwise). Returns
    (table_name, row_count, column_count) read back from the stored tables.
    """
    from hrlake.operators import documents, ml
    from hrlake.sources import jdbc

    # Parse once; every table and the scores read the checkpointed Variant rows.
    checkpoint_root(spark)
    parsed = documents.parsed(docs).checkpoint(eager=True)
    tables = documents.child_tables(parsed, *([documents.model_inputs()] if model is not None else []))
    if model is not None:
        tables[documents.ROOT_TABLE] = ml.score_beside(model, tables[documents.ROOT_TABLE], documents.MODEL_INPUTS)
    _run_all([lambda n=name, df=df: df.write.mode("overwrite").parquet(f"{target}/{n}") for name, df in tables.items()])
    if jdbc_url:
        jdbc.create_append(spark.read.parquet(f"{target}/{documents.ROOT_TABLE}"), jdbc_url, root_table)
    reports = []
    for name in tables:
        stored = spark.read.parquet(f"{target}/{name}")
        reports.append(stored.agg(F.count(F.lit(1)).alias("row_count"))
                       .select(F.lit(name).alias("table_name"), "row_count",
                               F.lit(len(stored.columns)).alias("column_count")))
    return _union(reports)
