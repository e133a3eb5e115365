"""Idempotent micro-batch sinks.

``foreachBatch`` may run a batch again after a failure, so each sink writes in a way that a
repeat changes nothing:

* position tables (raw records, documents, rejects, scores) append only rows whose
  (msg_partition, msg_offset) is not stored yet. The tables are partitioned by topic
  partition and an offset bucket, and the check opens only the folders the batch can write to;
* per-batch logs (state updates, running counts) replace the batch's own ``batch_id``
  partition;
* merged logs are cut into runs of batches. Before the first batch of a run is stored, all that
  came before is merged into one base table, so a reader opens one base and one run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

POSITION = ("msg_partition", "msg_offset")
BUCKET = "offset_bucket"
BUCKET_WIDTH = 1 << 20


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def append_new_positions(batch: DataFrame, path: str, bucket_width: int = BUCKET_WIDTH, fmt: str = "parquet") -> None:
    """Append the batch's rows whose position is not yet stored at ``path`` (one row per position).

    ``fmt`` is any file format of Spark that keeps the rows' types under a given schema.
    """
    rows = batch.dropDuplicates(list(POSITION)).withColumn(
        BUCKET, F.floor(F.col("msg_offset") / F.lit(bucket_width)).cast("bigint"))
    stored = stored_positions(rows, path, fmt) if path_exists(batch.sparkSession, path) else None
    if stored is not None:
        rows = rows.join(stored, ["msg_partition", BUCKET, "msg_offset"], "left_anti")
    rows.write.mode("append").partitionBy("msg_partition", BUCKET).format(fmt).save(path)


def stored_positions(rows: DataFrame, path: str, fmt: str = "parquet") -> DataFrame | None:
    """Stored positions in the folders that ``rows`` would be written to; None if there is none yet.

    A batch writes one folder for each topic partition and offset bucket, so their list is as short as
    that of the files it writes. Other folders are neither listed nor read, however long the table's past.
    """
    folders = [f"{path}/msg_partition={r['msg_partition']}/{BUCKET}={r[BUCKET]}"
               for r in rows.select("msg_partition", BUCKET).distinct().collect()]
    found = sorted(folder for folder in folders if path_exists(rows.sparkSession, folder))
    if not found:
        return None
    return (rows.sparkSession.read.schema(rows.schema).option("basePath", path).format(fmt).load(found)
            .select("msg_partition", BUCKET, "msg_offset"))


def read_log(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A per-batch log with its ``batch_id``; empty when no batch has stored rows yet."""
    full = StructType(schema.fields + [StructField("batch_id", LongType())])
    if not path_exists(spark, path):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(path)


def replace_batch(batch: DataFrame, batch_id: int, path: str) -> None:
    """Write the batch under its own ``batch_id`` partition, replacing an earlier attempt."""
    (batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))


def read_positions(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """A position table's rows (``schema`` order) without its partition helpers; empty if nothing was stored."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    full = StructType(schema.fields + [StructField(BUCKET, LongType())])
    return spark.read.schema(full).format(fmt).load(path).select(*schema.fieldNames())


def newest_base(spark: SparkSession, path: str, before: int | None = None) -> int:
    """The latest run of batches whose base table was written to its end; 0, the first, needs none.

    A base without Spark's success mark was interrupted and does not count.
    """
    if not path_exists(spark, f"{path}/base"):
        return 0
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/base")
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    runs = sorted((int(status.getPath().getName()) for status in fs.listStatus(folder)), reverse=True)
    return next((run for run in runs if (before is None or run < before) and path_exists(spark, f"{path}/base/{run}/_SUCCESS")), 0)


def read_merged(spark: SparkSession, path: str, schema: StructType, run: int | None = None) -> DataFrame:
    """The base of a run (the newest, if not given) and the rows of its batches, not merged yet."""
    run = newest_base(spark, path) if run is None else run
    rows = read_log(spark, f"{path}/batches/{run}", schema).drop("batch_id")
    return rows.unionByName(spark.read.schema(schema).parquet(f"{path}/base/{run}")) if run else rows


def log_and_merge(batch: DataFrame, batch_id: int, path: str, merge: Callable[[DataFrame], DataFrame], every: int) -> None:
    """Store a batch in its run of ``every`` batches; the first of a run merges what came before.

    ``merge`` must give the same when it is applied again to its own result and later rows.
    Nothing stored is changed or removed: a stop at any point leaves the last base and its
    batches whole, and a repeated batch ends in the same state.
    """
    spark, run = batch.sparkSession, batch_id // every
    last = newest_base(spark, path, before=run + 1)
    if run > last:
        merge(read_merged(spark, path, batch.schema, last)).write.mode("overwrite").parquet(f"{path}/base/{run}")
    replace_batch(batch, batch_id, f"{path}/batches/{run}")
