"""Streaming ingest of the candidate topic and what is computed from it."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from hrlake.operators import ml
from hrlake.sources import topic
from hrlake.sources.tables import CANDIDATE_MESSAGES_SCHEMA, CANDIDATES_SCHEMA
from hrlake.streaming.sinks import append_new_positions, is_file, log_and_merge, read_log, read_merged, read_positions, replace_batch

MESSAGE_COLUMNS = ["msg_partition", "msg_offset", "key", "value", "msg_ts"]
DOCUMENT_SCHEMA = T.StructType(
    [T.StructField("msg_partition", T.IntegerType()), T.StructField("msg_offset", T.LongType()),
     T.StructField("key", T.StringType())]
    + [f for f in CANDIDATES_SCHEMA.fields]
    + [T.StructField("msg_ts", T.TimestampType())])
REJECT_SCHEMA = T.StructType([
    T.StructField("msg_partition", T.IntegerType()), T.StructField("msg_offset", T.LongType()),
    T.StructField("key", T.StringType()), T.StructField("value", T.StringType()),
    T.StructField("reason", T.StringType())])
SCORE_SCHEMA = T.StructType([
    T.StructField("msg_partition", T.IntegerType()), T.StructField("msg_offset", T.LongType()),
    T.StructField("candidateid", T.LongType()), T.StructField("hire_probability", T.DoubleType()),
    T.StructField("predicted_hire", T.IntegerType())])
DOCUMENT_COLUMNS = DOCUMENT_SCHEMA.fieldNames()
REJECT_COLUMNS = REJECT_SCHEMA.fieldNames()
SCORE_COLUMNS = SCORE_SCHEMA.fieldNames()
RECENCY = ("msg_ts", "msg_partition", "msg_offset")
#: Micro-batches between two merges of the candidates' current state.
MERGE_EVERY = 50


def read_topic(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The topic as a stream from its earliest record: a folder of message files, or a single file.

    ``max_files_per_trigger`` bounds a micro-batch. A broker topic is read with
    ``read_kafka_topic`` into the same five columns.
    """
    reader = spark.readStream.schema(CANDIDATE_MESSAGES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if not is_file(spark, path):
        return reader.parquet(path)
    folder, name = path.rsplit("/", 1)  # file streams read folders only
    return reader.option("pathGlobFilter", name).parquet(folder)


def read_kafka_topic(spark: SparkSession, bootstrap_servers: str, topic_name: str,
                     options: dict[str, str] | None = None) -> DataFrame:
    """The topic on a Kafka broker as a stream from its earliest record, in the five topic columns.

    Needs the spark-sql-kafka package. Keys and values are read as UTF-8 text (JSON values);
    Avro values go through ``topic.decode_avro_values`` first.
    """
    stream = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic_name).option("startingOffsets", "earliest")
              .options(**(options or {})).load())
    return stream.select(F.col("partition").cast("int").alias("msg_partition"), F.col("offset").alias("msg_offset"),
                         F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
                         F.col("timestamp").alias("msg_ts"))


def read_table_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stored table (raw records, documents) as a stream of its new files."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def start(stream: DataFrame, handler, checkpoint: str, available_now: bool = True,
          output_mode: str = "append") -> StreamingQuery:
    """Start ``handler`` on every micro-batch with a checkpoint; ``available_now`` stops once caught up."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).outputMode(output_mode)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="0 seconds")
    return writer.start()


def run_until_caught_up(stream: DataFrame, handler, checkpoint: str, output_mode: str = "append") -> None:
    """Process everything available now, then stop; a rerun resumes from the checkpoint."""
    query = start(stream, handler, checkpoint, True, output_mode)
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def land(raw_path: str):
    """Handler: land records unchanged into the raw table, once per position."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        append_new_positions(batch.select(*MESSAGE_COLUMNS), raw_path)
    return handle


def ingest(docs_path: str, rejects_path: str, fmt: str = "parquet"):
    """Handler: decode records; accepted ones become documents in format ``fmt``, the others go to quarantine."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        decoded = topic.decode(batch.select(*MESSAGE_COLUMNS)).persist()
        try:
            append_new_positions(decoded.filter(F.col("_reason").isNull()).select(*DOCUMENT_COLUMNS), docs_path, fmt=fmt)
            append_new_positions(decoded.filter(F.col("_reason").isNotNull())
                                 .withColumnRenamed("_reason", "reason").select(*REJECT_COLUMNS), rejects_path)
        finally:
            decoded.unpersist()
    return handle


def latest_state(log_path: str, merge_every: int = MERGE_EVERY):
    """Handler: upsert each batch's newest record per candidate into a table that merges on read.

    A batch writes only its own candidates. Every ``merge_every`` batches the whole state is
    merged into a new base, so reading takes no longer the more batches have passed.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        log_and_merge(newest_per_candidate(batch.select(*DOCUMENT_COLUMNS)), batch_id, log_path, newest_per_candidate, merge_every)
    return handle


def newest_per_candidate(docs: DataFrame) -> DataFrame:
    """The record with the greatest (msg_ts, msg_partition, msg_offset) per candidateid.

    ``max_by`` over a struct is a combinable aggregate, so each task pre-reduces its rows
    and a candidate with many records costs one partial row per task.
    """
    rank = F.struct(*[F.col(c) for c in RECENCY])
    record = F.struct(*[F.col(c) for c in docs.columns])
    best = docs.groupBy("candidateid").agg(F.max_by(record, rank).alias("_r"))
    return best.select("_r.*")


def current_state(spark: SparkSession, log_path: str) -> DataFrame:
    """The state view of a ``latest_state`` log: for each candidate, the newest logged record."""
    latest = newest_per_candidate(read_merged(spark, log_path, DOCUMENT_SCHEMA))
    return latest.select(*topic.CANDIDATE_COLUMNS, F.col("msg_ts").alias("updated_at"))


def running_counts(key: str, log_path: str):
    """Handler for an ``update``-mode aggregation: log each batch's updated counts."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        replace_batch(batch, batch_id, log_path)
    return handle


def latest_counts(spark: SparkSession, log_path: str, key: str, key_type: T.DataType | None = None) -> DataFrame:
    """Each key's count as of the last batch that updated it."""
    key_type = key_type or DOCUMENT_SCHEMA[key].dataType
    log = read_log(spark, log_path, T.StructType([T.StructField(key, key_type), T.StructField("n", T.LongType())]))
    last = log.groupBy(key).agg(F.max_by(F.col("n"), F.col("batch_id")).alias("n"))
    return last.select(key, F.col("n").cast("bigint"))


def count_stream(docs: DataFrame, key: str) -> DataFrame:
    """Running count of documents per ``key`` value (NULL its own group)."""
    return docs.groupBy(key).agg(F.count(F.lit(1)).alias("n"))


def score(model: PipelineModel, scores_path: str):
    """Handler: score each document with a model loaded once, outside the handler."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        scored = ml.score(model, batch, keep=("msg_partition", "msg_offset", "candidateid"))
        append_new_positions(scored.select(*SCORE_COLUMNS), scores_path)
    return handle


def documents(spark: SparkSession, docs_path: str, fmt: str = "parquet") -> DataFrame:
    return read_positions(spark, docs_path, DOCUMENT_SCHEMA, fmt)


def rejects(spark: SparkSession, rejects_path: str) -> DataFrame:
    return read_positions(spark, rejects_path, REJECT_SCHEMA)


def scores(spark: SparkSession, scores_path: str) -> DataFrame:
    return read_positions(spark, scores_path, SCORE_SCHEMA)

