"""The candidate topic: message encoding, decoding and publishing.

A message carries the candidate id as decimal text in ``key`` and the nine candidate fields
as a JSON object in ``value``. Missing text is sent as 'unknown value'; a missing age is a
JSON null. With a broker connector on the classpath the same frames go to Kafka; without
one, a topic is a folder of Parquet files holding (msg_partition, key, value).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hrlake.functions.json_types import field, json_type, parse_whole
from hrlake.functions.text import UNKNOWN_VALUE
from hrlake.operators.keys import number_rows

# Value fields in message order, with the column each one comes from.
VALUE_FIELDS = (
    ("CandidateID", "candidateid"), ("Name", "name"), ("Gender", "gender"), ("Age", "age"),
    ("Position", "position"), ("ApplicationDate", "applicationdate"), ("Status", "status"),
    ("InterviewDate", "interviewdate"), ("OfferStatus", "offerstatus"),
)
TEXT_FIELDS = tuple(f for f, _ in VALUE_FIELDS if f not in ("CandidateID", "Age"))
CANDIDATE_COLUMNS = tuple(c for _, c in VALUE_FIELDS)


def _value_struct() -> Column:
    def text(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(UNKNOWN_VALUE))
    return F.struct(*[F.col(c).alias(f) if f in ("CandidateID", "Age") else text(c).alias(f) for f, c in VALUE_FIELDS])


def encode_candidates(candidates: DataFrame) -> DataFrame:
    """(key, value) per candidate row: id as text, the nine fields as JSON, NULL text marked."""
    return candidates.select(F.col("candidateid").cast("string").alias("key"),
                             F.to_json(_value_struct(), {"ignoreNullFields": "false"}).alias("value"))


def encode_candidates_avro(candidates: DataFrame, avro_schema: str, schema_id: int | None = None) -> DataFrame:
    """(key, value) with the value as Avro binary under ``avro_schema`` (needs the spark-avro package).

    With ``schema_id`` the value gets a schema-registry frame: a zero magic byte and the
    4-byte big-endian schema id before the Avro body.
    """
    from pyspark.sql.avro.functions import to_avro
    body = to_avro(_value_struct(), avro_schema)
    if schema_id is not None:
        header = F.unhex(F.lit("00" + format(schema_id, "08x")))
        body = F.concat(header, body)
    return candidates.select(F.col("candidateid").cast("string").alias("key"), body.alias("value"))


def decode_avro_values(messages: DataFrame, avro_schema: str, framed: bool = True) -> DataFrame:
    """Turn Avro message values back into JSON text so ``decode`` applies the same acceptance rules.

    Undecodable values become NULL (PERMISSIVE mode) and are then rejected as such.
    """
    from pyspark.sql.avro.functions import from_avro
    body = F.expr("substring(value, 6)") if framed else F.col("value")
    record = from_avro(body, avro_schema, {"mode": "PERMISSIVE"})
    return messages.withColumn("value", F.to_json(record, {"ignoreNullFields": "false"}))


def publish(messages: DataFrame, target: str, fmt: str = "parquet", partitions: int = 8,
            options: dict[str, str] | None = None) -> None:
    """Write every message and wait until the write has completed.

    ``fmt='kafka'`` sends (key, value) to the broker named in ``options`` (topic included);
    the broker assigns partitions, offsets and timestamps. Otherwise messages are appended
    to a Parquet folder the way a broker would store them: a topic partition chosen by key
    hash, an offset above every stored one and the publish time. Offsets are numbered without
    gaps over all topic partitions, so that readers find a batch's records in few folders.
    """
    if fmt == "kafka":
        messages.select("key", "value").write.format("kafka").options(**(options or {})).save()
        return
    spark = messages.sparkSession
    base = 0
    if _exists(spark, target):
        top = spark.read.parquet(target).agg(F.max("msg_offset")).first()[0]
        base = 0 if top is None else int(top) + 1
    (number_rows(messages.select("key", "value"), "_number")
     .select(F.pmod(F.xxhash64("key"), F.lit(partitions)).cast("int").alias("msg_partition"),
             (F.col("_number") - 1 + base).alias("msg_offset"),
             "key", "value", F.current_timestamp().alias("msg_ts"))
     .write.mode("append").partitionBy("msg_partition").parquet(target))


def _exists(spark, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def decode(messages: DataFrame) -> DataFrame:
    """Message columns plus the nine candidate columns and ``_reason`` (NULL when accepted).

    A value is accepted when it is a JSON object holding all nine fields, CandidateID a
    JSON integer, Age a JSON integer (fitting INT) or null, and the other seven text or
    null. Extra fields are ignored. Text is kept exactly as sent.
    """
    # A column of its own is parsed once, where an expression would be for each of its many uses.
    parsed = messages.withColumn("_value", parse_whole(F.col("value")))
    v = F.col("_value")
    checks: list[Column] = [
        F.when(F.col("value").isNull(), F.lit("value is NULL")),
        F.when(F.col("value").isNotNull() & v.isNull(), F.lit("value is not valid JSON")),
        F.when(v.isNotNull() & (F.coalesce(json_type(v), F.lit("null")) != "object"), F.lit("value is not a JSON object")),
    ]
    is_object = json_type(v) == "object"
    columns = []
    for name, column in VALUE_FIELDS:
        value = field(v, f"$.{name}")
        kind = json_type(value)
        missing = is_object & value.isNull()
        checks.append(F.when(missing, F.lit(f"missing field {name}")))
        present = is_object & value.isNotNull() & kind.isNotNull()
        if name == "CandidateID":
            checks.append(F.when(is_object & value.isNotNull() & (F.coalesce(kind, F.lit("null")) != "int"),
                                 F.lit(f"{name} is not a JSON integer")))
            columns.append(F.try_variant_get(value, "$", "bigint").alias(column))
        elif name == "Age":
            as_int = F.try_variant_get(value, "$", "int")
            checks.append(F.when(present & (kind != "int"), F.lit(f"{name} is not a JSON integer or null")))
            checks.append(F.when(present & (kind == "int") & as_int.isNull(), F.lit(f"{name} does not fit INT")))
            columns.append(as_int.alias(column))
        else:
            checks.append(F.when(present & (kind != "str"), F.lit(f"{name} is not text or null")))
            columns.append(F.try_variant_get(value, "$", "string").alias(column))
    reason = F.concat_ws("; ", *checks)
    out = parsed.select(*messages.columns, *columns, reason.alias("_reason"))
    return out.withColumn("_reason", F.when(F.col("_reason") != "", F.col("_reason")))


def decoded_candidates(messages: DataFrame) -> DataFrame:
    """Accepted messages as candidate rows (key first), for checking a publish."""
    rows = decode(messages)
    return rows.filter(F.col("_reason").isNull()).select("key", *CANDIDATE_COLUMNS)

