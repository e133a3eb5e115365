"""Candidate topic queries: publish, land, ingest, quarantine, restart, state, counts, scoring.

Each entry runs its streaming queries until they have caught up with the topic
(``availableNow``), on fresh folders under the session's checkpoint root, and returns the
stored result. The topic is ``<data_dir>/candidate_messages.parquet``, a file or a folder of files.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from hrlake.plans import jobs
from hrlake.plans.model import saved_hire_model
from hrlake.session import scratch_path
from hrlake.sources import topic
from hrlake.sources.tables import CANDIDATE_MESSAGES_SCHEMA, read_table
from hrlake.streaming import candidates as stream
from hrlake.streaming.sinks import BUCKET, read_positions

TOPIC = "candidate_messages.parquet"

RAW_SCHEMA = T.StructType(CANDIDATE_MESSAGES_SCHEMA.fields + [T.StructField(BUCKET, T.LongType())])
DOCS_SCHEMA = T.StructType(stream.DOCUMENT_SCHEMA.fields + [T.StructField(BUCKET, T.LongType())])


class Workspace:
    """Folders of one run: raw table, documents, rejects and checkpoints."""

    def __init__(self, spark: SparkSession, name: str):
        root = scratch_path(spark, name)
        self.raw, self.docs, self.rejects = f"{root}/raw", f"{root}/documents", f"{root}/rejects"
        self.out, self.checkpoints = f"{root}/out", f"{root}/checkpoints"


def _land(spark: SparkSession, data_dir: str, ws: Workspace) -> None:
    source = stream.read_topic(spark, f"{data_dir}/{TOPIC}")
    stream.run_until_caught_up(source, stream.land(ws.raw), f"{ws.checkpoints}/land")


def _ingest(spark: SparkSession, ws: Workspace) -> None:
    raw = stream.read_table_stream(spark, ws.raw, RAW_SCHEMA)
    stream.run_until_caught_up(raw, stream.ingest(ws.docs, ws.rejects), f"{ws.checkpoints}/ingest")


def _documents(spark: SparkSession, data_dir: str, name: str) -> Workspace:
    ws = Workspace(spark, name)
    _land(spark, data_dir, ws)
    _ingest(spark, ws)
    return ws


def candidates_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every recruitment row to the topic, then show the messages decoded."""
    ws = Workspace(spark, "candidate_topic")
    topic.publish(topic.encode_candidates(read_table(spark, data_dir, "candidates")), ws.out)
    return topic.decoded_candidates(spark.read.parquet(ws.out))


def land_candidate_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = Workspace(spark, "land_topic")
    _land(spark, data_dir, ws)
    return read_positions(spark, ws.raw, CANDIDATE_MESSAGES_SCHEMA)


def candidate_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream.documents(spark, _documents(spark, data_dir, "candidate_ingest").docs)


def candidate_message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream.rejects(spark, _documents(spark, data_dir, "candidate_rejects").rejects)


def candidate_stream_restart(spark: SparkSession, data_dir: str, poll_seconds: float = 0.2) -> DataFrame:
    """Stop the ingest after its first micro-batch, restart it on the same checkpoint, return the documents."""
    ws = Workspace(spark, "candidate_restart")
    _land(spark, data_dir, ws)
    checkpoint = f"{ws.checkpoints}/ingest"
    first = stream.start(stream.read_table_stream(spark, ws.raw, RAW_SCHEMA, max_files_per_trigger=1),
                         stream.ingest(ws.docs, ws.rejects), checkpoint, available_now=False)
    while first.isActive and not first.recentProgress:
        time.sleep(poll_seconds)
    first.stop()
    if first.exception():
        raise first.exception()
    _ingest(spark, ws)
    return stream.documents(spark, ws.docs)


def candidate_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = _documents(spark, data_dir, "candidate_state")
    docs = stream.read_table_stream(spark, ws.docs, DOCS_SCHEMA, max_files_per_trigger=2)
    stream.run_until_caught_up(docs, stream.latest_state(ws.out), f"{ws.checkpoints}/state")
    return stream.current_state(spark, ws.out)


def _running_count(spark: SparkSession, data_dir: str, key: str) -> DataFrame:
    ws = _documents(spark, data_dir, f"candidate_counts_{key}")
    docs = stream.read_table_stream(spark, ws.docs, DOCS_SCHEMA)
    stream.run_until_caught_up(stream.count_stream(docs, key), stream.running_counts(key, ws.out),
                               f"{ws.checkpoints}/counts", output_mode="update")
    return stream.latest_counts(spark, ws.out, key)


def stream_candidates_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    return _running_count(spark, data_dir, "gender")


def stream_candidates_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return _running_count(spark, data_dir, "age")


def score_candidate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score accepted topic records as they arrive with the saved hiring model of the recruitment file."""
    model = saved_hire_model(spark, data_dir)
    ws = _documents(spark, data_dir, "candidate_scores")
    docs = stream.read_table_stream(spark, ws.docs, DOCS_SCHEMA)
    stream.run_until_caught_up(docs, stream.score(model, ws.out), f"{ws.checkpoints}/score")
    return stream.scores(spark, ws.out)


# The same results as plain SQL over the candidate_messages and candidates tables (DuckDB dialect), for tests.

LAND_CANDIDATE_TOPIC_SQL = "SELECT DISTINCT msg_partition, msg_offset, key, value, msg_ts FROM candidate_messages"

_TEXT = ("Name", "Gender", "Position", "ApplicationDate", "Status", "InterviewDate", "OfferStatus")

ACCEPTED_RECORDS_SQL = f"""
WITH r AS (SELECT DISTINCT msg_partition, msg_offset, key, value, msg_ts FROM candidate_messages),
ok AS (
  SELECT * FROM r
  WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'
    AND json_type(value, '$.CandidateID') IN ('BIGINT', 'UBIGINT')
    AND TRY_CAST(json_extract(value, '$.CandidateID') AS BIGINT) IS NOT NULL
    AND json_exists(value, '$.Age')
    AND (json_type(value, '$.Age') = 'NULL'
         OR (json_type(value, '$.Age') IN ('BIGINT', 'UBIGINT')
             AND TRY_CAST(json_extract(value, '$.Age') AS INTEGER) IS NOT NULL))
    AND {" AND ".join(f"json_exists(value, '$.{f}') AND json_type(value, '$.{f}') IN ('VARCHAR', 'NULL')" for f in _TEXT)})
SELECT msg_partition, msg_offset, key,
       CAST(json_extract(value, '$.CandidateID') AS BIGINT) AS candidateid,
       json_extract_string(value, '$.Name') AS name, json_extract_string(value, '$.Gender') AS gender,
       TRY_CAST(json_extract(value, '$.Age') AS INTEGER) AS age,
       json_extract_string(value, '$.Position') AS position,
       json_extract_string(value, '$.ApplicationDate') AS applicationdate,
       json_extract_string(value, '$.Status') AS status,
       json_extract_string(value, '$.InterviewDate') AS interviewdate,
       json_extract_string(value, '$.OfferStatus') AS offerstatus, msg_ts
FROM ok"""

CANDIDATE_STREAM_INGEST_SQL = ACCEPTED_RECORDS_SQL

CANDIDATE_STREAM_RESTART_SQL = ACCEPTED_RECORDS_SQL

CANDIDATE_LATEST_STATE_SQL = f"""
SELECT candidateid, name, gender, age, position, applicationdate, status, interviewdate, offerstatus,
       msg_ts AS updated_at
FROM ({ACCEPTED_RECORDS_SQL})
QUALIFY ROW_NUMBER() OVER (PARTITION BY candidateid ORDER BY msg_ts DESC, msg_partition DESC, msg_offset DESC) = 1"""

STREAM_CANDIDATES_BY_GENDER_SQL = f"SELECT gender, COUNT(*) AS n FROM ({ACCEPTED_RECORDS_SQL}) GROUP BY gender"

STREAM_CANDIDATES_BY_AGE_SQL = f"SELECT age, COUNT(*) AS n FROM ({ACCEPTED_RECORDS_SQL}) GROUP BY age"

CANDIDATES_TO_TOPIC_SQL = """
SELECT CAST(candidateid AS VARCHAR) AS key, candidateid,
       COALESCE(name, 'unknown value') AS name, COALESCE(gender, 'unknown value') AS gender, age,
       COALESCE(position, 'unknown value') AS position,
       COALESCE(applicationdate, 'unknown value') AS applicationdate,
       COALESCE(status, 'unknown value') AS status, COALESCE(interviewdate, 'unknown value') AS interviewdate,
       COALESCE(offerstatus, 'unknown value') AS offerstatus
FROM candidates"""


def ingest_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The recruitment file published on the topic, consumed from its start and read back as documents."""
    return jobs.ingest_candidates(spark, read_table(spark, data_dir, "candidates"), scratch_path(spark, "ingest_topic"),
                                  scratch_path(spark, "ingest_documents"))
