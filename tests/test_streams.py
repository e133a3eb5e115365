"""Candidate topic jobs against batch SQL over the same records."""

from __future__ import annotations

import pytest

from conftest import assert_matches_sql, duck
from hrlake.plans import streams
from hrlake.sources import topic
from hrlake.streaming import sinks

CASES = [
    (streams.candidates_to_topic, streams.CANDIDATES_TO_TOPIC_SQL),
    (streams.land_candidate_topic, streams.LAND_CANDIDATE_TOPIC_SQL),
    (streams.candidate_stream_ingest, streams.CANDIDATE_STREAM_INGEST_SQL),
    (streams.candidate_stream_restart, streams.CANDIDATE_STREAM_RESTART_SQL),
    (streams.candidate_latest_state, streams.CANDIDATE_LATEST_STATE_SQL),
    (streams.stream_candidates_by_gender, streams.STREAM_CANDIDATES_BY_GENDER_SQL),
    (streams.stream_candidates_by_age, streams.STREAM_CANDIDATES_BY_AGE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_stream_matches_batch_sql(spark, odd_dir, query, sql):
    assert_matches_sql(query(spark, odd_dir), odd_dir, sql)


def test_topic_may_be_a_folder_of_files(spark, odd_dir, tmp_path):
    from hrlake.sources.tables import read_table
    read_table(spark, odd_dir, "candidate_messages").repartition(3).write.parquet(f"{tmp_path}/candidate_messages.parquet")
    for query, sql in ((streams.land_candidate_topic, streams.LAND_CANDIDATE_TOPIC_SQL),
                       (streams.candidate_stream_restart, streams.CANDIDATE_STREAM_RESTART_SQL),
                       (streams.candidate_latest_state, streams.CANDIDATE_LATEST_STATE_SQL)):
        assert_matches_sql(query(spark, str(tmp_path)), odd_dir, sql)


@pytest.mark.parametrize("query", [
    streams.candidate_message_rejects,
    streams.candidate_stream_ingest,
    streams.stream_candidates_by_age,
    streams.score_candidate_stream,
    streams.stream_candidates_by_gender,
])
def test_folder_and_single_file_give_the_same_records(spark, odd_dir, tmp_path, query):
    from hrlake.sources.tables import read_table
    for name in ("candidate_messages", "candidates"):
        read_table(spark, odd_dir, name).repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    folder, file = (query(spark, data_dir) for data_dir in (str(tmp_path), odd_dir))
    columns = [c for c in file.columns if c not in ("hire_probability", "predicted_hire")]  # rounding of the fit depends on row order
    folder, file = folder.select(columns), file.select(columns)
    assert not file.isEmpty() and folder.exceptAll(file).isEmpty() and file.exceptAll(folder).isEmpty()


def test_restart_takes_the_rest_at_once(spark, tmp_path, monkeypatch):
    """A topic of many partitions is landed in as many files; the restarted ingest needs no batch for each."""
    monkeypatch.setattr(streams, "scratch_path", lambda spark, name: f"{tmp_path}/{name}")
    (spark.range(60).selectExpr("CAST(id % 20 AS INT) AS msg_partition", "id AS msg_offset", "'k' AS key", "'{}' AS value",
                                "TIMESTAMP '2024-01-01 00:00:00' AS msg_ts").write.parquet(f"{tmp_path}/candidate_messages.parquet"))
    assert streams.candidate_stream_restart(spark, str(tmp_path)).count() == 0
    root = tmp_path / "candidate_restart"
    assert spark.read.parquet(f"{root}/rejects").count() == 60
    assert len(list(root.glob("raw/**/*.parquet"))) >= 20
    assert 2 <= len([f for f in (root / "checkpoints/ingest/commits").iterdir() if f.name.isdigit()]) < 10


def test_rejects_are_the_other_records(spark, odd_dir):
    rejects = streams.candidate_message_rejects(spark, odd_dir)
    con = duck(odd_dir)
    positions = con.execute("SELECT count(*) FROM (SELECT DISTINCT msg_partition, msg_offset FROM candidate_messages)").fetchone()[0]
    accepted = con.execute(f"SELECT count(*) FROM ({streams.ACCEPTED_RECORDS_SQL})").fetchone()[0]
    assert rejects.count() == positions - accepted
    assert rejects.filter("reason IS NULL OR reason = ''").count() == 0


def test_stream_scores_cover_accepted_records(spark, odd_dir):
    scores = streams.score_candidate_stream(spark, odd_dir)
    accepted = duck(odd_dir).execute(
        f"SELECT count(*), count(age) FROM ({streams.ACCEPTED_RECORDS_SQL})").fetchone()
    assert scores.count() == accepted[0]
    assert scores.filter("hire_probability IS NOT NULL").count() == accepted[1]


def test_recruitment_file_to_documents_and_rerun(spark, odd_dir):
    import tempfile
    from hrlake.plans import jobs
    from hrlake.sources.tables import read_table
    root = tempfile.mkdtemp(prefix="ingest-")
    candidates = read_table(spark, odd_dir, "candidates")
    docs = jobs.ingest_candidates(spark, candidates, f"{root}/topic", f"{root}/lake")
    n = candidates.count()
    assert docs.count() == n
    assert docs.select("msg_partition", "msg_offset").distinct().count() == n
    # A second publish of the same rows adds new records; the ingest resumes and stores only them.
    docs = jobs.ingest_candidates(spark, candidates, f"{root}/topic", f"{root}/lake")
    assert docs.count() == 2 * n
    assert docs.filter("name = 'unknown value'").count() == 2 * candidates.filter("name IS NULL").count()


def test_a_batch_reads_only_folders_it_can_write_to(spark, tmp_path):
    path = f"{tmp_path}/table"
    past = spark.range(1000).selectExpr("CAST(id % 4 AS INT) AS msg_partition", "id AS msg_offset", "'old' AS value")
    sinks.append_new_positions(past, path, bucket_width=100)
    batch = spark.range(950, 1100).where("id % 4 < 2").selectExpr("CAST(id % 4 AS INT) AS msg_partition", "id AS msg_offset", "'new' AS value")
    rows = batch.withColumn(sinks.BUCKET, (batch.msg_offset / 100).cast("long"))
    files = sinks.stored_positions(rows, path).inputFiles()
    assert {f.split("/msg_partition=")[1].rsplit("/", 1)[0] for f in files} == {"0/offset_bucket=9", "1/offset_bucket=9"}
    for _ in range(2):  # a repeated batch changes nothing
        sinks.append_new_positions(batch, path, bucket_width=100)
    stored = spark.read.parquet(path)
    assert stored.count() == 1050 and stored.where("value = 'new'").count() == 50


def test_published_offsets_have_no_gaps(spark, tmp_path):
    path = f"{tmp_path}/topic"
    for _ in range(2):
        topic.publish(spark.range(50).selectExpr("CAST(id AS STRING) AS key", "'v' AS value").repartition(5), path)
    assert sorted(r[0] for r in spark.read.parquet(path).select("msg_offset").collect()) == list(range(100))


def test_state_merges_every_few_batches(spark, odd_dir):
    """Batches arrive out of order; a merge that was cut short and a repeated batch change nothing."""
    from hrlake.session import scratch_path
    from hrlake.sources.tables import read_table
    from hrlake.streaming import candidates as stream
    from pyspark.sql import functions as F
    docs = (topic.decode(read_table(spark, odd_dir, "candidate_messages").select(*stream.MESSAGE_COLUMNS))
            .filter("_reason IS NULL").select(*stream.DOCUMENT_COLUMNS).cache())
    path, parts = scratch_path(spark, "state"), 7
    handle = stream.latest_state(path, merge_every=2)
    for batch_id in range(parts):
        batch = docs.filter(F.pmod(F.hash("msg_offset"), F.lit(parts)) == batch_id)
        if batch_id == 4:  # what an interrupted merge leaves: files without the mark of success
            docs.limit(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{path}/base/2")
            assert sinks.newest_base(spark, path) == 1
        handle(batch, batch_id)
        handle(batch, batch_id)
    assert sinks.newest_base(spark, path) == 3
    assert_matches_sql(stream.current_state(spark, path), odd_dir, streams.CANDIDATE_LATEST_STATE_SQL)
    files = stream.current_state(spark, path).inputFiles()
    assert files and all("/base/3/" in f or "/batches/3/" in f for f in files)


@pytest.mark.parametrize("document_format", ["json", "orc"])
def test_documents_in_other_formats(spark, odd_dir, document_format):
    from hrlake.plans import jobs
    from hrlake.session import scratch_path
    from hrlake.sources.tables import read_table
    candidates = read_table(spark, odd_dir, "candidates")
    columns = candidates.columns
    stored = [jobs.ingest_candidates(spark, candidates, scratch_path(spark, "topic"), scratch_path(spark, "lake"), fmt).select(*columns)
              for fmt in ("parquet", document_format)]
    assert stored[0].count() == candidates.count()
    assert stored[0].exceptAll(stored[1]).isEmpty() and stored[1].exceptAll(stored[0]).isEmpty()
