"""The stages from raw documents to token ids."""

from __future__ import annotations

import random

import corpus_pipeline
from hrlake.llm import mixing
from hrlake.session import scratch_path

SCHEMA = "doc_id long, text string, source string"


def test_training_order_survives_several_files(spark):
    """Texts made up from numbered words."""
    rnd = random.Random(2)
    rows = [(i, " ".join(f"w{rnd.randrange(99)}" for _ in range(rnd.randrange(1, 40))), f"s{i % 4}") for i in range(400)]
    docs = spark.createDataFrame([*rows, (900, None, None), (901, "", "s1")], SCHEMA)
    path = scratch_path(spark, "ordered")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        expected = [r["doc_id"] for r in mixing.curriculum(docs).collect()]
        corpus_pipeline.order_for_training(spark, docs, "").write.option("maxRecordsPerFile", 30).parquet(path)
        stored = spark.read.parquet(path)
        assert len(stored.inputFiles()) > 8
        encoded = corpus_pipeline.encode(spark, stored, "")
        assert [r["doc_id"] for r in encoded.orderBy("position").collect()] == expected
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_rows_that_come_from_no_file_are_encoded(spark):
    docs = spark.createDataFrame([(1, "a b", "s"), (2, None, None)], SCHEMA)
    assert [len(r["ids"]) for r in corpus_pipeline.encode(spark, docs, "").orderBy("position").collect()] == [2, 0]
