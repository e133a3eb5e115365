"""From raw documents to token ids in training order.

Each stage takes what the one before kept, and its result is written before the next reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from hrlake.llm import bpe, mixing, near_copies, quality, secrets
from hrlake.session import scratch_path


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = quality.fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(model.score(F.col("text")) >= quality.KEEP_SCORE)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_copies.drop_near_copies(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets by a mark."""
    return secrets.fit_secret_scan(docs).redact_documents(docs)


def order_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat, drop and sort documents so that their sources meet their target weights."""
    return mixing.curriculum(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document and its place in the training order."""
    return bpe.encode_documents(docs.withColumn("position", mixing.stored_order()),
                                os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), decode=False, keep=["position"])


STAGES = [("quality classifier", keep_good), ("n-gram Jaccard join", keep_one_copy), ("secret scans", hide_secrets),
          ("mixing sources", order_for_training), ("BPE encoding", encode)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder: doc_id, ids and position, in training order."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs.orderBy("position")
