"""Corpus jobs over the ``documents`` table: one function of (spark, data_dir) for each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from hrlake.llm import alignment, bpe, byte_bpe, class_model, mixing, near_copies, phrases, private, quality, repeats, rules, secrets
from hrlake.llm.text import span_list


def read(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def in_fold(fold: int) -> Column:
    """Is a document in one of five folds by the checksum of its id? A NULL id is in none."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == fold, F.lit(False))


def count_kind(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document from a model fitted on the labels outside fold 0."""
    docs = read(spark, data_dir)
    model = quality.fit_quality(docs, read(spark, data_dir, "labels").where(~in_fold(0)))
    return (docs.select("doc_id", in_fold(0).alias("held_out"), model.score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= quality.KEEP_SCORE).cast("int")))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of 150% of the corpus takes from it, and when."""
    return mixing.mix_sources(read(spark, data_dir)).select(
        "doc_id", "size", "source_size", "target", "taken", "positions")


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements, failure bits and the latest policy's verdict for every document."""
    ledger = rules.build_ledger(read(spark, data_dir))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return ledger.select("doc_id", *(F.col(f"measured.{n}").alias(n) for n in names),
                         (~rules.passes(F.col("failed"), "base")).alias("base_failed"),
                         rules.passes(F.col("failed"), "v2").alias("kept"), "failed")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts and a digest for known formats, and all spans."""
    docs = read(spark, data_dir)
    scan = secrets.fit_secret_scan(docs)
    found = docs.select("doc_id", scan.spans(F.col("text")).alias("found"))
    known = F.filter("found", lambda s: s["kind"] != secrets.RANDOM)
    counts = [count_kind("found", kind) for kind in secrets.KINDS]
    return found.select("doc_id", *counts[:-1], F.sha2(span_list(known), 256).alias("base_sha256"),
                        span_list(F.col("found")).alias("spans"), counts[-1])


def encoded_documents(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts and digests of every document's ids and of the text they decode to."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return bpe.encode_documents(read(spark, data_dir), vocabulary).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def phrase_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and its edited copy, and how alike neighbours are."""
    return phrases.compare_neighbours(read(spark, data_dir)).select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
        "near_edited", "near_next")


def class_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probabilities of every document under a class model trained outside fold 1."""
    docs = read(spark, data_dir)
    scores = class_model.score_documents(docs, docs.where(~in_fold(1)))
    return scores.select("doc_id", in_fold(1).alias("held_out"), *scores.columns[1:])


def private_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest for full formats, and all spans."""
    docs = read(spark, data_dir)
    found = private.find_private(docs, private.fit_detector(docs))
    full = F.filter("spans", lambda s: s["kind"].isin(*private.KINDS[:4]))
    return found.select("doc_id", *(count_kind("spans", kind) for kind in private.KINDS[:4]),
                        F.sha2(span_list(full), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 13 words that an earlier one holds."""
    return repeats.remove_repeats(read(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return near_copies.group_near_copies(read(spark, data_dir))


def byte_encoded_documents(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts and digests of every document's byte-level ids and of the bytes they decode to."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoded = byte_bpe.encode_corpus(read(spark, data_dir), vocabulary)
    return byte_bpe.decode_corpus(encoded, vocabulary).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def aligned_tokens(spark: SparkSession, data_dir: str, vocabularies: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary line up in every document."""
    folder = vocabularies or os.environ["TOKENIZER_DIR"]
    return alignment.align_tokens(read(spark, data_dir), os.path.join(folder, "byte_bpe_50k.json"),
                                  os.path.join(folder, "piece_bpe_32k.model")).select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256")
