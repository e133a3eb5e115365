"""Byte-level encoding against the tokenizer library, on texts made up for these tests."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from hrlake.llm import byte_bpe, distinct_words, queries

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
TEXTS = [None, "", " ", "\n", "a", "It's they'LL we'd 'tis", "x  y\n\n  z \t　 w\r\n", "été é ½ ² 日本 😀‍🚀", "a" * 3000,
         "<|endoftext|>", "\x00\x1c\x85 \x85b", "the the the", "the the the", "1234567 12,5 %%% ##", "   lead", "trail   "]


def made_up_texts() -> list[tuple]:
    rnd = random.Random(2)
    parts = ["the", " and", "  ", "\n", "Wort", "é", "7", "!", " x", "'s", " ", "\t"]
    long = ["".join(rnd.choices(parts, k=k)) for k in (3, 50, 50, 400, 20_000)]
    return [(i if i % 5 else None, text) for i, text in enumerate(TEXTS + long)] + [(7, "again"), (7, None)]


@pytest.fixture(scope="module")
def encoding():
    return tiktoken.Encoding("whole", pat_str=byte_bpe.PATTERN.pattern, special_tokens={},
                             mergeable_ranks=byte_bpe.read_ranks(VOCABULARY))


@pytest.mark.parametrize("chunk_words", [1, 40, 1 << 19])
def test_ids_equal_those_of_whole_texts_and_decode_to_them(spark, encoding, monkeypatch, chunk_words):
    monkeypatch.setattr(distinct_words, "CHUNK_WORDS", chunk_words)
    rows = [(i, text, "other", 1) for i, text in made_up_texts()] * (600 if chunk_words == 1 else 1)
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, chunk int").repartition(3, "doc_id").sortWithinPartitions("doc_id", "text")
    got = byte_bpe.decode_corpus(byte_bpe.encode_corpus(docs, VOCABULARY), VOCABULARY).collect()
    key = lambda row: (row[0] is None, row[0] or 0, row[1], row[2])
    want = [(r[0], encoding.encode_ordinary(r[1] or ""), (r[1] or "").encode()) for r in rows]
    assert sorted(((r[0], np.frombuffer(r[1], "<u4").tolist(), bytes(r[2])) for r in got), key=key) == sorted(want, key=key)


def test_empty_table_and_missing_ids(spark):
    docs = spark.createDataFrame([], "doc_id string, text string")
    assert byte_bpe.encode_corpus(docs, VOCABULARY).collect() == []
    blank = spark.createDataFrame([("a", None), ("b", "")], "doc_id string, text string").coalesce(1)
    assert sorted(map(tuple, byte_bpe.encode_corpus(blank, VOCABULARY).collect())) == [("a", b""), ("b", b"")]
    none = spark.createDataFrame([("a", None), ("b", b""), ("c", bytes(4))], "doc_id string, ids binary")
    assert [len(r["decoded"]) for r in byte_bpe.decode_corpus(none, VOCABULARY).orderBy("doc_id").collect()] == [0, 0, 1]


def test_texts_that_change_between_two_reads_fail(spark):
    from pyspark.sql import functions as F
    docs = spark.range(50).select(F.col("id").alias("doc_id"), F.expr("uuid()").alias("text"))
    first = distinct_words.number_words(docs, byte_bpe.STRETCH, byte_bpe.split)
    again = distinct_words.number_words(docs.select("doc_id", F.concat("text", F.lit("!")).alias("text")), byte_bpe.STRETCH, byte_bpe.split)
    assert not {r["chunk"] for r in first.collect()} & {r["chunk"] for r in again.collect()}


def test_query_digests(spark, encoding, tmp_path):
    rows = [(i, text) for i, text in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r["doc_id"]: tuple(r)[1:] for r in queries.byte_encoded_documents(spark, str(tmp_path)).collect()}
    ids = {i: encoding.encode_ordinary(text or "") for i, text in rows}
    assert got == {i: (len(ids[i]), hashlib.sha256(np.array(ids[i], "<u4").tobytes()).hexdigest(),
                       hashlib.sha256((text or "").encode()).hexdigest()) for i, text in rows}
