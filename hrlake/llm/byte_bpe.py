"""Byte-level encoding and decoding of a corpus with each distinct word encoded once.

The split pattern cuts texts into words, which never merge with each other. Every text becomes a
list of word numbers; the distinct words are shuffled by word, encoded once, sent back to the
chunks that use them and put in place. Decoding joins the table of token bytes.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame

from hrlake.llm.distinct_words import SPACE, number_words, pack, pick, unpack, unpack_words
from hrlake.llm.text import in_python

PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Stretches that no match of the pattern crosses.
STRETCH = rf" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]"

#: Words kept with their ids by each worker while it meets them in several chunks.
KNOWN_WORDS = 1 << 18


def read_ranks(path: str) -> dict[bytes, int]:
    """A vocabulary file with a base64 token and its rank, which is its id, in each line."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def split(stretch: str) -> list[str]:
    """The words of a stretch; letters behind at most one blank are one word."""
    return [stretch] if stretch.removeprefix(" ").isalpha() else PATTERN.findall(stretch)


def encode_corpus(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Token ids of every text: doc_id, ids, one row for each row of ``docs``.

    ``ids`` is binary, as in files of tokens: each id as a little-endian unsigned 32-bit integer.

    Takes ``doc_id`` (any type, may repeat or be NULL) and ``text``; NULL and empty texts have no ids.
    ``vocabulary`` is a file that the driver reads. Special tokens in texts are plain text. ``docs`` is
    read twice: it must give the same rows again, as a stored table does, or the job fails.
    """
    context = docs.sparkSession.sparkContext
    ranks = context.broadcast(read_ranks(vocabulary))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Words come one by one, so the encoding's own pattern takes all of each.
        encoding = tiktoken.Encoding("words", pat_str="(?s:.+)", mergeable_ranks=ranks.value, special_tokens={})
        known: dict[str, bytes] = {}
        for batch in batches:
            sizes, ids = [], []
            for packed in batch.column("words").to_pylist():
                if len(known) > KNOWN_WORDS:
                    known.clear()
                found = [known.get(w) or known.setdefault(w, array("I", encoding.encode_ordinary(w)).tobytes())
                         for w in unpack_words(packed)]
                sizes.append(pack(np.fromiter(map(len, found), np.uint32, len(found)) // 4))
                ids.append(pack(np.frombuffer(b"".join(found), np.uint32)))
            yield pa.RecordBatch.from_pydict({"chunk": batch.column("chunk"), "numbers": batch.column("numbers"),
                                              "sizes": pa.array(sizes, pa.binary()), "ids": pa.array(ids, pa.binary())})

    def put_in_place(texts: pa.Table, words: pa.Table) -> pa.Table:
        number, sizes, flat = (np.concatenate([np.zeros(0, np.uint32), *map(unpack, words.column(name).to_pylist())])
                               for name in ("numbers", "sizes", "ids"))
        size, start = np.zeros((2, len(number)), np.int64)
        size[number], start[number] = sizes, np.cumsum(sizes) - sizes
        ids = [flat[pick(start, size, unpack(text))].tobytes() for text in texts.column("text").to_pylist()]
        return pa.table({"doc_id": texts.column("doc_id"), "ids": pa.array(ids, pa.binary())})

    words = number_words(docs, STRETCH, split, keep_texts=False).select("bucket", "chunk", "numbers", "words")
    encoded = in_python(words.repartition("bucket").sortWithinPartitions("bucket"), encode,
                        "chunk long, numbers binary, sizes binary, ids binary")
    texts = number_words(docs, STRETCH, split, keep_words=False).select("chunk", "doc_id", "text")
    return (texts.groupBy("chunk").cogroup(encoded.groupBy("chunk"))
            .applyInArrow(put_in_place, f"doc_id {kind}, ids binary"))


def decode_corpus(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """The bytes that lists of ids stand for: doc_id, ids, decoded (binary).

    Takes ``doc_id`` and ``ids`` as ``encode_corpus`` gives them (NULL: none). The table of token bytes is as small as the vocabulary, so
    each task joins its ids with a copy of it. An id without a token is an error.
    """
    table = encoded.sparkSession.sparkContext.broadcast(read_ranks(vocabulary))
    kind = encoded.schema["doc_id"].dataType.simpleString()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = np.full(max(table.value.values()) + 1, -1)
        row[list(table.value.values())] = np.arange(len(table.value))
        tokens = pa.array(list(table.value), pa.large_binary())
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                ids = [np.frombuffer(x or b"", "<u4") for x in batch.column("ids").to_pylist()]
                joined = tokens.take(pa.array(row[np.concatenate(ids)]))
                ends = np.frombuffer(joined.buffers()[1], np.int64)[np.cumsum([0, *map(len, ids)])]
                text = memoryview(joined.buffers()[2] or b"")
                decoded = pa.array([bytes(text[a:b]) for a, b in zip(ends, ends[1:])], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("ids"), decoded], ["doc_id", "ids", "decoded"])

    return in_python(encoded.select("doc_id", "ids"), decode, f"doc_id {kind}, ids binary, decoded binary")
