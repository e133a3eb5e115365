"""Cut a corpus into chunks that number their own words, so that work on words is done once for each.

Texts stay lists of small numbers. Only the distinct words of a chunk are shuffled by word: a word
that makes up a third of a corpus is sent once for each chunk. What was found out about a word goes
back to the chunks that use it.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type

from hrlake.llm.text import in_python

#: White space of Unicode.
SPACE = r"\t-\r\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: A chunk ends with the text that brings it to so many distinct words, or so many words in all.
CHUNK_WORDS = 1 << 19
CHUNK_LENGTH = 1 << 24
#: Stretches of text kept with their numbers by each worker.
CACHED_STRETCHES = 1 << 17
#: Words are shuffled in at least so many groups, and four for each shuffle partition.
LEAST_GROUPS = 1024


class WordNumbers(dict):
    """The words of each stretch of text as packed 32-bit numbers; a new word gets the next number."""

    def __init__(self, split: Callable[[str], list[str]]):
        super().__init__()
        self.split = split
        self.words: dict[str, int] = {}

    def __missing__(self, stretch: str) -> bytes:
        words = self.words
        if len(self) >= CACHED_STRETCHES:
            self.clear()
        self[stretch] = found = array("I", [words.setdefault(w, len(words)) for w in self.split(stretch)]).tobytes()
        return found


def pack(numbers: np.ndarray) -> bytes:
    """32-bit numbers, compressed with all lowest bytes first, then all next ones: small numbers take little space."""
    return zlib.compress(np.ascontiguousarray(numbers, np.uint32).view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def unpack(packed: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(packed), np.uint8).reshape(4, -1).T.copy().view(np.uint32).ravel()


def pack_words(words: list[bytes]) -> bytes:
    """Words in UTF-8, where no byte is FF, in one compressed string."""
    return zlib.compress(b"\xff".join(words), 1)


def unpack_words(packed: bytes) -> list[str]:
    return [word.decode() for word in zlib.decompress(packed).split(b"\xff")]


def pick(start: np.ndarray, size: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Positions of the elements of the chosen lists, end to end, where lists lie in one flat array."""
    sizes = size[chosen]
    ends = np.cumsum(sizes)
    return np.repeat(start[chosen] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


def number_words(docs: DataFrame, stretch: str, split: Callable[[str], list[str]],
                 keep_texts: bool = True, keep_words: bool = True) -> DataFrame:
    """Every text as numbers, and the distinct words of each chunk.

    ``stretch`` is a pattern whose matches make up the whole text, ``split`` cuts a match into words.
    Returns a row for each text (chunk, doc_id, text: its numbers; bucket is NULL) and rows with the words
    of a chunk that belong together by their checksum (chunk, bucket, words, numbers, uses), all packed.
    Either kind can be left out. NULL texts have no words. A chunk is named after its contents: if a table gives other rows when
    it is read again, its texts and words do not meet, rather than meet wrongly.
    """
    spark = docs.sparkSession
    kind = docs.schema["doc_id"].dataType.simpleString()
    buckets = max(LEAST_GROUPS, 4 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    pattern = re.compile(stretch)
    schema = pa.schema({
        "chunk": pa.int64(), "doc_id": to_arrow_type(docs.schema["doc_id"].dataType), "text": pa.binary(), "bucket": pa.int32(),
        "words": pa.binary(), "numbers": pa.binary(), "uses": pa.binary()})

    def rows(chunk: int, n: int, **columns: pa.Array) -> pa.RecordBatch:
        columns["chunk"] = pa.array(np.full(n, chunk))
        return pa.RecordBatch.from_arrays([columns.get(f.name, pa.nulls(n, f.type)) for f in schema], schema=schema)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def begin():
            return [], [], 0, WordNumbers(split), hashlib.blake2b(b"%d" % TaskContext.get().partitionId(), digest_size=8)

        def finish() -> Iterator[pa.RecordBatch]:
            chunk = int.from_bytes(name.digest(), "little", signed=True)
            uses, at = np.zeros(len(known.words), np.int64), 0
            for own in ids:
                part = [np.frombuffer(text, np.uint32) for text in texts[at:at + len(own)]]
                at += len(own)
                if keep_words:
                    uses += np.bincount(np.concatenate(part), minlength=len(uses))
                if keep_texts:
                    yield rows(chunk, len(own), doc_id=own, text=pa.array(map(pack, part), pa.binary()))
            if not keep_words:
                return
            words = [word.encode() for word in known.words]
            bucket = np.fromiter((zlib.crc32(word) % buckets for word in words), np.int32, len(words))
            order = np.argsort(bucket, kind="stable")
            present, first = np.unique(bucket[order], return_index=True)
            groups = np.split(order, first[1:])[:len(present)]
            yield rows(chunk, len(present), bucket=pa.array(present), words=pa.array([pack_words([words[i] for i in g]) for g in groups], pa.binary()),
                       numbers=pa.array(map(pack, groups), pa.binary()), uses=pa.array([pack(uses[g]) for g in groups], pa.binary()))

        ids, texts, length, known, name = begin()
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                ids.append(batch.column("doc_id"))
                name.update(repr(ids[-1].to_pylist()).encode())
                for text in batch.column("text").to_pylist():
                    name.update((text or "").encode() + b"\xff")
                    texts.append(b"".join(map(known.__getitem__, pattern.findall(text or ""))))
                    length += len(texts[-1]) // 4
                if len(known.words) >= CHUNK_WORDS or length >= CHUNK_LENGTH:
                    yield from finish()
                    ids, texts, length, known, name = begin()
        if ids:
            yield from finish()

    return in_python(docs.select("doc_id", "text"), cut, f"chunk long, doc_id {kind}, text binary, bucket int, "
                     "words binary, numbers binary, uses binary")
