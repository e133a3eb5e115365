"""Document fingerprints from Lempel-Ziv phrases.

A text is parsed into phrases, each the shortest piece that did not occur as a phrase before.
Texts that compress well together share phrases, so the share of common phrases, estimated
from the smallest hashes, tells how alike two texts are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from hrlake.llm.text import in_python
from hrlake.llm.words import _power_tables, mix

#: Smallest phrase hashes that make up a fingerprint.
HASHES = 64


def parse(text: str, start: int = 0, seen: set[str] | None = None) -> list[int]:
    """Where the phrases of ``text[start:]`` end; ``seen`` holds the phrases before and is added to.

    All prefixes of a phrase are phrases, so the search for the end of the next one can start
    from the length of the one before and go either way.
    """
    seen = set() if seen is None else seen
    size, length, ends = len(text), 1, []
    while start < size:
        end = min(start + length, size)
        if text[start:end] in seen:
            end += 1
            while end <= size and text[start:end] in seen:
                end += 1
            end = min(end, size)
        else:
            while end - start > 1 and text[start:end - 1] not in seen:
                end -= 1
        seen.add(text[start:end])
        ends.append(end)
        length, start = end - start, end
    return ends


def fingerprint(text: str, ends: list[int]) -> np.ndarray:
    """The smallest phrase hashes, ascending, without repeats."""
    if not text:
        return np.zeros(0, np.uint32)
    power, inverse = _power_tables(len(text))
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((codes * np.uint64(0xD6E8FEB86659FD93) ^ codes >> np.uint64(3)) * power)])
    ends = np.array(ends)
    starts = np.concatenate([[0], ends[:-1]])
    hashes = (mix((sums[ends] - sums[starts]) * inverse[starts]) >> np.uint64(32)).astype(np.uint32)
    return np.unique(hashes)[:HASHES]


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of phrases that two fingerprints' texts have in common; 1 for two empty texts."""
    union = np.union1d(a, b)[:HASHES]
    return float(np.isin(union, np.intersect1d(a, b)).mean()) if len(union) else 1.0


def in_order(docs: DataFrame, parts: int) -> DataFrame:
    """Documents dealt into ranges of ids, each range followed by the first document of the next.

    Returns part, follows, doc_id, text, sorted in each partition; rows with ``follows`` belong to
    another part. The last range is followed by the first one's document. NULL ids come first.
    Bounds and first ids are two lists of ``parts`` ids at most.
    """
    shares = [k / parts for k in range(1, parts)]
    bounds = docs.agg(F.percentile_approx("doc_id", shares, 10 * parts).alias("b")).first()["b"] if shares else None
    kind = docs.schema["doc_id"].dataType.simpleString()
    cuts = F.array(*map(F.lit, sorted(set(bounds or [])))).cast(f"array<{kind}>")
    steps = F.array(*(F.lit(1 << k) for k in range(parts.bit_length(), -1, -1)))
    part = F.aggregate(steps, F.lit(0), lambda low, s: F.when(F.get(cuts, low + s - 1) <= F.col("doc_id"), low + s).otherwise(low))
    firsts = sorted((r["part"], r["first"]["doc_id"]) for r in docs.groupBy(part.alias("part")).agg(F.min(F.struct("doc_id")).alias("first")).collect())
    before = {p: firsts[i - 1][0] for i, (p, _) in enumerate(firsts)}
    count = max(before, default=0) + 1
    previous = F.array(*(F.lit(before.get(p, 0)) for p in range(count)))
    first = F.array(*(F.lit(dict(firsts).get(p)) for p in range(count))).cast(f"array<{kind}>")
    own = F.struct(F.col("part"), F.lit(False).alias("follows"))
    places = F.when(F.col("doc_id").eqNullSafe(F.get(first, F.col("part"))), F.array(
        own, F.struct(F.get(previous, F.col("part")).alias("part"), F.lit(True).alias("follows")))).otherwise(F.array(own))
    return (docs.select("doc_id", "text", part.alias("part")).select("doc_id", "text", F.explode(places).alias("place"))
            .select("place.part", "place.follows", "doc_id", "text")
            .repartition("part").sortWithinPartitions("part", "follows", "doc_id", "text"))


def compare_neighbours(docs: DataFrame) -> DataFrame:
    """Fingerprints of each document and of an edited copy, and how alike they are.

    In the copy the last half of the code points gives way to the beginning of the next document
    by id (for the last: the first). Returns doc_id, n_chars, edited (text), fingerprint,
    edited_fingerprint (hex), near_edited and near_next. Takes ``doc_id`` and ``text``; NULL texts
    count as empty, rows with equal ids follow each other by text.
    """
    parts = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, rows = None, []
        for batch in batches:
            for part, follows, doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                if follows and (last is None or last[0] != part):
                    continue  # a further row of the following id
                text = text or ""
                ends = parse(text)
                own = fingerprint(text, ends)
                if last is not None and last[0] == part:
                    rows.append(describe(*last[1:], text, own))
                last = None if follows else (part, doc_id, text, ends, own)
                if len(rows) >= 200:
                    yield table(rows)
                    rows = []
        if rows:
            yield table(rows)

    def describe(doc_id, text: str, ends: list[int], own: np.ndarray, after: str, other: np.ndarray) -> tuple:
        half = len(text) // 2
        kept = len(text) - half
        edited = text[:kept] + after[:half]
        same = int(np.searchsorted(ends, kept, "left"))  # phrases that end before the border are the same
        head = ends[:same]
        seen = {text[a:b] for a, b in zip([0, *head], head)}
        changed = fingerprint(edited, head + parse(edited, head[-1] if head else 0, seen))
        return (doc_id, len(text), edited, own.astype(">u4").tobytes().hex(), changed.astype(">u4").tobytes().hex(),
                likeness(own, changed), likeness(own, other))

    fields = {"n_chars": "long", "edited": "string", "fingerprint": "string", "edited_fingerprint": "string",
              "near_edited": "double", "near_next": "double"}
    ids = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[kind]
    types = [ids, pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["doc_id", *fields])
    return in_python(in_order(docs, parts), compare, f"doc_id {kind}, " + ", ".join(f"{n} {t}" for n, t in fields.items()))
