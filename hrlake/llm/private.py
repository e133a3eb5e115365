"""Personal data: overlapping candidate spans, judged by boosted trees.

Emails, IP addresses, card and phone numbers in their full formats are always reported.
Looser generators propose further numbers and handles. Trees trained on how the full formats
would look without their marks, and where they stand, score those, and only candidates above a
calibrated threshold count.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from hrlake.llm.text import in_python
from hrlake.llm.trees import Tree, fit_boosted_trees, sigmoid

#: Kinds in full format, then the kinds that the generators add.
KINDS = ("email", "ip", "card", "phone", "number", "handle")
LOCAL = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NUMBER = re.compile(r"(?<![0-9A-Za-z])[+(]?[0-9](?:[\x20()./-]{0,3}[0-9]){6,}+(?![0-9A-Za-z])")
HANDLE = re.compile(r"(?<!\S)[^\s@]{1,64}@[^\s@]{3,255}(?!\S)")
CUES = re.compile(r"(?i)\b(tel|phone|call|fax|mobile|e-?mail|contact|card|visa|iban|ssn|passport|account|address|ip)\W*$")
HOLDS_ANY = "[0-9@]"
#: Where a text is likely to hold an email, a phone number or a card in full format.
LIKELY = (r"@[A-Za-z0-9-]+\.[A-Za-z0-9]", r"\+[0-9]([\x20().-]*[0-9]){8}", r"[0-9]{4}[\x20-][0-9]{4}[\x20-][0-9]{4}")
#: Documents of each sort that the trees are fitted on, at most, and candidates from all of them.
SAMPLE_DOCUMENTS, SAMPLE_CANDIDATES = 5_000, 50_000
#: Share of personal data among accepted candidates that the threshold must reach.
PRECISION = 0.99
#: Steps of the probability in which candidates are counted.
STEPS = 1000

Span = tuple[int, int, int]  # start, rank in KINDS, end


def passes_luhn(digits: str) -> bool:
    """Is the sum of the digits, every second from the right doubled and cast out, a multiple of 10?"""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(2 * int(d) - 9 * (d > "4") for d in even)) % 10 == 0


def is_card(digits: str) -> bool:
    return 12 <= len(digits) <= 19 and passes_luhn(digits)


def emails(text: str) -> Iterator[Span]:
    """Addresses found from their at signs, so that long words without one cost nothing."""
    free = 0
    while (at := text.find("@", free)) >= 0:
        start = free + len(text[free:at].rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, 0, domain.end()
        free = domain.end() if domain else at + 1


def full_formats(text: str) -> list[Span]:
    """Spans of each kind in its full format, sorted by start, then kind."""
    found = list(emails(text))
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if is_card(digits):
            found.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 9 <= sum(map(str.isdigit, m[0])) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


def candidates(text: str) -> list[Span]:
    """High-recall proposals, which may overlap each other and the full formats."""
    return sorted([(m.start(), 4, m.end()) for m in NUMBER.finditer(text)]
                  + [(m.start(), 5, m.end()) for m in HANDLE.finditer(text)])


def features(text: str, span: Span) -> list[float]:
    """Format and context of a candidate."""
    start, rank, end = span
    value, before, after = text[start:end], text[max(0, start - 24):start], text[end:end + 1]
    digits = re.findall("[0-9]+", value)
    count = sum(map(len, digits))
    return [rank, len(value), count, len(digits), max(map(len, digits), default=0), min(map(len, digits), default=0),
            value[0] in "+(", sum(map(value.count, "()")), value.count("-"), value.count("."), value.count("/"), value.count(" "),
            sum(map(str.isalpha, value)) / len(value), value.rpartition("@")[2].count("."),
            before[-1:].isalnum(), after.isalnum(), before[-1:] in "\"'=:/", CUES.search(before) is not None,
            is_card("".join(digits))]


class Detector(NamedTuple):
    """Boosted trees over candidate features and the least probability that counts."""

    trees: list[Tree]
    threshold: float

    def spans(self, text: str) -> list[Span]:
        """All spans: the full formats, and accepted candidates that overlap none of them."""
        found = full_formats(text)
        if not self.trees:
            return found
        proposed = open_candidates(text, found)
        if not proposed:
            return found
        x = np.array([features(text, c) for c in proposed], float)
        likely = sigmoid(sum(tree.predict(x) for tree in self.trees)) >= self.threshold
        return sorted(found + [c for c, good in zip(proposed, likely) if good])


def grouping(text: str, span: Span) -> str:
    """How a candidate is put together: the sizes of its groups of digits, or whether its domain has a dot.

    Empty for digits in one group, as these can be anything.
    """
    value = text[span[0]:span[2]]
    if span[1] == 5:
        return "@." if "." in value.rpartition("@")[2].strip(".") else "@"
    groups = re.findall("[0-9]+", value)
    return "-".join(str(len(g)) for g in groups) + " luhn" * is_card("".join(groups)) if len(groups) > 1 else ""


def looser_forms(text: str, span: Span) -> Iterator[tuple[str, Span]]:
    """Personal data in full format as it could stand in the same place without the marks of that format.

    Phone numbers lose plus sign and country code, cards get other separators, and emails stand for
    those with letters beyond ASCII. An IP address has no looser form.
    """
    start, rank, end = span
    value, before, after = text[start:end], text[max(0, start - 24):start], text[end:end + 1]
    groups = re.findall("[0-9]+", value)
    forms = []
    if rank == 0:
        forms = [value]
    elif rank == 2 and len(groups) > 1:
        forms = [".".join(groups), "/".join(groups)]
    elif rank == 3 and len(groups) > 2 and len("".join(groups[1:])) >= 7:
        forms = [value[1 + len(groups[0]):].lstrip(" .-)"), *(mark.join(groups[1:]) for mark in "- .")]
    for form in forms:
        yield before + form + after, (len(before), 4 if rank else 5, len(before) + len(form))


def open_candidates(text: str, found: list[Span] | None = None) -> list[Span]:
    """The candidates that the full formats (``found``, if known) leave to the trees."""
    found = full_formats(text) if found is None else found
    return [c for c in candidates(text) if not any(c[0] < f[2] and f[0] < c[2] for f in found)]


def fit_detector(docs: DataFrame, documents: int = SAMPLE_DOCUMENTS) -> Detector:
    """Fit the trees on a bounded sample (smallest hashed ids), and set the threshold over all documents.

    The sample has documents that are likely to hold each full format, however rare, and others.

    Examples of personal data are the full formats in looser forms. Counterexamples are the
    candidates that overlap no full format, except those grouped like an example: they may well be
    personal data. Without both sorts only full formats are found.
    """
    held = docs.where(F.col("text").rlike(HOLDS_ANY))
    sorts = [F.col("text").rlike(pattern) for pattern in LIKELY]
    chosen = reduce(DataFrame.union, (
        held.where(sort).select("doc_id").where("doc_id IS NOT NULL").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents)
        for sort in (*sorts, ~reduce(Column.__or__, sorts)))).distinct()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in filter(None, batch.column("text").to_pylist()):
                rows += [(True, grouping(*form), features(*form)) for f in full_formats(text) for form in looser_forms(text, f)]
                rows += [(False, grouping(text, c), features(text, c)) for c in open_candidates(text)]
            known, groups, row = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(known, pa.bool_()), pa.array(groups, pa.string()), pa.array(row, pa.list_(pa.float64()))],
                                             ["known", "grouping", "row"])
    sampled = docs.join(F.broadcast(chosen), "doc_id").select("text")
    sample = in_python(sampled, describe, "known boolean, grouping string, row array<double>")
    rows = [r for sort in (F.col("known"), ~F.col("known"))
            for r in sample.where(sort).orderBy(F.xxhash64("row"), "row").limit(SAMPLE_CANDIDATES // 2).collect()]
    alike = frozenset(r["grouping"] for r in rows if r["known"] and r["grouping"])
    rows = [r for r in rows if r["known"] or r["grouping"] not in alike]
    known = np.array([r["known"] for r in rows], float)
    if len(set(known)) < 2:
        return Detector([], 1.0)
    trees = fit_boosted_trees(np.array([r["row"] for r in rows], float), known)
    return Detector(trees, least_chance(held, trees, alike))


def least_chance(docs: DataFrame, trees: list[Tree], alike: frozenset[str]) -> float:
    """The lowest threshold that keeps PRECISION among the accepted candidates of ``docs``.

    Only candidates that overlap no full format count, as no others are judged. Those grouped like
    known personal data (``alike``) are taken for right. Counts for each step of the probability
    are all that reaches the driver.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, STEPS + 1), np.int64)
        for batch in batches:
            found = [(t, c) for t in filter(None, batch.column("text").to_pylist()) for c in open_candidates(t)]
            if found:
                x = np.array([features(*f) for f in found], float)
                step = np.floor(sigmoid(sum(tree.predict(x) for tree in trees)) * STEPS).astype(int)
                np.add.at(total, (np.array([grouping(*f) in alike for f in found], int), step), 1)
        right, step = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(right), pa.array(step), pa.array(total[right, step])], ["right", "step", "n"])
    total = np.zeros((2, STEPS + 1))
    for r in in_python(docs.select("text"), count, "right long, step long, n long").groupBy("right", "step").agg(F.sum("n").alias("n")).collect():
        total[r["right"], r["step"]] = r["n"]
    wrong, right = np.cumsum(total[:, ::-1], 1)[:, ::-1]
    precise = np.flatnonzero((right > 0) & (right >= PRECISION * (right + wrong)))
    return max(0.5, precise[0] / STEPS) if len(precise) else 2.0


def find_private(docs: DataFrame, detector: Detector) -> DataFrame:
    """Spans of personal data in every document: doc_id, spans (array of kind, start, end).

    Sorted by start, then kind as in KINDS; code points, end exclusive. NULL texts have none.
    Texts without digits and at signs are not sent to Python.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in detector.spans(t)] if t else []
                     for t in batch.column("text").to_pylist()]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, kind)], ["doc_id", "spans"])
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.when(F.col("text").rlike(HOLDS_ANY), F.col("text")).alias("text"))
    return in_python(rows, find, f"doc_id {kind}, spans array<struct<kind:string,start:int,end:int>>")
