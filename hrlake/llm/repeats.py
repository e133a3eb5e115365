"""Removal of long passages that an earlier document holds, found by recompression.

Every text is parsed into symbols in rounds: runs of one word, then neighbouring symbols whose
names fall on different sides of a coin, become new symbols named by a hash of what they
stand for. Names depend on nothing else, so they are global without a dictionary, and a repeated
passage gets the same symbols in all texts but at its borders. Each window of words is
represented by one such interior symbol. Only windows whose symbol occurs in several documents
are compared word for word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from hrlake.llm.text import in_python
from hrlake.llm.words import WORD, Words, _power_tables, hash_words, mix, seeded, slices, windows
from hrlake.session import checkpoint_root

#: Words in a passage that counts as repeated.
PASSAGE = 13
#: Rounds of pairing after the round of runs. With one, 13 words hold about seven symbols that
#: nothing around them can change; each further round leaves fewer, so more have to be compared.
ROUNDS = 1
_FAR = 1 << 40
_WORD = re.compile(WORD)
_SPACES = re.compile(r"[\x20\x09-\x0D]+")


def parse(words: Words, rounds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols of the last round: names, and the range of words that decides each (start, end).

    Whoever sees the range finds the same symbol in it, whatever stands around. Ranges at the
    border of a text reach into the next one and so hold for no window.
    """
    h, n = words.hashes, len(words.hashes)
    owners = words.owners()
    starts = np.flatnonzero(np.concatenate([[True], (h[1:] != h[:-1]) | (owners[1:] != owners[:-1])]))
    stops = np.append(starts[1:], n)
    names, owners = mix(h[starts] + (stops - starts).astype(np.uint64)), owners[starts]
    low, high = starts - 1, stops + 1
    for k in range(rounds):
        left = seeded(names, k) >> np.uint64(63) == 0
        pair = np.append(left[:-1] & ~left[1:] & (owners[1:] == owners[:-1]), False)
        first = np.flatnonzero(~np.concatenate([[False], pair[:-1]]))
        paired = pair[first]
        after = first + 1 + paired
        low, high = np.append(low, -_FAR)[first - 1], np.append(high, _FAR)[after]
        both = mix(names[first] * np.uint64(3) + np.append(names, np.uint64(0))[first + 1])
        names, owners = np.where(paired, both, names[first]), owners[first]
    return names, low, high


class Stretches(NamedTuple):
    """Windows of a batch in stretches: neighbours that are represented by the same symbol."""

    hashes: np.ndarray  # of each window
    at: np.ndarray  # first word of each window
    stretch: np.ndarray  # index of each window's stretch
    texts: np.ndarray  # text of each stretch
    symbols: np.ndarray  # hash of the words that decide its symbol
    contents: np.ndarray  # hash of all words in its windows


def represent(words: Words, length: int = PASSAGE, rounds: int = ROUNDS) -> Stretches:
    """Choose the symbol that stands for each window: of those decided inside, the smallest name.

    A window without one (of long runs) stands for itself.
    """
    found, at = windows(words, length)
    if not len(at):
        return Stretches(found, at, at, at, found, found)
    names, low, high = parse(words, rounds)
    power, inverse = _power_tables(len(words.hashes) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words.hashes * power[:-1])])
    begin, end = np.searchsorted(low, at, "left"), np.searchsorted(high, at + length, "right")
    best, chosen = np.full(len(at), np.iinfo(np.uint64).max), np.full(len(at), -1)
    for k in range(int((end - begin).max(initial=0))):
        place = np.minimum(begin + k, len(names) - 1)
        better = (begin + k < end) & (names[place] < best)
        best, chosen = np.where(better, names[place], best), np.where(better, place, chosen)
    texts = words.owners()[at]
    new = np.concatenate([[True], (chosen[1:] != chosen[:-1]) | (chosen[1:] < 0) | (texts[1:] != texts[:-1])])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(at)) - 1
    symbol = chosen[first]
    part = lambda a, b: mix((sums[b] - sums[a]) * inverse[a] + (b - a).astype(np.uint64))
    inside = symbol >= 0
    decided = part(np.where(inside, low[symbol], at[first]), np.where(inside, high[symbol], at[first] + length))
    return Stretches(found, at, np.cumsum(new) - 1, texts[first], decided, part(at[first], at[last] + length))


def within(owners: np.ndarray, hashes: np.ndarray, lists: pa.Array) -> np.ndarray:
    """Is each hash in the list of its own text?"""
    lists = lists.cast(pa.large_list(pa.int64()))
    sizes = np.diff(lists.offsets.to_numpy()) if lists.null_count == 0 else np.array([len(x or []) for x in lists.to_pylist()])
    listed = lists.flatten().to_numpy().view(np.uint64)
    tagged = lambda text, h: mix(h ^ mix(text.astype(np.uint64)))
    return np.isin(tagged(owners, hashes), tagged(np.repeat(np.arange(len(lists)), sizes), listed))


def mark(symbols: np.ndarray, contents: np.ndarray, ids: np.ndarray, first: bool, last: bool) -> tuple[np.ndarray, np.ndarray]:
    """Judge stretches sorted by symbol, content and document: repeated for sure, and to be compared.

    A stretch repeats the one before it if that has the same content and a smaller id. Others with
    the symbol of a neighbour may hold some repeated windows. ``first`` and ``last``: may there be
    such neighbours before and behind these rows?
    """
    same = symbols[1:] == symbols[:-1]
    repeated = np.concatenate([[False], same & (contents[1:] == contents[:-1]) & (ids[:-1] < ids[1:])])
    return repeated, ~repeated & (np.append(first, same) | np.append(same, last))


def find_marks(docs: DataFrame, length: int) -> DataFrame:
    """For each document with an id its stretches that are ``repeated`` and those to ``compare``.

    Ranges of (symbol, content, document) are sorted and read as streams, so stretches that very many
    documents share are spread over tasks. What a task cannot tell at its borders is compared.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            own = represent(hash_words(batch.column("text")), length)
            order = np.lexsort((own.contents, own.texts))
            texts, contents = own.texts[order], own.contents[order]
            new = np.concatenate([[True], (texts[1:] != texts[:-1]) | (contents[1:] != contents[:-1])])[:len(order)]
            # 48 bits are enough to bring candidates together, and less to shuffle.
            symbols = (own.symbols[order][new] >> np.uint64(16)).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(texts[new])), pa.array(symbols), pa.array(contents[new].view(np.int64))],
                                             ["doc_id", "symbol", "content"])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(flags: tuple[np.ndarray, np.ndarray], keep: slice) -> pa.RecordBatch:
            repeated, open_ = (f[keep] for f in flags)
            some = repeated | open_
            return pa.RecordBatch.from_arrays([pa.array(held[2][keep][some]), pa.array(held[1][keep][some]), pa.array(repeated[some])], ["doc_id", "content", "repeated"])
        held, start = None, 0
        for batch in batches:
            new = [batch.column(c).to_numpy() for c in ("symbol", "content", "doc_id")]
            held = new if held is None else [np.concatenate(x) for x in zip(held, new)]
            if len(held[0]) > 1:
                yield rows(mark(*held, start == 0, False), slice(start, -1))
                held, start = [x[-2:] for x in held], 1  # the last row waits for its neighbour
        if held and len(held[0]):
            yield rows(mark(*held, start == 0, True), slice(start, None))
    stretches = in_python(docs.where("doc_id IS NOT NULL").select("doc_id", "text"), find, f"doc_id {kind}, symbol long, content long")
    return (in_python(stretches.repartitionByRange("symbol", "content", "doc_id").sortWithinPartitions("symbol", "content", "doc_id"),
                      judge, f"doc_id {kind}, content long, repeated boolean")
            .groupBy("doc_id").agg(F.collect_list(F.when(F.col("repeated"), F.col("content"))).alias("repeated"),
                                   F.collect_list(F.when(~F.col("repeated"), F.col("content"))).alias("compare")))


def remove_repeats(docs: DataFrame, length: int = PASSAGE) -> DataFrame:
    """Remove each word in a passage of ``length`` words that also starts in a document with a smaller id.

    Takes ``doc_id`` (an integer) and ``text`` and returns one row for each row: doc_id, n_words,
    n_removed and kept (the other words, joined by blanks). Passages are judged on the input.
    NULL texts have no words; a document without id neither loses words nor makes others lose
    any; rows with equal ids do not affect each other.
    """
    checkpoint_root(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", "text")
    marks = find_marks(docs, length).checkpoint()

    def find_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices([whole.filter(pc.greater(pc.fill_null(pc.list_value_length(whole.column("compare")), 0), 0))]):
                own = represent(hash_words(batch.column("text")), length)
                open_ = within(own.texts, own.contents, batch.column("compare"))[own.stretch]
                ids = batch.column("doc_id").take(pa.array(own.texts[own.stretch[open_]]))
                yield pa.RecordBatch.from_arrays([ids, pa.array(own.hashes[open_].view(np.int64))], ["doc_id", "passage"])

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = hash_words(batch.column("text"))
            own = represent(words, length)
            gone = own.at[within(own.texts, own.contents, batch.column("repeated"))[own.stretch]
                          | within(own.texts[own.stretch], own.hashes, batch.column("passages"))]
            edges = np.bincount(gone, minlength=len(words.hashes) + length) - np.bincount(gone + length, minlength=len(words.hashes) + length)
            stay = np.cumsum(edges)[:len(words.hashes)] == 0
            kept, removed = [], []
            for i, text in enumerate(batch.column("text").to_pylist()):
                mine = stay[words.offsets[i]:words.offsets[i + 1]]
                removed.append(len(mine) - int(mine.sum()))
                kept.append(" ".join(compress(_WORD.findall(text), mine)) if removed[-1] else _SPACES.sub(" ", text or "").strip(" "))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(words.offsets)), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                                             ["doc_id", "n_words", "n_removed", "kept"])
    # Outer joins keep the shuffled texts the same for both uses, so that they are shuffled once.
    passages = in_python(rows.join(marks.select("doc_id", "compare"), "doc_id", "left"), find_passages, f"doc_id {kind}, passage long")
    first = passages.groupBy("passage").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    later = (passages.join(first, "passage").where("doc_id > first").groupBy("doc_id").agg(F.collect_list("passage").alias("passages")))
    found = rows.join(marks.select("doc_id", "repeated").join(later, "doc_id", "left"), "doc_id", "left")
    return in_python(found.select("doc_id", "text", "repeated", "passages"), remove, f"doc_id {kind}, n_words long, n_removed long, kept string")
