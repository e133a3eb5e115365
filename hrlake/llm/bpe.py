"""Byte-pair encoding of whole texts by dynamic programming over prefixes.

Every prefix of a word has exactly one last token: a token that ends there (found by an
automaton over the vocabulary) and that may stand behind the last token of what is before it.
Two tokens may be neighbours if no merge across their border would come before the merges
that build them. Following the last tokens back from the end gives the ids that merging pair by
pair gives, in time linear in the length of the word.

The vocabulary is a tokenizer file with word ends, lower case and byte-level characters.
"""

from __future__ import annotations

import json
import unicodedata
from array import array
from collections.abc import Iterator, Sequence
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from hrlake.llm.text import in_python

END = "</w>"
#: Stands for the end of a word in place of its four characters.
_END = "\n"
#: White space, which separates words and is dropped.
SPACE = r"\t-\r\x20\x85\xa0  -     　"
CHUNK = regex.compile(f"[^{SPACE}]+")
PIECE = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{SPACE}\p{{L}}\p{{N}}]+")
#: Words kept with their ids by each worker: so many in use, and as many older ones.
CACHED_WORDS = 300_000
_NEVER = 1 << 40


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class Encoder:
    """Encodes and decodes texts. Only the file's text is pickled; tables are built on first use."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            self.source = file.read()
        self.ready = False

    def __getstate__(self) -> dict:
        return {"source": self.source, "ready": False}

    def _prepare(self) -> None:
        data = json.loads(self.source)
        vocabulary, merges = data["model"]["vocab"], data["model"]["merges"]
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        named = {i: t for t, i in (vocabulary | self.special).items()}
        self.tokens = [named.get(i, "") for i in range(max(named) + 1)]
        self.bytes = byte_characters()
        self.pairs: dict[tuple[int, int], int] = {}  # two tokens -> rank of their merge
        self.parts: dict[int, tuple[int, int, int]] = {}  # merged token -> left, right, rank
        for rank, pair in enumerate(merges):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            a, b, whole = vocabulary[left], vocabulary[right], vocabulary[left + right]
            self.pairs[a, b] = rank
            self.parts.setdefault(whole, (a, b, rank))
        self.fits: dict[tuple[int, int], bool] = {}
        self.whole: dict[int, bool] = {}
        self.cache: dict[str, array] = {}
        self.older: dict[str, array] = {}
        self.automaton = ahocorasick.Automaton()
        for token, i in vocabulary.items():
            text = token.removesuffix(END) + _END if token.endswith(END) and token != END else token
            self.automaton.add_word(text, (i, len(text)))
        self.automaton.make_automaton()
        self.splitter = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.ready = True

    def _edge(self, token: int, side: int) -> Iterator[tuple[int, int]]:
        """The symbols that form a token's outer edge while it is built, with the rank that ends each."""
        ends = _NEVER
        while True:
            yield token, ends
            if token not in self.parts:
                return
            ends, token = self.parts[token][2], self.parts[token][side]

    def _fit(self, left: int, right: int, final: bool = False) -> bool:
        """Do no merges across the border come first? ``final``: other than that of both whole tokens."""
        for a, a_ends in self._edge(left, 1):
            for b, b_ends in self._edge(right, 0):
                rank = self.pairs.get((a, b), _NEVER)
                # Among equal merges the leftmost is first.
                if rank < a_ends and rank <= b_ends and rank < _NEVER and not (final and (a, b) == (left, right)):
                    return False
        return True

    def _intact(self, token: int) -> bool:
        """Does the text of a token encode to that token?"""
        if token not in self.whole:
            left, right, _ = self.parts.get(token, (None, None, 0))
            self.whole[token] = left is None or self._intact(left) and self._intact(right) and self._fit(left, right, True)
        return self.whole[token]

    def _word(self, word: str) -> list[int]:
        """Ids of one piece of text: the unique last token of every prefix, then back from the end."""
        text = (word if word.isascii() and word.isprintable() else "".join(map(self.bytes.__getitem__, word.encode()))) + _END
        last = [(-1, 0)] * (len(text) + 1)
        fits = self.fits
        for end, (token, length) in self.automaton.iter(text):
            if last[end + 1][1]:
                continue  # there is only one
            before = last[end + 1 - length][0]
            if end + 1 == length:
                good = self._intact(token)
            elif before < 0:
                continue
            else:
                good = fits.get((before, token))
                if good is None:
                    good = fits[before, token] = self._intact(token) and self._fit(before, token)
            if good:
                last[end + 1] = token, length
        ids, at = [], len(text)
        while at:
            token, length = last[at]
            ids.append(token)
            at -= length
        return ids[::-1]

    def _chunk(self, chunk: str) -> array:
        """Ids of text without white space, kept for later. Words in use outlive those seen once."""
        found = self.older.get(chunk)
        if found is None:
            pieces = PIECE.findall(chunk)
            found = (array("i", self._word(chunk)) if pieces == [chunk] else
                     array("i", chain.from_iterable(self.cache.get(p) or self._chunk(p) for p in pieces)))
        if len(self.cache) >= CACHED_WORDS:
            self.older, self.cache = self.cache, {}
            if len(self.fits) > 10 * CACHED_WORDS:
                self.fits.clear()
        self.cache[chunk] = found
        return found

    def encode(self, text: str) -> array:
        """Token ids of a text; strings of special tokens give their ids."""
        if not self.ready:
            self._prepare()
        ids = array("i")
        for part in self.splitter.split(text) if self.splitter and "<" in text else (text,):
            if part in self.special:
                ids.append(self.special[part])
                continue
            part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            for chunk in CHUNK.findall(part):
                ids.extend(self.cache.get(chunk) or self._chunk(chunk))
        return ids

    def decode(self, ids: array) -> str:
        """The strings of the tokens, joined by blanks (this kind of vocabulary has no decoder)."""
        if not self.ready:
            self._prepare()
        return " ".join(map(self.tokens.__getitem__, ids))


def encode_documents(docs: DataFrame, vocabulary: str, decode: bool = True, keep: Sequence[str] = ()) -> DataFrame:
    """Token ids and, if asked for, the text they decode to for every document: doc_id, ids, decoded.

    Takes ``doc_id`` and ``text``; NULL and empty texts have no ids. ``vocabulary`` is a file
    that the driver reads and sends to the executors once. Columns named in ``keep`` follow unchanged.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(Encoder(vocabulary))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder.value
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                found = [own.encode(t or "") for t in batch.column("text").to_pylist()]
                ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
                flat = np.frombuffer(b"".join(x.tobytes() for x in found), np.int32)
                columns = {"doc_id": batch.column("doc_id"), "ids": pa.ListArray.from_arrays(ends, flat)}
                if decode:
                    columns["decoded"] = pa.array([own.decode(x) for x in found], pa.string())
                yield pa.RecordBatch.from_pydict(columns | {name: batch.column(name) for name in keep})
    kind = docs.schema["doc_id"].dataType.simpleString()
    kept = "".join(f", `{name}` {docs.schema[name].dataType.simpleString()}" for name in keep)
    return in_python(docs.select("doc_id", "text", *keep), encode, f"doc_id {kind}, ids array<int>" + ", decoded string" * decode + kept)
