"""Align the tokens that two tokenizers cut the same texts into, and count which tokens go together.

Both tokenizers work within words, so each distinct word of the corpus is aligned once and its
result goes to every text that holds it. Offsets that the tokenizers report are the cuts between
tokens. Tokens that hold part of a character have no such cut: their bytes tell where they end.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from hrlake.llm.bpe import byte_characters
from hrlake.llm.distinct_words import SPACE, number_words, pack, pack_words, unpack, unpack_words
from hrlake.llm.text import in_python
from hrlake.session import scratch_path

_OTHER = SPACE.replace(r"\x20", "").replace(r"\t-\r", r"\t\x0b-\r")
#: Words start at a blank or line feed behind other text; no token crosses that border.
WORD = rf"[{SPACE}]*[^{SPACE}]+(?:[{_OTHER}][{SPACE}]*[^{SPACE}]*)*|[{SPACE}]+"
#: The character that stands for a blank in the pieces of the second vocabulary.
BLANK = "▁"
#: Words kept with their alignment by each worker while it meets them in several chunks.
KNOWN_WORDS = 1 << 17
#: Groups of words that are aligned together.
TOGETHER = 100


class Aligner:
    """Both tokenizers. Only their files' contents are pickled; they are built on first use."""

    def __init__(self, byte_level: str, pieces: str):
        with open(byte_level, encoding="utf-8") as file:
            self.byte_level = file.read()
        with open(pieces, "rb") as file:
            self.pieces = file.read()
        self.known: dict[str, tuple] | None = None
        second = sentencepiece.SentencePieceProcessor(model_proto=self.pieces)
        for i in range(second.get_piece_size()):
            piece = second.id_to_piece(i)
            if "\n" in piece or BLANK in piece.lstrip(BLANK):
                raise ValueError(f"piece {piece!r} crosses the border between words")

    def __getstate__(self) -> dict:
        return {"byte_level": self.byte_level, "pieces": self.pieces, "known": None}

    def _prepare(self) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task for each core
        self.first = tokenizers.Tokenizer.from_str(self.byte_level)
        self.first.encode_special_tokens = True
        self.second = sentencepiece.SentencePieceProcessor(model_proto=self.pieces)
        byte = {c: b for b, c in enumerate(byte_characters())}
        self.first_bytes = {i: bytes(byte.get(c, 0) for c in token) for token, i in self.first.get_vocab().items()}
        self.second_bytes = [
            bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else piece.replace(BLANK, " ").encode()
            for i, piece in ((i, self.second.id_to_piece(i)) for i in range(self.second.get_piece_size()))]
        self.blank = self.second.piece_to_id(BLANK)
        self.known = {}

    def align(self, words: list[str]) -> list[tuple]:
        """For every word: how many tokens of either kind, the groups as text, and the last two tokens of each."""
        if self.known is None:
            self._prepare()
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        new = [w for w in words if w not in self.known]
        if new:
            first = self.first.encode_batch(new, add_special_tokens=False)
            # The second tokenizer adds the blank that most words start with.
            second = self.second.encode([w.removeprefix(" ") for w in new], num_threads=1, return_type="proto")
            for word, a, b in zip(new, first, second):
                self.known[word] = self._groups(word, a, b)
        return [self.known[w] for w in words]

    def _groups(self, word: str, first, second) -> tuple:
        # A lone blank, as behind the last word, leaves an empty text, which gets no blank.
        a, b = first.ids, [(p.id, p.end) for p in second.pieces] or [(self.blank, 0)]
        added = word[0] == " "
        if not added:
            b = b[1:]  # the added blank
        b_ids = [i for i, _ in b]
        if word.isascii():
            a_ends, b_ends = [end for _, end in first.offsets], [end + added for _, end in b]
        else:
            a_ends = list(accumulate(len(self.first_bytes[i]) for i in a))
            b_ends = list(accumulate(len(self.second_bytes[i]) for i in b_ids))
        groups, links, i, j = [], [], 0, 0
        b_at = {end: k + 1 for k, end in enumerate(b_ends)}
        for k, end in enumerate(a_ends, 1):
            if end in b_at:
                groups.append(",".join(map(str, a[i:k])) + "|" + ",".join(map(str, b_ids[j:b_at[end]])))
                links.append((a[k - 1], b_ids[b_at[end] - 1]))
                i, j = k, b_at[end]
        return len(a), len(b), ";".join(groups).encode(), links


def align_tokens(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every text.

    Takes ``doc_id`` (any type, may repeat or be NULL) and ``text``. A blank is put before each text. Groups
    are the shortest runs of tokens that cover the same bytes; the last two tokens of a group are
    linked. ``count`` of a link is how often the corpus links these two tokens. Returns doc_id, n_a, n_b,
    n_groups (one link each), n_best (links with the highest count of their second token), count_sum and
    groups_sha256. NULL and empty texts, and those with the character for blanks in pieces, which does
    not come back as it was, have no tokens: all figures are 0 and the digest is an empty text.
    """
    spark = docs.sparkSession
    aligner = spark.sparkContext.broadcast(Aligner(byte_level, pieces))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, group = aligner.value, TaskContext.get().partitionId() << 32
        for whole in batches:
            for start in range(0, whole.num_rows, TOGETHER):
                rows = whole.slice(start, TOGETHER).to_pydict()
                index: dict[str, int] = {}
                which = [np.array([index.setdefault(w, len(index)) for w in unpack_words(x)], np.uint32) for x in rows["words"]]
                uses = np.zeros(len(index), np.int64)
                for words, n in zip(which, rows["uses"]):
                    uses[words] += unpack(n)
                n_a, n_b, groups, links = zip(*own.align(list(index)))
                pairs: dict[tuple[int, int], int] = {}
                flat = np.array([pairs.setdefault(link, len(pairs)) for x in links for link in x], np.uint32)
                sizes = np.fromiter(map(len, links), np.int64, len(links))
                used = np.bincount(flat, np.repeat(uses, sizes)).astype(np.int64)
                yield pa.RecordBatch.from_pydict({
                    "word_group": [group], "chunks": [rows["chunk"]], "numbers": [rows["numbers"]], "which": [[pack(x) for x in which]],
                    "n_a": [pack(np.array(n_a))], "n_b": [pack(np.array(n_b))], "n_links": [pack(sizes)], "links": [pack(flat)],
                    "groups": [pack_words(groups)],
                    "pairs": [[{"a": a, "b": b, "uses": n} for (a, b), n in zip(pairs, used.tolist())]]},
                    schema=pa.schema({"word_group": pa.int64(), "chunks": pa.list_(pa.int64()), "numbers": pa.list_(pa.binary()),
                                      "which": pa.list_(pa.binary()), "n_a": pa.binary(), "n_b": pa.binary(), "n_links": pa.binary(),
                                      "links": pa.binary(), "groups": pa.binary(),
                                      "pairs": pa.list_(pa.struct({"a": pa.int32(), "b": pa.int32(), "uses": pa.int64()}))}))
                group += 1

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(whole.num_rows):
                row = whole.slice(start, 1).to_pylist()[0]
                found = np.array([(c["at"], c["uses"], c["best"]) for c in row["counts"]], np.int64).reshape(-1, 3)
                count, best = np.zeros((2, len(found)), np.int64)
                count[found[:, 0]], best[found[:, 0]] = found[:, 1], found[:, 2]
                n_links, links = unpack(row["n_links"]).astype(np.int64), unpack(row["links"])
                ends = np.cumsum(n_links)
                total = [np.diff(np.append(0, np.cumsum(x[links]))[np.append(0, ends)]) for x in (count, best)]
                values = np.stack([unpack(row["n_a"]), unpack(row["n_b"]), n_links, total[1], total[0]]).astype(np.int64)
                groups = unpack_words(row["groups"])
                which = [unpack(x) for x in row["which"]]
                yield pa.RecordBatch.from_pydict({
                    "chunk": pa.array(row["chunks"], pa.int64()), "numbers": pa.array(row["numbers"], pa.binary()),
                    "figures": pa.array([pack(np.ascontiguousarray(values[:, x]).view(np.uint32)) for x in which], pa.binary()),
                    "groups": pa.array([pack_words([groups[i].encode() for i in x]) for x in which], pa.binary())})

    def add_up(texts: pa.Table, words: pa.Table) -> pa.Table:
        number = np.concatenate([np.zeros(0, np.uint32), *map(unpack, words.column("numbers").to_pylist())])
        figures = np.zeros((5, len(number)), np.int64)
        figures[:, number] = np.concatenate([np.zeros((5, 0), np.int64), *(
            unpack(x).view(np.int64).reshape(5, -1) for x in words.column("figures").to_pylist())], axis=1)
        groups = np.empty(len(number), object)
        groups[number] = [g for x in words.column("groups").to_pylist() for g in unpack_words(x)]
        found, digests = [], []
        for text in texts.column("text").to_pylist():
            own = unpack(text)
            found.append(figures[:, own].sum(axis=1))
            digests.append(hashlib.sha256(";".join(groups[own]).encode()).hexdigest() if len(own) else "")
        columns = dict(zip(("n_a", "n_b", "n_groups", "n_best", "count_sum"), np.stack(found, axis=1)))
        return pa.table({"doc_id": texts.column("doc_id"), **columns, "groups_sha256": pa.array(digests, pa.string())})

    text = F.when((F.col("text") != "") & ~F.contains("text", F.lit(BLANK)), F.concat(F.lit(" "), "text"))
    path = scratch_path(spark, "numbered-words")
    number_words(docs.select("doc_id", text.alias("text")), WORD, lambda word: [word]).write.parquet(path)
    numbered = spark.read.parquet(path)

    words = numbered.where("bucket IS NOT NULL").select("bucket", "chunk", "words", "numbers", "uses")
    path = scratch_path(spark, "aligned-words")
    in_python(words.repartition("bucket").sortWithinPartitions("bucket"), align,
              "word_group long, chunks array<long>, numbers array<binary>, which array<binary>, n_a binary, n_b binary, "
              "n_links binary, links binary, groups binary, pairs array<struct<a:int,b:int,uses:long>>").write.parquet(path)
    aligned = spark.read.parquet(path)

    pairs = aligned.select("word_group", F.posexplode("pairs").alias("at", "pair")).select("word_group", "at", "pair.*")
    counts = pairs.groupBy("a", "b").agg(F.sum("uses").alias("uses"))
    counts = counts.join(counts.groupBy("b").agg(F.max("uses").alias("most")), "b").select(
        "a", "b", "uses", (F.col("uses") == F.col("most")).cast("int").alias("best"))
    counted = (pairs.drop("uses").join(counts, ["a", "b"]).groupBy("word_group")
               .agg(F.collect_list(F.struct("at", "uses", "best")).alias("counts")))
    resolved = in_python(aligned.drop("pairs").join(counted, "word_group"), look_up,
                         "chunk long, numbers binary, figures binary, groups binary")
    texts = numbered.where("bucket IS NULL").select("chunk", "doc_id", "text")
    return (texts.groupBy("chunk").cogroup(resolved.groupBy("chunk"))
            .applyInArrow(add_up, f"doc_id {kind}, n_a long, n_b long, n_groups long, n_best long, count_sum long, "
                          "groups_sha256 string"))
