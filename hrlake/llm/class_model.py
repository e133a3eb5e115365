"""Language-model scores from Brown's class-based bigrams.

Exchange clustering puts words into classes so that a class tells as much as possible about
the next one. A text's probability is the product of class transitions and of each word's
share in its class. Every word of the training documents gets its class from the words around it:
the most frequent ones are exchanged one by one and shape the classes, all others then join the
class under which the training texts are most probable. Counts and classes of frequent words travel
to the tasks in a table of bounded size, those of all others are joined by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from hrlake.llm.text import in_python
from hrlake.llm.words import Words, hash_words, slices
from hrlake.session import checkpoint_root

CLASSES = 64
#: Words that are exchanged one by one to shape the classes; all others join these classes.
OWN_UNITS = 512
#: Until a word has a class by its use, and if training never saw it, its length stands for it.
LENGTHS = 16
#: Rounds in which the words of the table choose their class again, knowing the others' last choice.
ROUNDS = 2
#: Words whose counts and classes are sent to every task, at most.
TABLE_WORDS = 1 << 18
END = np.uint64(0xE4D)
_FLUSH = 1 << 20


def with_ends(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens with one END behind each text, the text of each token, and its length class (END: 0)."""
    owners, texts = words.owners(), np.arange(len(words.offsets) - 1)
    tokens = np.full(len(owners) + len(texts), END)
    length = np.zeros(len(tokens), np.int64)
    at = np.arange(len(owners)) + owners
    tokens[at], length[at] = words.hashes, np.minimum(words.lengths, LENGTHS)
    return tokens, np.sort(np.concatenate([owners, texts]), kind="stable"), length


def count_tokens(docs: DataFrame) -> DataFrame:
    """token (64-bit hash), length class and count c over all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = [np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)]

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(kept[0].view(np.int64)), pa.array(kept[1]), pa.array(kept[2])], ["token", "length", "c"])
        for batch in slices(batches):
            tokens, _, length = with_ends(hash_words(batch.column("text"), lower=True))
            found, first, c = np.unique(tokens, return_index=True, return_counts=True)
            both = np.concatenate([kept[0], found])
            merged, first_both, inverse = np.unique(both, return_index=True, return_inverse=True)
            kept = [merged, np.concatenate([kept[1], length[first]])[first_both],
                    np.bincount(inverse, np.concatenate([kept[2], c])).astype(np.int64)]
            if len(kept[0]) > _FLUSH:
                yield rows()
                kept = [x[:0] for x in kept]
        yield rows()
    return (in_python(docs.select("text"), count, "token long, length long, c long")
            .groupBy("token").agg(F.max("length").alias("length"), F.sum("c").alias("c")))


def cluster(pairs: np.ndarray, classes: int, sweeps: int = 6) -> np.ndarray:
    """Exchange clustering: move one unit after the other to the class that gains most information.

    ``pairs[i, j]`` counts unit i followed by unit j. Returns the class of each unit.
    """
    def h(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1))

    units = len(pairs)
    classes = min(classes, units)
    own = np.empty(units, int)
    own[np.argsort(-pairs.sum(1), kind="stable")] = np.arange(units) % classes
    member = np.eye(classes)[own]
    table = member.T @ pairs @ member
    for _ in range(sweeps):
        moved = 0
        for u in range(units):
            old, twice = own[u], pairs[u, u]
            after, before = np.bincount(own, pairs[u], classes), np.bincount(own, pairs[:, u], classes)
            after[old] -= twice
            before[old] -= twice
            table[old] -= after
            table[:, old] -= before
            table[old, old] -= twice
            rows, columns, diagonal = table.sum(1), table.sum(0), table.diagonal()
            known = h(table)
            by_row, by_column = h(table + after) - known, h(table + before[:, None]) - known
            gain = (by_row.sum(1) - by_row.diagonal() + by_column.sum(0) - by_column.diagonal()
                    + h(diagonal + after + before + twice) - h(diagonal)
                    - h(rows + after.sum() + twice) + h(rows) - h(columns + before.sum() + twice) + h(columns))
            new = int(gain.argmax())
            if gain[new] <= gain[old] + 1e-9:
                new = old
            own[u] = new
            table[new] += after
            table[:, new] += before
            table[new, new] += twice
            moved += new != old
        if not moved:
            break
    return own


class Table(NamedTuple):
    """Frequent tokens in order of their hashes, with counts and groups; END is always among them."""

    tokens: np.ndarray
    counts: np.ndarray
    groups: np.ndarray
    pools: np.ndarray  # the group of any other word, by length

    def find(self, tokens: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each token its place in the table (-1: none) and its group."""
        if not len(self.tokens):
            return np.full(len(tokens), -1), self.pools[length]
        at = np.minimum(np.searchsorted(self.tokens, tokens), len(self.tokens) - 1)
        at = np.where(self.tokens[at] == tokens, at, -1)
        return at, np.where(at >= 0, self.groups[at], self.pools[length])


def frequent_tokens(counts: DataFrame, most: int = TABLE_WORDS) -> Table:
    """END and about ``most`` of the most frequent tokens: whole count steps, and a random part of the next one."""
    step = F.floor(8 * F.log2("c"))  # a few hundred steps at any size
    steps = sorted(((r["step"], r["count"]) for r in counts.groupBy(step.alias("step")).count().collect()), reverse=True)
    whole, left, part = [], most, F.lit(False)
    for value, n in steps:
        if n > left:  # tokens are hashes, so the lowest ones are a random part
            part = (step == value) & (F.col("token") < int((left / n - 0.5) * 2.0 ** 64))
            break
        whole.append(value)
        left -= n
    rows = counts.where((F.col("token") == int(END)) | step.isin(whole) | part).select("token", "length", "c").toArrow()
    token, length, c = (rows.column(i).to_numpy() for i in range(3))
    order = np.argsort(token.view(np.uint64))
    token, length, c = token.view(np.uint64)[order], length[order], c[order]
    units = length.copy()  # unit 0 is END, 1 to LENGTHS pool words by length
    own = [i for i in np.lexsort((token, -c)) if token[i] != END][:OWN_UNITS]
    units[own] = np.arange(len(own)) + LENGTHS + 1
    return Table(token, c, units, np.arange(LENGTHS + 1))


class Steps:
    """The tokens of a batch of texts, each with the group of the token before it.

    ``rare`` marks tokens outside the table, whose groups are those of their length.
    """

    def __init__(self, batch: pa.RecordBatch, table: Table):
        self.tokens, self.text, length = with_ends(hash_words(batch.column("text"), lower=True))
        self.at, self.group = table.find(self.tokens, length)
        self.rare = self.at < 0
        # Behind an END comes the next text, so END stands before every first word.
        self.before, self.after = np.concatenate([table.pools[:1], self.group[:-1]]), np.concatenate([self.group[1:], table.pools[:1]])
        self.rare_before, self.rare_after = np.concatenate([[False], self.rare[:-1]]), np.concatenate([self.rare[1:], [False]])

    def words(self, classes: int) -> tuple[np.ndarray, list[pa.Array]]:
        """Places of the rare tokens; these tokens, their own class and those around them.

        A class that only stands for the length of a rare neighbour is raised by ``classes``.
        """
        at = np.flatnonzero(self.rare)
        around = self.group, self.before + classes * self.rare_before, self.after + classes * self.rare_after
        return at, [pa.array(self.tokens[at].view(np.int64)), *(pa.array(x[at].astype(np.int32)) for x in around)]

    def pairs(self) -> tuple[np.ndarray, list[pa.Array]]:
        """Places of rare tokens behind another one; both tokens and both classes by length."""
        at = np.flatnonzero(self.rare & self.rare_before)
        return at, [pa.array(self.tokens[at - 1].view(np.int64)), pa.array(self.tokens[at].view(np.int64)),
                    pa.array(self.before[at].astype(np.int32)), pa.array(self.group[at].astype(np.int32))]


def count_pairs(docs: DataFrame, table: Table, groups: int) -> np.ndarray:
    """How often each group follows another, over all texts; END stands before the first word."""
    shared = docs.sparkSession.sparkContext.broadcast(tuple(table))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, total = Table(*shared.value), np.zeros(groups * groups, np.int64)
        for batch in slices(batches):
            steps = Steps(batch, own)
            total += np.bincount(steps.before * groups + steps.group, minlength=groups * groups)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["pair", "n"])
    return square(in_python(docs.select("text"), count, "pair long, n long"), groups)


def square(pairs: DataFrame, groups: int) -> np.ndarray:
    """Counts ``n`` of each ``pair`` (first group times ``groups`` plus second) as a matrix."""
    rows = pairs.groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    found = np.zeros(groups * groups)
    found[rows.column(0).to_numpy()] = rows.column(1).to_numpy()
    return found.reshape(groups, groups)


def log_moves(pairs: np.ndarray) -> np.ndarray:
    """Log10 probability of each class behind another."""
    return np.log10((pairs + 0.5) / (pairs.sum(1, keepdims=True) + 0.5 * len(pairs)))


def count_neighbours(docs: DataFrame, table: Table, chosen: np.ndarray, classes: int) -> DataFrame:
    """token, classes around it and how often (n), for the chosen words of the table; several rows a word.

    Classes before a word count from 0, those behind it from twice ``classes``.
    """
    shared = docs.sparkSession.sparkContext.broadcast((tuple(table), chosen))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, chosen = Table(*shared.value[0]), shared.value[1]
        width = 4 * classes
        keys, n = np.zeros(0, np.int64), np.zeros(0, np.int64)

        def rows() -> pa.RecordBatch:
            word = keys // width
            first = np.flatnonzero(np.diff(word, prepend=-1))
            ends = pa.array(np.append(first, len(word)).astype(np.int32))
            return pa.RecordBatch.from_arrays(
                [pa.array(own.tokens[word[first]].view(np.int64)), pa.ListArray.from_arrays(ends, pa.array((keys % width).astype(np.int32))),
                 pa.ListArray.from_arrays(ends, pa.array(n))], ["token", "around", "n"])
        for batch in slices(batches):
            steps = Steps(batch, own)
            at = np.flatnonzero(~steps.rare)
            at = at[chosen[steps.at[at]]]
            word = steps.at[at] * width
            found, c = np.unique(np.concatenate([word + steps.before[at], word + 2 * classes + steps.after[at]]), return_counts=True)
            keys, inverse = np.unique(np.concatenate([keys, found]), return_inverse=True)
            n = np.bincount(inverse, np.concatenate([n, c])).astype(np.int64)
            if len(keys) > _FLUSH:
                yield rows()
                keys, n = keys[:0], n[:0]
        yield rows()
    return in_python(docs.select("text"), count, "token long, around array<int>, n array<long>")


def choose_classes(neighbours: DataFrame, pairs: np.ndarray) -> DataFrame:
    """token, its count c and the class under which the texts around it are most probable.

    ``neighbours`` is as from ``count_neighbours``, ``pairs`` counts class transitions.
    """
    classes, moves = len(pairs), log_moves(pairs)
    before, after = moves - np.log10(pairs.sum(0) + 1), moves.T
    gains = np.concatenate([before, before, after, after])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(token: np.ndarray, seen: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(token), pa.array((seen.sum(1) / 2).astype(np.int64)),
                                               pa.array((seen @ gains).argmax(1).astype(np.int32))], ["token", "c", "class"])
        last, kept = np.zeros(0, np.int64), np.zeros((0, 4 * classes))
        for batch in batches:
            if not batch.num_rows:
                continue
            token, around, n = batch.columns
            found, row = np.unique(token.to_numpy(), return_inverse=True)
            row = np.repeat(row, around.value_lengths().to_numpy())
            seen = np.bincount(row * 4 * classes + around.flatten().to_numpy(), n.flatten().to_numpy(),
                               len(found) * 4 * classes).reshape(len(found), -1)
            if len(last) and last[0] == found[0]:
                seen[0] += kept[0]
            elif len(last):
                yield rows(last, kept)
            yield rows(found[:-1], seen[:-1])
            last, kept = found[-1:], seen[-1:]  # the next batch may go on with this word
        yield rows(last, kept)
    return in_python(neighbours.repartition("token").sortWithinPartitions("token"), choose, "token long, c long, class int")


def rare_steps(docs: DataFrame, table: Table, classes: int) -> DataFrame:
    """All steps from token to token: counted by class inside the table, one by one for other words.

    Rows with a ``token`` are occurrences of a word outside the table, those with ``first`` and ``second``
    two such words in a row, and those with neither count (n) a ``pair`` of classes.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(table))
    schema = "token long, own int, before int, after int, first long, second long, a int, b int, pair long, n long"
    names = [field.split()[0] for field in schema.split(", ")]

    def rows(size: int, **columns: pa.Array) -> pa.RecordBatch:
        kinds = {"long": pa.int64(), "int": pa.int32()}
        return pa.RecordBatch.from_arrays([columns.get(name, pa.nulls(size, kinds[field.split()[1]]))
                                           for name, field in zip(names, schema.split(", "))], names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, total = Table(*shared.value), np.zeros(classes * classes, np.int64)
        for batch in slices(batches):
            steps = Steps(batch, own)
            both = ~(steps.rare | steps.rare_before)
            total += np.bincount(steps.before[both] * classes + steps.group[both], minlength=classes * classes)
            at, columns = steps.words(classes)
            yield rows(len(at), **dict(zip(names[:4], columns)))
            at, columns = steps.pairs()
            yield rows(len(at), **dict(zip(names[4:8], columns)))
        seen = np.flatnonzero(total)
        yield rows(len(seen), pair=pa.array(seen), n=pa.array(total[seen]))
    return in_python(docs.select("text"), read, schema)


def with_class(rows: DataFrame, words: DataFrame, token: str, own: str) -> DataFrame:
    """Replace the class ``own`` of a token by that of its use, if training saw it."""
    known = words.select(F.col("token").alias(token), F.col("class").alias("_class"))
    return rows.join(known, token, "left").withColumn(own, F.coalesce("_class", own)).drop("_class")


class Model(NamedTuple):
    """Classes of frequent words (table) and of all others (words: token, c, class), and class probabilities."""

    table: Table
    words: DataFrame
    moves: np.ndarray  # log10 probability of a class behind another
    share: np.ndarray  # log10 of the tokens in a class, with half a count more for each of its words and one unseen


def fit_classes(training: DataFrame, counts: DataFrame, most: int = TABLE_WORDS) -> Model:
    """Put every word of the training texts into a class by its use."""
    table = frequent_tokens(counts, most)
    units = OWN_UNITS + LENGTHS + 1
    pairs = count_pairs(training, table, units)
    own = cluster(pairs, CLASSES)
    classes = int(own.max()) + 1
    member = np.eye(classes)[own]
    pairs = member.T @ pairs @ member
    joins = (table.groups <= LENGTHS) & (table.tokens != END)
    table = table._replace(groups=own[table.groups], pools=own[table.pools])
    for done in range(ROUNDS if joins.any() else 0):
        if done:
            pairs = count_pairs(training, table, classes)
        found = choose_classes(count_neighbours(training, table, joins, classes), pairs).select("token", "class").toArrow()
        groups = table.groups.copy()
        groups[np.searchsorted(table.tokens, found.column(0).to_numpy().view(np.uint64))] = found.column(1).to_numpy()
        table = table._replace(groups=groups)

    steps = rare_steps(training, table, classes).checkpoint()
    pairs = square(steps.where("pair IS NOT NULL"), classes)
    rare = steps.where("token IS NOT NULL").select("token", "own", "before", "after")
    words = choose_classes(rare.select("token", F.array("before", F.col("after") + 2 * classes).alias("around"),
                                       F.lit([1, 1]).cast("array<long>").alias("n")), pairs).checkpoint()
    # Add the steps to and from these words; a neighbour whose class is not known yet comes in the rows of two such words.
    chosen = with_class(rare, words, "token", "own")
    first_two = with_class(steps.where("first IS NOT NULL").select("first", "second", "a", "b"), words, "first", "a")
    beside = (chosen.select(F.inline(F.array(F.struct(F.col("before").alias("a"), F.col("own").alias("b")),
                                             F.struct(F.col("own").alias("a"), F.col("after").alias("b")))))
              .where((F.col("a") < classes) & (F.col("b") < classes))
              .unionByName(with_class(first_two, words, "second", "b").select("a", "b")))
    pairs += square(beside.select((F.col("a").cast("long") * classes + F.col("b")).alias("pair"), F.lit(1).alias("n")), classes)

    sizes, distinct = np.bincount(table.groups, table.counts, classes), np.bincount(table.groups, minlength=classes).astype(float)
    for r in words.groupBy("class").agg(F.sum("c").alias("n"), F.count("*").alias("v")).collect():
        sizes[r["class"]] += r["n"]
        distinct[r["class"]] += r["v"]
    return Model(table, words, log_moves(pairs), np.log10(sizes + 0.5 * (distinct + 1)))


def score_documents(docs: DataFrame, training: DataFrame, most: int = TABLE_WORDS) -> DataFrame:
    """Log10 probability of every text under the class model and under word counts alone.

    Both tables have ``doc_id`` and ``text``; NULL texts consist of their end only. Returns one
    row for each row of ``docs``: doc_id, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (unigrams) and score (classes). Unseen words count half. About
    ``most`` words are sent to every task, all others are joined.
    """
    checkpoint_root(docs.sparkSession)
    counts = count_tokens(training).checkpoint()
    total = counts.agg(F.sum("c").alias("n"), F.count("*").alias("v")).first()
    n, distinct = total["n"] or 0, total["v"]
    table, words, moves, share = fit_classes(training, counts, most)
    classes = len(moves)
    shared = docs.sparkSession.sparkContext.broadcast((tuple(table), moves, share))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, moves, share = shared.value
        table = Table(*table)
        logs = np.append(np.log10(table.counts + 0.5), 0.0)  # the last one is for words outside the table
        for batch in slices(batches):
            steps = Steps(batch, table)
            gained = np.where(steps.rare | steps.rare_before, 0.0, moves[steps.before, steps.group]) - np.where(steps.rare, 0.0, share[steps.group])
            sums = [np.bincount(steps.text, v, batch.num_rows) for v in (np.ones(len(steps.at)), ~steps.rare, logs[steps.at], gained)]
            lists = []
            for (at, columns), names in ((steps.words(classes), ("token", "own", "before", "after")), (steps.pairs(), ("first", "second", "a", "b"))):
                ends = np.searchsorted(steps.text[at], np.arange(batch.num_rows + 1)).astype(np.int32)
                lists.append(pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(columns, names)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(v.astype(np.int64)) for v in sums[:2]), *map(pa.array, sums[2:]), *lists],
                ["doc_id", "n_tokens", "n_known", "words", "classes", "rare", "pairs"])
    scored = (in_python(docs.select("doc_id", "text"), score,
                        f"doc_id {kind}, n_tokens long, n_known long, words double, classes double, "
                        "rare array<struct<token:long,own:int,before:int,after:int>>, pairs array<struct<first:long,second:long,a:int,b:int>>")
              .withColumn("row", F.monotonically_increasing_id()).checkpoint())
    move, shares = F.lit(moves.ravel().tolist()), F.lit(share.tolist())

    def step(a: str, b: str) -> Column:
        """Log probability of a step between two classes; 0 if one is not known yet."""
        return F.when((F.col(a) < classes) & (F.col(b) < classes), F.get(move, F.col(a) * classes + F.col(b))).otherwise(0.0)
    rare = (scored.select("row", F.inline("rare")).join(words, "token", "left").withColumn("own", F.coalesce("class", "own"))
            .select("row", F.when(F.col("c") > 0, 1).otherwise(0).alias("known"), F.log10(F.coalesce("c", F.lit(0)) + 0.5).alias("words"),
                    (step("before", "own") + step("own", "after") - F.get(shares, F.col("own"))).alias("classes")))
    both = (with_class(with_class(scored.select("row", F.inline("pairs")), words, "first", "a"), words, "second", "b")
            .select("row", F.lit(0).alias("known"), F.lit(0.0).alias("words"), step("a", "b").alias("classes")))
    more = rare.unionByName(both).groupBy("row").agg(
        F.sum("known").alias("more_known"), F.sum("words").alias("more_words"), F.sum("classes").alias("more_classes"))
    words = F.col("words") + F.coalesce("more_words", F.lit(0.0))
    return scored.drop("rare", "pairs").join(more, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        (words - F.col("n_tokens") * float(np.log10(n + 0.5 * (distinct + 1)))).alias("base_score"),
        (words + F.col("classes") + F.coalesce("more_classes", F.lit(0.0))).alias("score"))
