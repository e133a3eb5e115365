"""The trie of everything that conversations begin with, and what storing each prefix once would save.

Nodes are handled from the deepest level up and send their totals to their parents through a queue.
A prefix shared by few conversations lies with all that follows it in one shard. The prefixes of very
many conversations are few; they come last and take the totals of the shards below them.
"""

from __future__ import annotations

import hashlib
import heapq
import marshal
import tempfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from hrlake.llm.text import in_python
from hrlake.session import scratch_path

#: A node with more conversations than this stands above the shards.
SHARD_CONVERSATIONS = 10_000
#: At most so many nodes stand above the shards: the limit above rises with the number of turns.
MOST_ABOVE = 100_000
#: Messages that a queue holds in memory.
QUEUE_LENGTH = 1_000_000

NODE = "k1 long, k2 long, p1 long, p2 long, depth int, bytes long, conv_id long, n_convs long"
SORTED = ["s1", "s2", "level", "k1", "k2"]


class MessageQueue:
    """Gives the smallest message first. What does not fit in memory waits in sorted temporary files."""

    def __init__(self, length: int):
        self.length = length
        self.heap: list[tuple] = []
        self.runs: list[tuple] = []  # the first message of each file, its number and the rest

    def push(self, message: tuple) -> None:
        if len(self.heap) >= self.length:
            file = tempfile.TemporaryFile()
            for waiting in sorted(self.heap):
                marshal.dump(waiting, file)
            file.seek(0)
            self.heap = []
            self._next(len(self.runs), self._read(file, self.length))
        heapq.heappush(self.heap, message)

    @staticmethod
    def _read(file, n: int) -> Iterator[tuple]:
        with file:
            for _ in range(n):
                yield marshal.load(file)

    def _next(self, number: int, rest: Iterator[tuple]) -> None:
        first = next(rest, None)
        if first:
            heapq.heappush(self.runs, (first, number, id(rest), rest))

    def take(self, key: tuple) -> Iterator[tuple]:
        """Remove and return all messages that start with ``key``, which no waiting message precedes."""
        while self.heap and self.heap[0][:len(key)] == key:
            yield heapq.heappop(self.heap)
        while self.runs and self.runs[0][0][:len(key)] == key:
            message, number, _, rest = heapq.heappop(self.runs)
            self._next(number, rest)
            yield message


def add_totals(nodes: DataFrame) -> DataFrame:
    """Children, leaves and savings of every node's subtree; shards (s1, s2) are whole subtrees.

    ``nodes`` also brings what children outside its shard have sent: n_children, n_leaves, saved_tokens.
    """
    length = QUEUE_LENGTH

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queue = MessageQueue(length)
        for batch in batches:
            rows = batch.to_pydict()
            totals = []
            for s1, s2, level, k1, k2, p1, p2, n, size, children, leaves, saved in zip(*(rows[c] for c in (
                    *SORTED, "p1", "p2", "n_convs", "bytes", "n_children", "n_leaves", "saved_tokens"))):
                saved += (n - 1) * size
                for message in queue.take((s1, s2, level, k1, k2)):
                    children, leaves, saved = children + 1, leaves + message[5], saved + message[6]
                leaves = leaves or 1
                totals.append((children, leaves, saved))
                if (k1, k2) != (s1, s2):
                    queue.push((s1, s2, level + 1, p1, p2, leaves, saved))
            found = dict(zip(("n_children", "n_leaves", "saved_tokens"), zip(*totals))) if totals else {}
            columns = {name: pa.array(found[name], pa.int64()) if name in found else batch.column(name) for name in batch.schema.names}
            yield pa.RecordBatch.from_pydict(columns)

    return in_python(nodes.sortWithinPartitions(*SORTED), fold, ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in nodes.schema))


def digest_ends(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids (k1, k2, conv_id) of each node, ascending and comma-joined, read as a stream."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for k1, k2, conversation in zip(*(batch.column(c).to_pylist() for c in ("k1", "k2", "conv_id"))):
                if (k1, k2) != node:
                    if node:
                        done.append((*node, state.hexdigest()))
                    node, state = (k1, k2), hashlib.sha256(b"%d" % conversation)
                else:
                    state.update(b",%d" % conversation)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["k1", "k2", "ends_sha256"])
        if node:
            yield pa.RecordBatch.from_arrays([pa.array([c]) for c in (*node, state.hexdigest())], ["k1", "k2", "ends_sha256"])

    return in_python(ends.repartition("k1", "k2").sortWithinPartitions("k1", "k2", "conv_id"), digest,
                     "k1 long, k2 long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns, the empty one included.

    Takes ``conv_id`` (whole numbers), ``turn``, ``role`` and ``text``. Turns are ordered by ``turn`` (NULL first), ties by
    role and text; a NULL role or text is empty; rows without a conv_id belong to no conversation.
    ``conversations`` may name further ones, which have no turns. Returns, for each node: conv_id, the
    smallest id of its conversations; depth; parent_conv_id; n_convs; n_children; n_leaves (childless nodes
    in its subtree, itself included); saved_tokens (bytes of repeated turns in its subtree, all but one
    copy); ends_sha256 (ids of conversations that end there). Nodes are told apart by 128-bit hashes.
    """
    spark = turns.sparkSession
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    steps = (turns.where("conv_id IS NOT NULL")
             .select(F.col("conv_id").cast("long"), "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
             .withColumn("depth", F.row_number().over(order))
             .withColumn("h1", F.xxhash64("depth", "role", "text")).withColumn("h2", F.xxhash64(F.lit(1), "text", "role", "depth"))
             .select("conv_id", "depth", F.octet_length("text").cast("long").alias("bytes"),
                     F.bit_xor("h1").over(so_far).alias("k1"), F.bit_xor("h2").over(so_far).alias("k2"), "h1", "h2",
                     F.lead("depth").over(order).isNull().alias("last"))
             .withColumn("p1", F.col("k1").bitwiseXOR(F.col("h1"))).withColumn("p2", F.col("k2").bitwiseXOR(F.col("h2"))).drop("h1", "h2"))
    path = scratch_path(spark, "conversation-steps")
    steps.write.parquet(path)
    steps = spark.read.parquet(path)

    zero = F.lit(0).cast("long")
    roots = steps.where("depth = 1").select("conv_id", F.lit(False).alias("last"))
    if conversations is not None:
        without = conversations.select(F.col("conv_id").cast("long")).where("conv_id IS NOT NULL").distinct().join(roots, "conv_id", "left_anti")
        roots = roots.union(without.select("conv_id", F.lit(True)))
    members = steps.unionByName(roots.select("conv_id", "last", F.lit(0).alias("depth"), *(zero.alias(c) for c in ("bytes", "k1", "k2")),
                                             *(F.lit(None).cast("long").alias(c) for c in ("p1", "p2"))))
    path = scratch_path(spark, "trie-nodes")
    (members.groupBy("k1", "k2", "p1", "p2", "depth", "bytes").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
     .write.parquet(path))
    nodes = spark.read.schema(NODE).parquet(path)

    limit = max(SHARD_CONVERSATIONS, members.count() // MOST_ABOVE)
    above = nodes.where(F.col("n_convs") > limit)
    # At most MOST_ABOVE rows, by the limit.
    above_keys = F.broadcast(above.select("k1", "k2", F.col("conv_id").alias("above_id")))
    shards = (members.join(above_keys, ["k1", "k2"], "left_anti").groupBy("conv_id")
              .agg(F.min_by(F.struct("k1", "k2"), "depth").alias("shard")))
    nothing = [zero.alias(c) for c in ("n_children", "n_leaves", "saved_tokens")]
    level = (-F.col("depth")).alias("level")
    below = (nodes.where(F.col("n_convs") <= limit).join(shards, "conv_id")
             .select(*nodes.columns, F.col("shard.k1").alias("s1"), F.col("shard.k2").alias("s2"), level, *nothing))
    path = scratch_path(spark, "trie-shards")
    add_totals(below.repartition("s1", "s2")).write.parquet(path)
    below = spark.read.parquet(path)

    sent = (below.where("k1 = s1 AND k2 = s2 AND depth > 0").groupBy(F.col("p1").alias("k1"), F.col("p2").alias("k2"))
            .agg(F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")))
    top = (above.join(sent, ["k1", "k2"], "left").fillna(0, ["n_children", "n_leaves", "saved_tokens"])
           .select(*nodes.columns, zero.alias("s1"), zero.alias("s2"), level, "n_children", "n_leaves", "saved_tokens"))
    found = below.unionByName(add_totals(top.coalesce(1))).drop("s1", "s2", "level")

    # Very many nodes can share a parent only if it stands above the shards.
    found = found.join(above_keys.withColumnsRenamed({"k1": "p1", "k2": "p2"}), ["p1", "p2"], "left")
    parents = nodes.where(F.col("n_convs") <= limit).select(F.col("k1").alias("p1"), F.col("k2").alias("p2"), F.col("conv_id").alias("parent_conv_id"))
    settled = F.col("above_id").isNotNull() | (F.col("depth") == 0)
    found = (found.where(settled).withColumn("parent_conv_id", F.col("above_id"))
             .unionByName(found.where(~settled).join(parents, ["p1", "p2"])))
    ends = digest_ends(members.where("last").select("k1", "k2", "conv_id"))
    return found.join(ends, ["k1", "k2"], "left").select(
        "conv_id", F.col("depth").cast("long"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
