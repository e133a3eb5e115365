"""Near copies: documents whose sets of word shingles have a Jaccard similarity of 0.75 or more.

Each set is folded into a parity sketch: every shingle flips one bit, so two sketches differ in
no more bits than the sets differ in shingles. Likewise the shingles are dealt into blocks, as
many as suit the set's size, and each block is the XOR of its shingles. Sets that differ little
leave some blocks untouched (pigeonholes), so near copies share blocks. Documents that share a
block and stand next to each other in an order that puts like sets together are compared first,
which joins most groups. Then all documents that share a block but no group are compared: by
sketch, and where that leaves a doubt, shingle by shingle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from hrlake.llm.components import connect
from hrlake.llm.text import in_python
from hrlake.llm.words import hash_words, mix, seeded, slices, windows
from hrlake.session import scratch_path, ship_package

SHINGLE = 5
#: Least similarity in percent.
SIMILAR = 75
#: Blocks that each set is found by. A pair just similar enough shares each with a chance of
#: 0.25 at the least, so it shares none with one of 1 in 10^8.
BLOCKS = 64
#: Shingles in a block of the smallest set of a size band; bands double in size. Sets of every band
#: have two blocks at least, as one block of all shingles would only be shared by equal sets.
BLOCK_SHINGLES = 2.5
SKETCH_BITS = 1024
ORDERS = 4
#: How many documents before it in the order each one is compared with.
NEIGHBOURS = 2
#: Rows of a large block that are compared with as many others at once.
PIECE = 1000


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text as hashes, with the index of their text, sorted by text.

    A text with fewer words than a shingle has one made of all its words; without words, none.
    """
    words = hash_words(texts, lower=True)
    found, at = windows(words, SHINGLE)
    owners = words.owners()[at]
    sizes = np.diff(words.offsets)
    short = np.flatnonzero((sizes > 0) & (sizes < SHINGLE))
    whole = np.zeros(len(short), np.uint64)
    for k in range(SHINGLE - 1):
        there = sizes[short] > k
        whole[there] = mix(whole[there] * np.uint64(3) + words.hashes[words.offsets[short[there]] + k])
    found, owners = np.concatenate([found, whole]), np.concatenate([owners, short])
    order = np.lexsort((found, owners))
    found, owners = found[order], owners[order]
    new = np.concatenate([[True], (found[1:] != found[:-1]) | (owners[1:] != owners[:-1])])[:len(found)]
    return found[new], owners[new]


def block_keys(found: np.ndarray, owners: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the blocks of each set, with the index of their text, sorted by text.

    Sets that could have a near copy in the next size band get that band's blocks as well. Large
    sets use the first BLOCKS of their blocks; small ones are dealt anew until they have as many.
    The lowest bits of a key say which order applies to it.
    """
    band = np.floor(np.log2(np.maximum(sizes, 1))).astype(np.int64)
    keys, texts = [], []
    for up in (0, 1):
        use = sizes > 0 if not up else 100 * sizes >= SIMILAR * 2 ** (band + 1)
        blocks = np.maximum(2, (2.0 ** (band + up) / BLOCK_SHINGLES).astype(np.int64))
        deals = -(-BLOCKS // blocks)
        mine = np.flatnonzero(use[owners])
        for deal in range(int(deals[use].max(initial=0))):
            mine = mine[deals[owners[mine]] > deal]
            own, hashes = owners[mine], found[mine]
            block = deal * blocks[own] + (seeded(hashes, deal) >> np.uint64(11)).astype(np.int64) % blocks[own]
            inside = block < BLOCKS
            own, hashes, block = own[inside], mix(hashes[inside]), block[inside]
            if not len(own):
                continue
            place = own * BLOCKS + block
            order = np.argsort(place, kind="stable")
            place = place[order]
            start = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
            text, block = place[start] // BLOCKS, place[start] % BLOCKS
            key = mix(np.bitwise_xor.reduceat(hashes[order], start) ^ mix(((band[text] + up) * BLOCKS + block).astype(np.uint64)))
            keys.append(key & ~np.uint64(ORDERS - 1) | (block % ORDERS).astype(np.uint64))
            texts.append(text)
    if not keys:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    keys, texts = np.concatenate(keys), np.concatenate(texts)
    order = np.argsort(texts, kind="stable")
    return keys[order], texts[order]


def stored(rows: DataFrame, name: str) -> DataFrame:
    """The rows, written to the shared scratch folder and read from there."""
    path = scratch_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def describe_sets(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, same (hash of the set), sketch, orders and keys of every document."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            n = batch.num_rows
            found, owners = shingles(batch.column("text"))
            sizes = np.bincount(owners, minlength=n)
            some, starts = np.flatnonzero(sizes), np.concatenate([[0], np.cumsum(sizes[sizes > 0])[:-1]]).astype(np.int64)
            same, orders = np.zeros(n, np.uint64), np.zeros((n, ORDERS), np.uint64)
            if len(some):
                same[some] = np.add.reduceat(mix(found), starts)
                for k in range(ORDERS):
                    orders[some, k] = np.minimum.reduceat(seeded(found, 1000 + k), starts)
            bits = np.bincount(owners * SKETCH_BITS + (found >> np.uint64(54)).astype(np.int64), minlength=n * SKETCH_BITS) & 1
            sketch = np.packbits(bits.astype(np.uint8)).view(np.int64)
            keys, texts = block_keys(found, owners, sizes)
            lists = lambda flat, ends: pa.ListArray.from_arrays(ends.astype(np.int32), flat)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes), pa.array(mix(same + sizes.astype(np.uint64)).view(np.int64)),
                 lists(sketch, np.arange(n + 1) * (SKETCH_BITS // 64)), lists(orders.ravel().view(np.int64), np.arange(n + 1) * ORDERS),
                 lists(keys.view(np.int64), np.searchsorted(texts, np.arange(n + 1)))],
                ["doc_id", "n_shingles", "same", "sketch", "orders", "keys"])
    kind = docs.schema["doc_id"].dataType.simpleString()
    return in_python(docs.select("doc_id", "text"), describe, f"doc_id {kind}, n_shingles long, same long, "
                     "sketch array<long>, orders array<long>, keys array<long>")


def neighbours(sets: DataFrame) -> DataFrame:
    """Documents that share a block and are close in its order, and the blocks that hold more than those.

    Rows are either pairs (a < b, blocks: how many they were seen in, in part) or, with b NULL, a
    document ``a`` of the block ``key`` that has too many members to pair all of them here.
    Ranges of (key, order) are sorted, so a block that very many documents share is spread over
    tasks and read as a stream. As it may go on in the next task, the rows at both ends of
    a task count as members of a large block.
    """
    reach = NEIGHBOURS + 1

    def rows_of(a: np.ndarray, b: pa.Array, blocks: pa.Array, key: pa.Array) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(a), b, blocks, key], ["a", "b", "blocks", "key"])

    def members(ids: np.ndarray, keys: np.ndarray) -> pa.RecordBatch:
        none = pa.nulls(len(ids), pa.int64())
        return rows_of(ids, none, none, pa.array(keys))

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, ids, seen = np.zeros(0, np.int64), np.zeros(0, np.int64), 0
        for batch in batches:
            old = min(len(keys), reach)
            keys = np.concatenate([keys[len(keys) - old:], batch.column("key").to_numpy()])
            ids = np.concatenate([ids[len(ids) - old:], batch.column("doc_id").to_numpy()])
            pairs = []
            for k in range(1, NEIGHBOURS + 1):
                new = max(0, old - k)  # pairs inside the old rows are known
                left, right = slice(new, max(new, len(ids) - k)), slice(new + k, None)
                pairs.append(np.stack([ids[left], ids[right]])[:, (keys[left] == keys[right]) & (ids[left] != ids[right])])
            (a, b), blocks = np.unique(np.sort(np.concatenate(pairs, 1), 0), axis=1, return_counts=True)
            yield rows_of(a, pa.array(b), pa.array(blocks), pa.nulls(len(a), pa.int64()))
            large = np.arange(len(keys)) + seen - old < reach
            full = np.flatnonzero(keys[:-reach] == keys[reach:])
            for k in range(reach + 1):
                large[full + k] = True
            seen += batch.num_rows
            yield members(ids[large], keys[large])
        yield members(ids[-reach:], keys[-reach:])
    rows = (sets.select("doc_id", "orders", F.explode("keys").alias("key"))
            .select(F.col("doc_id").cast("long"), "key", F.shiftright(F.get("orders", F.col("key").bitwiseAND(F.lit(ORDERS - 1)).cast("int")), 32).cast("int").alias("order"))
            .repartitionByRange("key", "order").sortWithinPartitions("key", "order", "doc_id").select("doc_id", "key"))
    return in_python(rows, pair, "a long, b long, blocks long, key long")


def close(a: str, b: str) -> Column:
    """Can two sets (structs with n_shingles and sketch) be similar, by their sizes and sketches?

    Similar sets differ in (100 - s) / (100 + s) of all their shingles at most, and sketches in no more.
    """
    size_a, size_b = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    differing = sum(F.bit_count(F.get(f"{a}.sketch", F.lit(k)).bitwiseXOR(F.get(f"{b}.sketch", F.lit(k)))) for k in range(SKETCH_BITS // 64))
    return ((100 * F.least(size_a, size_b) >= SIMILAR * F.greatest(size_a, size_b))
            & ((100 + SIMILAR) * differing <= (100 - SIMILAR) * (size_a + size_b)))


def across(members: DataFrame, described: DataFrame) -> DataFrame:
    """Pairs (a < b) of members of one block that are in different groups and can be similar.

    ``members`` has key, id and component; ``described`` has id, n_shingles and sketch. In each
    block, the documents outside its largest group are compared with all. Both sides are dealt
    into pieces of about PIECE rows, so a task holds two pieces at a time, however large the block.
    """
    pieces = lambda rows: F.ceil(rows / PIECE).alias
    sizes = members.groupBy("key", "component").count()
    mixed = (sizes.groupBy("key").agg(F.max_by("component", F.struct("count", "component")).alias("main"), F.count("*").alias("groups"),
                                      pieces(F.sum("count") - F.max("count"))("parts_x"), pieces(F.sum("count"))("parts_y"))
             .where("groups > 1"))
    rows = members.join(mixed, "key").join(described, "id")
    own = lambda parts: F.pmod(F.xxhash64("id"), parts)
    each = lambda parts: F.explode(F.sequence(F.lit(0).cast("long"), F.col(parts) - 1))
    facts = ("id", "component", "n_shingles", "sketch")
    x = rows.where("component <> main").select("key", own("parts_x").alias("part_x"), each("parts_y").alias("part_y"), F.lit(True).alias("outside"), *facts)
    y = rows.select("key", each("parts_x").alias("part_x"), own("parts_y").alias("part_y"), F.lit(False).alias("outside"), *facts)

    def match(piece: pa.Table) -> pa.Table:
        x, y = piece.filter(piece["outside"]), piece.filter(pc.invert(piece["outside"]))
        ids, groups, sizes = ([t.column(name).to_numpy() for t in (x, y)] for name in facts[:3])
        sketches = [t.column("sketch").combine_chunks().flatten().to_numpy().reshape(-1, SKETCH_BITS // 64).view(np.uint64) for t in (x, y)]
        differing = np.zeros((len(x), len(y)), np.int64)
        for k in range(SKETCH_BITS // 64):
            differing += np.bitwise_count(sketches[0][:, k, None] ^ sketches[1][None, :, k])
        n, m = sizes[0][:, None], sizes[1][None, :]
        fit = ((groups[0][:, None] != groups[1][None, :]) & (100 * np.minimum(n, m) >= SIMILAR * np.maximum(n, m))
               & ((100 + SIMILAR) * differing <= (100 - SIMILAR) * (n + m)))
        i, j = np.nonzero(fit)
        a, b = ids[0][i], ids[1][j]
        return pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b)})
    ship_package(members.sparkSession)
    place = ("key", "part_x", "part_y")
    # The rows are few for the work they make, so their number must not decide how many tasks share it.
    tasks = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return x.union(y).repartition(tasks, *place).groupBy(*place).applyInArrow(match, "a long, b long").distinct()


def compare(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs whose texts are similar enough, by all their shingles."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(slices([whole], "text_a"), "text_b"):
                (a, of_a), (b, of_b) = shingles(batch.column("text_a")), shingles(batch.column("text_b"))
                tagged_a, tagged_b = (mix(h ^ mix(t.astype(np.uint64))) for h, t in ((a, of_a), (b, of_b)))
                common = np.bincount(of_a[np.isin(tagged_a, tagged_b)], minlength=batch.num_rows)
                union = np.bincount(of_a, minlength=batch.num_rows) + np.bincount(of_b, minlength=batch.num_rows) - common
                yield batch.select(["a", "b"]).filter(pa.array((common > 0) & (100 * common >= SIMILAR * union)))
    texts = docs.select("doc_id", "text")
    rows = (pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b"))
    return in_python(rows.select("a", "b", "text_a", "text_b"), check, "a long, b long")


def group_near_copies(docs: DataFrame) -> DataFrame:
    """The group of near copies of each document: doc_id, n_shingles, component_id.

    Takes integer ``doc_id`` and ``text``. component_id is the smallest id reachable by links.
    Documents without words stand alone, rows with equal ids count as one document, and a row
    without id has no component.
    """
    sets = stored(describe_sets(docs), "shingle-sets")
    known = sets.where("doc_id IS NOT NULL AND n_shingles > 0")
    # Copies with equal sets need no comparison: the smallest id stands for all.
    equal = known.groupBy("same").agg(F.min("doc_id").alias("first"))
    first = known.join(equal, (known["same"] == equal["same"]) & (known["doc_id"] == equal["first"])).select(known["*"])
    found = stored(neighbours(first), "block-neighbours")
    # Most documents share no block with another; the texts of the others are read several times.
    shared = found.select(F.explode(F.array("a", "b")).alias("id")).where("id IS NOT NULL").distinct()
    texts = stored(docs.select("doc_id", "text").join(shared, F.col("doc_id") == F.col("id"), "left_semi"), "shared-texts")

    # First each document is compared with the one before it that shares most blocks. That joins most groups.
    pairs = found.where("b IS NOT NULL").groupBy("a", "b").agg(F.sum("blocks").alias("blocks"))
    best = pairs.groupBy("b").agg(F.max_by("a", F.struct("blocks", "a")).alias("a")).select("a", "b")
    # Rows with equal ids but different texts are one document, too.
    same_id = known.join(equal, "same").select(F.col("doc_id").cast("long").alias("a"), F.col("first").cast("long").alias("b")).where("a <> b")
    groups = connect(compare(best, texts).union(same_id))

    def grouped(rows: DataFrame, column: str) -> DataFrame:
        named = groups.select(F.col("id").alias(column), F.col("component").alias("its"))
        return rows.join(named, column, "left").withColumn(f"component_{column}", F.coalesce("its", column)).drop("its")

    def join_groups(candidates: DataFrame) -> DataFrame:
        return connect(groups.select(F.col("id").alias("a"), F.col("component").alias("b")).union(compare(candidates, texts)))
    described = known.select(F.col("doc_id").cast("long").alias("id"), "n_shingles", "sketch")
    side = lambda name: described.select(F.col("id").alias(name), F.struct("n_shingles", "sketch").alias(f"set_{name}"))
    # Then the other neighbours, and last all that share a block, as far as they are still in different groups.
    apart = grouped(grouped(pairs.select("a", "b"), "a"), "b").where("component_a <> component_b").select("a", "b")
    groups = join_groups(apart.join(side("a"), "a").join(side("b"), "b").where(close("set_a", "set_b")).select("a", "b"))
    members = grouped(found.where("b IS NULL").select(F.col("a").alias("id"), "key").distinct(), "id")
    groups = join_groups(across(members.withColumnRenamed("component_id", "component"), described))
    return (sets.select("doc_id", "n_shingles").join(groups, sets["doc_id"] == groups["id"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id; all columns stay.

    Of rows with equal ids one stays, too. Rows without id are kept.
    """
    first = group_near_copies(docs).where("doc_id = component_id").select("doc_id").distinct()
    kept = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.union(docs.where("doc_id IS NULL"))
