"""Mixing sources to target weights along a time-varying curriculum.

Every source gets a token target. Its documents are laid on an axis of tokens in hashed order,
once for every repeat, and the part of the axis below the target is used. A source's weight
drifts linearly over the training run; inverting its cumulative demand turns a place on the
axis into a training position, and sorting by position gives the order to train in.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window as W, functions as F

from hrlake.llm.text import words
from hrlake.session import checkpoint_root

#: A source's axis is cut into this many runs by hash, so that no task sums up a whole source.
RUN_BITS = 12


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, repeats: int,
                   drifts: Sequence[float]) -> DataFrame:
    """Token target and drift of each source, from one row a source (``source_key``, ``source_size``).

    Sources in order take weights and drifts in turn and split ``share`` times all tokens. No target
    passes ``repeats`` times its source; what is above goes to the others by weight. Sorted by
    how soon they fill up, the common level of all sources left is highest where filling stops.
    """
    in_order, by_fill = W.orderBy("source_key"), W.orderBy(F.col("most") / F.col("weight"), "source_key")
    everything, rest = W.partitionBy(), by_fill.rowsBetween(W.currentRow, W.unboundedFollowing)

    def in_turn(values: Sequence[float]) -> Column:
        return F.element_at(F.array(*map(F.lit, map(float, values))),
                            ((F.row_number().over(in_order) - 1) % len(values) + 1).cast("int"))
    return (sizes.withColumn("weight", in_turn(weights)).withColumn("most", repeats * F.col("source_size").cast("double"))
            .withColumn("left", share * F.sum("source_size").over(everything) - F.sum("most").over(by_fill.rowsBetween(W.unboundedPreceding, W.currentRow)) + F.col("most"))
            .withColumn("level", F.max(F.col("left") / F.sum("weight").over(rest)).over(everything))
            .select("source_key", "source_size", F.least("most", F.col("weight") * F.col("level")).alias("target"),
                    in_turn(drifts).alias("drift")))


def row_key() -> Column:
    """A hash of id and text that places a document on its source's axis."""
    return F.xxhash64("doc_id", "text").bitwiseAND(F.lit((1 << 63) - 1))


def position(share: Column, drift: Column) -> Column:
    """Time at which a source with this drift has used up a share of its tokens (both 0 to 1).

    Its weight at time t is 1 + drift * (2t - 1), so its demand up to t is t + drift * (t^2 - t).
    """
    slope = 1 - drift
    return 2 * share / (slope + F.sqrt(slope * slope + 4 * drift * share))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, repeats: int = 2,
                drifts: Sequence[float] = (0, 0.5, -0.5)) -> DataFrame:
    """How often and when the mix uses each document, in the order of first use; unused ones come last.

    ``drifts`` is the schedule: a source's weight moves from 1 - drift times its mean at the start of
    training to 1 + drift times at the end (between -1 and 1, both excluded).

    Takes ``doc_id``, ``source``, ``text`` (other columns are ignored) and returns a row for each
    input row: doc_id, size (words), source_size, target, copies, taken (copies * size) and
    positions (of each copy, 0 to 1) and row_key. Whole documents are used, so a source misses its target by
    half a document at most. NULL texts have size 0, a NULL source is a source of its own and the
    last in order; equal rows share their source's axis like others. Reruns agree.
    """
    checkpoint_root(docs.sparkSession)
    sized = docs.select(
        "doc_id", F.struct(F.col("source").isNull().alias("missing"), F.coalesce("source", F.lit("")).alias("name")).alias("source_key"),
        F.size(words(F.col("text"))).cast("long").alias("size"), row_key().alias("row_key"),
        F.shiftright(row_key(), 63 - RUN_BITS).alias("run")).checkpoint()
    runs = sized.groupBy("source_key", "run").agg(F.sum("size").alias("run_size"))
    targets = source_targets(runs.groupBy("source_key").agg(F.sum("run_size").alias("source_size")), weights, share, repeats, drifts)
    before = W.partitionBy("source_key").orderBy("run")
    runs = runs.withColumn("run_start", F.sum("run_size").over(before) - F.col("run_size")).join(targets, "source_key")
    within = W.partitionBy("source_key", "run").orderBy("row_key", "doc_id", "size").rowsBetween(W.unboundedPreceding, W.currentRow)
    placed = (sized.withColumn("within", F.sum("size").over(within) - F.col("size"))
              .join(runs, ["source_key", "run"]).withColumn("start", F.col("run_start") + F.col("within")))
    starts = F.transform(F.array(*map(F.lit, range(repeats))), lambda k: F.col("start") + k * F.col("source_size"))
    used = F.filter(starts, lambda s: s + F.col("size") / 2 < F.col("target"))
    return (placed.withColumn("used", used).withColumn("copies", F.size("used"))
            .select("doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"),
                    F.transform("used", lambda s: position(s / F.col("target"), F.col("drift"))).alias("positions"), "row_key")
            .orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "row_key"))


def curriculum(docs: DataFrame, **options) -> DataFrame:
    """The documents to train on, a row for every used copy, sorted by training position.

    Returns the columns of ``docs``, whatever they are called. Rows with equal id and text are
    used equally often.
    """
    plan = (mix_sources(docs, **options).where("copies > 0")
            .groupBy("doc_id", "row_key").agg(F.max("positions").alias("positions")).alias("plan"))
    rows = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("id"), row_key().alias("key"))
    return (rows.join(plan, rows["id"].eqNullSafe(F.col("plan.doc_id")) & (rows["key"] == F.col("plan.row_key")))
            .select("doc", F.explode("plan.positions").alias("position")).orderBy("position").select("doc.*"))


def stored_order() -> Column:
    """Place of a row in a table whose files were written in order, as ``curriculum`` writes them.

    Spark reads files in any order, so whoever needs the order sorts by this column. It must be
    taken straight from the table read, before any shuffle. Rows from elsewhere count as one file.
    """
    file = F.input_file_name()
    return F.struct(F.regexp_extract(file, r"part-(\d+)", 1).try_cast("int").alias("part"),
                    F.regexp_extract(file, r"-c(\d+)[^/]*$", 1).try_cast("int").alias("piece"),
                    F.input_file_block_start().alias("block"), F.monotonically_increasing_id().alias("row"))
