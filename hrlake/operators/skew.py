"""Joins that stay balanced however many rows a key has on either side.

Payroll carries a catch-all id (agency pool staff) that can hold a tenth or more of all rows, and
an id with few rows on both sides may still have very many pairs. What a task has to write is the
pairs, so keys are split by their number: a key with more pairs than a task should write becomes a
grid of cells. Each left row goes into one row of cells, each right row into one column, so every
pair meets in exactly one cell. All other keys are joined as usual.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK = 1_000_000
#: At most so many keys are split: with very many pairs in all, a task gets more of them.
MOST_SPLIT = 100_000


def key_counts(df: DataFrame, key: str) -> DataFrame:
    """Rows per key: the key and ``n``."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))


def split_keys(left_counts: DataFrame, right_counts: DataFrame, key: str, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """The keys to split, with the number of cells across (``_left`` pieces) and down (``_right`` pieces).

    A cell has about ``rows_per_task`` pairs. Its sides are as equal as the key's rows allow, which keeps
    the copies few. A key is listed only if it has more than 1 / ``MOST_SPLIT`` of all pairs, so the
    list has at most that many rows.
    """
    both = (left_counts.withColumnRenamed("n", "_l").join(right_counts.withColumnRenamed("n", "_r"), key)
            .withColumn("_pairs", F.col("_l").cast("double") * F.col("_r")))
    limit = F.greatest(F.lit(float(rows_per_task)), both.agg(F.sum("_pairs")).scalar() / MOST_SPLIT)
    left_piece = F.least(F.col("_l"), F.greatest(F.sqrt("_limit"), F.col("_limit") / F.col("_r")))
    return (both.withColumn("_limit", limit).where("_pairs > _limit").withColumn("_piece", left_piece)
            .select(key, F.ceil(F.col("_l") / F.col("_piece")).alias("_left"),
                    F.ceil(F.col("_r") * F.col("_piece") / F.col("_limit")).alias("_right")))


def _into_cells(df: DataFrame, key: str, splits: DataFrame, own: str, other: str) -> DataFrame:
    """Give each row its cells: one piece of its ``own`` side, chosen by a hash of the row, and all of the ``other``.

    The cells of a split key are numbered from 1, row by row; the rows of all other keys are in cell 0.
    """
    piece = F.pmod(F.xxhash64(*df.columns), F.col(own))
    across = F.col("_right")
    cells = F.transform(F.sequence(F.lit(0).cast("long"), F.col(other) - 1), lambda k: 1 + (
        piece * across + k if own == "_left" else k * across + piece))
    # A row's place depends on its values only, so a repeated task deals the same rows again.
    return (df.join(F.broadcast(splits), key, "left")
            .withColumn("_cell", F.explode(F.when(F.col(own).isNotNull(), cells).otherwise(F.array(F.lit(0).cast("long")))))
            .drop("_left", "_right"))


def skew_split_join(left: DataFrame, right: DataFrame, key: str, how: str = "left", left_counts: DataFrame | None = None,
                    right_counts: DataFrame | None = None, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``left.join(right, key, how)`` for 'inner' or 'left' with the pairs of large keys dealt over tasks.

    ``left_counts`` and ``right_counts`` (the key and ``n``) may be given where rows per key are known
    without building that side; otherwise they are counted.
    """
    if how not in ("inner", "left"):
        raise ValueError("skew_split_join supports inner and left joins")
    splits = split_keys(left_counts if left_counts is not None else key_counts(left, key),
                        right_counts if right_counts is not None else key_counts(right, key), key, rows_per_task)
    rows = _into_cells(left, key, splits, "_left", "_right")
    others = _into_cells(right, key, splits, "_right", "_left").withColumn("_met", F.lit(True))
    joined = rows.join(others, [key, "_cell"], how)
    # A split key has matches, so its left rows are complete without the cells where they met none.
    found: Column = F.col("_met").isNotNull() | (F.col("_cell") == 0)
    return joined.where(found).drop("_cell", "_met")
