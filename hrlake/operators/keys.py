"""Surrogate keys and key checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hrlake.session import checkpoint_root

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in its lower 33 bits


def with_dense_key(df: DataFrame, name: str, order_by: list[str], partitions: int | None = None) -> DataFrame:
    """Prepend ``name`` numbering the rows 1..n in ascending ``order_by`` order, NULLs first.

    No single task sees all rows: they are range-partitioned on the sort key and sorted within
    each partition. The numbering is the rank in the global order, so it does not depend on how
    the input was split.
    """
    if partitions is None:
        partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    order = [F.col(c).asc_nulls_first() for c in order_by]
    return number_rows(df.repartitionByRange(partitions, *order).sortWithinPartitions(*order), name)


def number_rows(df: DataFrame, name: str) -> DataFrame:
    """Prepend ``name`` numbering the rows 1..n in the order they come in.

    Each partition's row count gives its offset, and the offsets (one row per partition, a
    proven bound) are broadcast back. The rows are checkpointed to the shared checkpoint folder so
    counts and numbers come from the same materialized partitions even if a task is retried.
    """
    checkpoint_root(df.sparkSession)
    rows = df.withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    rows = (rows.withColumn("_part", F.shiftright(F.col("_mid"), _ROW_BITS))
            .withColumn("_idx", F.col("_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))))
    sizes = rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0))).select("_part", "_offset")
    numbered = rows.join(F.broadcast(offsets), "_part").withColumn(
        name, (F.col("_offset") + F.col("_idx") + 1).cast("bigint"))
    return numbered.select(name, *df.columns)


def key_report(tables: dict[str, DataFrame], key: str = "employeeid") -> DataFrame:
    """One row per (table, key value) that is NULL or occurs in more than one row.

    Counting per key is a map-side combined aggregation, so a hot key costs one partial
    count per task, not a shuffle of its rows.
    """
    parts = []
    for table_name, df in tables.items():
        counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
        parts.append(counts.filter(F.col(key).isNull() | (F.col("row_count") > 1))
                     .select(F.lit(table_name).alias("table_name"), F.col(key).cast("bigint").alias(key),
                             "row_count"))
    return reduce(DataFrame.unionByName, parts)
