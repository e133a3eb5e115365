"""Connected components of a graph that only exists as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from hrlake.session import checkpoint_root


#: Links that one task handles at the least, and tasks that share even the fewest links.
TASK_LINKS = 100_000
LEAST_TASKS = 8


def connect(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach: id, component.

    ``links`` has the columns a and b. Each pass hangs the larger neighbours of every id under its
    smallest neighbour and then the smaller ones, until all links are stars. The number of
    passes grows with the logarithm of the longest chain, and no step gathers a component.
    The number of tasks follows that of the links, as every task leaves files at every step.
    """
    checkpoint_root(links.sparkSession)
    links = (links.select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("to")).where("id > `to`")
             .distinct().checkpoint())
    tasks = max(LEAST_TASKS, links.count() // TASK_LINKS)
    links, before = links.coalesce(tasks), None
    while True:
        both = links.union(links.select(F.col("to").alias("id"), F.col("id").alias("to")))
        least = both.groupBy("id").agg(F.least(F.min("to"), F.col("id")).alias("least"))
        larger = (both.where("`to` > id").join(least, "id").select(F.col("to").alias("id"), F.col("least").alias("to"))
                  .coalesce(tasks).distinct().coalesce(tasks))
        least = larger.groupBy("id").agg(F.min("to").alias("least"))
        joined = larger.join(least, "id")
        links = (joined.where("`to` > least").select(F.col("to").alias("id"), F.col("least").alias("to"))
                 .union(least.select("id", F.col("least").alias("to"))).coalesce(tasks).distinct().coalesce(tasks).checkpoint())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("id", "to").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select("id", F.col("to").alias("component"))
        before = now
