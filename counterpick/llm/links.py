"""Connected classes of linked ids, without collecting links anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from counterpick.llm.text import stored


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Hook the larger (or else the smaller) neighbours of every id to the smallest id around it."""
    swapped = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
    around = links.unionByName(swapped) if larger else links.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    smallest = around.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    joined = around.join(smallest, "a")
    hooked = joined.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")) if larger else (
        joined.select(F.col("b").alias("a"), F.col("least").alias("b"))
        .unionByName(smallest.select("a", F.col("least").alias("b"))))
    return hooked.filter("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(id, component) of every id that `links` (a, b) joins to another; a component is named by its smallest id.

    Alternates two steps that pull each neighbourhood to its smallest id, until the links are stars around those ids.
    Their number never grows, and long chains shrink by half or more each time.
    """
    current = stored(links.filter("a != b").select(F.col("a").cast("long"), F.col("b").cast("long")).distinct(), "links")
    before = None
    while True:
        state = current.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first()
        if state == before or not state[0]:
            return current.select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("component"))
        before = state
        current = stored(_star(_star(current, larger=True), larger=False), "links")
