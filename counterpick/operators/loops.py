"""Loops among evolution steps: families that evolve back into themselves and so have no final form.

A loop is a strongly connected set of families. Families that nothing leads to or that lead nowhere are in no loop and are
taken off first, layer by layer. What is left is divided by where it can be reached from: every family hands on the largest
family id that leads to it. A family that keeps its own id is in a loop with exactly those families of the same id that
lead back to it. These are taken out, and the rest is divided again.

Every pass is a join and a grouping over the steps that remain. There are as many passes as the longest way has steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from counterpick.sources.tables import kept


def evolution_steps(evolutions: DataFrame) -> DataFrame:
    """Distinct steps (a, b) between different families."""
    return evolutions.select(F.col("index_no").alias("a"), F.col("evolves_to").alias("b")).filter("a != b").distinct()


def _inner(steps: DataFrame) -> DataFrame:
    """The steps whose both ends still have a way in and a way on."""
    n = steps.count()
    while n:
        ends = steps.select(F.col("b").alias("family")).join(steps, F.col("family") == steps.a, "left_semi").distinct()
        steps = kept(steps.join(ends, steps.a == ends.family, "left_semi").join(ends, F.col("b") == ends.family, "left_semi"))
        before, n = n, steps.count()
        if n == before:
            break
    return steps


def _colours(steps: DataFrame) -> DataFrame:
    """(family, colour): the largest id among a family and all that lead to it."""
    colours = kept(steps.select(F.explode(F.array("a", "b")).alias("family")).distinct().select(
        "family", F.col("family").alias("colour"), F.lit(True).alias("fresh")))
    while not colours.filter("fresh").isEmpty():
        handed = colours.filter("fresh").join(steps, F.col("family") == F.col("a")).select(
            F.col("b").alias("family"), "colour", F.lit(None).cast("bigint").alias("had"))
        both = colours.select("family", "colour", F.col("colour").alias("had")).unionByName(handed)
        merged = both.groupBy("family").agg(F.max("colour").alias("colour"), F.max("had").alias("had"))
        colours = kept(merged.select("family", "colour", (F.col("colour") > F.col("had")).alias("fresh")))
    return colours.select("family", "colour")


def _reached(start: DataFrame, links: DataFrame) -> DataFrame:
    """Distinct (tag, family) that `start` (tag, family) reaches by `links`, itself included.

    `links` holds (tag, family, next), or (family, next) for links that hold for every tag.
    """
    by = [name for name in ("tag", "family") if name in links.columns]
    found = fresh = kept(start.distinct())
    while not fresh.isEmpty():
        more = fresh.join(links, by).select("tag", F.col("next").alias("family")).distinct()
        fresh = kept(more.join(found, ["tag", "family"], "left_anti"))
        found = found.unionByName(fresh)
    return found


def loops(steps: DataFrame) -> DataFrame:
    """(loop_id, family) of every family in a loop; a loop is named by its smallest id."""
    parts: list[DataFrame] = []
    left = _inner(kept(steps))
    while not left.isEmpty():
        colours = _colours(left)
        ends = colours.select(F.col("family").alias("b"), F.col("colour").alias("colour_b"))
        within = left.join(colours.withColumnRenamed("family", "a"), "a").join(ends, "b").filter("colour = colour_b")
        back = kept(within.select(F.col("colour").alias("tag"), F.col("b").alias("family"), F.col("a").alias("next")))
        roots = colours.filter("family = colour").select(F.col("colour").alias("tag"), "family")
        found = _reached(roots, back)
        parts.append(found)
        done = found.select("family")
        left = _inner(kept(left.join(done, left.a == done.family, "left_anti").join(done, F.col("b") == done.family, "left_anti")))
    members = steps.sparkSession.createDataFrame([], "tag bigint, family bigint")
    for part in parts:
        members = members.unionByName(part)
    several = members.groupBy("tag").agg(F.min("family").alias("loop_id"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    return members.join(several, "tag").select("loop_id", "family")


def loop_report(evolutions: DataFrame) -> DataFrame:
    """Each loop with its families, the steps out of it, and the families outside that lead into it and have no final form."""
    steps = kept(evolution_steps(evolutions))
    members = kept(loops(steps))
    inside = members.select(F.col("loop_id").alias("of"), F.col("family").alias("b"))
    exits = steps.join(members, steps.a == members.family).join(inside, "b", "left").filter(
        "of is null or of != loop_id").groupBy("loop_id").agg(F.count(F.lit(1)).alias("n_exits"))

    # Who leads to a loop has a final form only by way of a family that leads to none, as its ways on must end somewhere.
    back = kept(steps.select(F.col("b").alias("family"), F.col("a").alias("next")))
    leading = kept(_reached(members.select(F.col("loop_id").alias("tag"), "family"), back))
    near = kept(leading.select("family").distinct())
    leaving = steps.join(near, steps.a == near.family, "left_semi").join(near, F.col("b") == near.family, "left_anti")
    finished = _reached(leaving.select(F.lit(0).cast("bigint").alias("tag"), F.col("a").alias("family")), back).select("family")
    own = members.select(F.col("loop_id").alias("tag"), "family")
    stuck = leading.join(finished, "family", "left_anti").join(own, ["tag", "family"], "left_anti").groupBy(
        F.col("tag").alias("loop_id")).agg(F.count(F.lit(1)).alias("n_stuck"))
    families = members.groupBy("loop_id").agg(F.array_sort(F.collect_list("family")).alias("families"))
    return families.join(exits, "loop_id", "left").join(stuck, "loop_id", "left").select(
        "loop_id", "families", F.coalesce("n_exits", F.lit(0)).alias("n_exits"), F.coalesce("n_stuck", F.lit(0)).alias("n_stuck"))
