"""Counters: attacking categories that beat a context's threats."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TOP_COUNTERS = 6


def vote_counters(threats: DataFrame, attackers: DataFrame, top_n: int = TOP_COUNTERS) -> DataFrame:
    """Each threat votes for its best attackers; the most voted, first seen on ties, win.

    "First seen" is the smallest (threat_rank, attacker_rank) that voted for
    an attacker, the order in which a walk over the threats meets it.
    """
    votes = threats.join(attackers, threats.category == attackers.defender).select(
        "context", "threat_rank", "attacker_rank", "attacker"
    )
    tally = votes.groupBy("context", F.col("attacker").alias("category")).agg(
        F.count(F.lit(1)).alias("votes"),
        F.min(F.struct("threat_rank", "attacker_rank")).alias("_first"),
    )
    w = Window.partitionBy("context").orderBy(F.desc("votes"), F.asc("_first"))
    ranked = tally.withColumn("counter_rank", F.row_number().over(w).cast("bigint"))
    return ranked.filter(F.col("counter_rank") <= top_n).select("context", "counter_rank", "category", "votes")


def unknown_categories(threats: DataFrame, matrix: DataFrame, strict: bool = False) -> DataFrame:
    """Threats whose category is not a matrix category (exact comparison).

    With `strict`, evaluating the result fails on the first such threat
    instead of listing it, for jobs that must not run on an incomplete matrix.
    """
    known = matrix.select(F.col("attacker").alias("category")).distinct()
    unknown = threats.join(known, "category", "left_anti").select("context", "threat_rank", "category")
    if not strict:
        return unknown
    failure = F.raise_error(F.concat(F.lit("category missing from the matrix: "), F.col("category")))
    return unknown.withColumn("category", F.coalesce(failure.cast("string"), F.col("category")))
