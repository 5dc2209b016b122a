"""Final forms found by following evolution steps from family to family."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from counterpick.sources.tables import kept

KEY = ["cohort", "entity_id"]


def chain_ends(steps: DataFrame, families: DataFrame) -> DataFrame:
    """(cohort, entity_id, final_id): the smallest final form in the cohort that a family leads to.

    `steps` holds (entity_id, next_id), `families` the (cohort, entity_id) that exist. Final forms are families
    without a step. They are handed back along the steps, one step a pass, and a family passes on only what is
    smaller than what it had, so loops come to rest. The passes are as many as the longest chain has stages.
    """
    state = kept(families.join(steps, "entity_id", "left_anti").select(
        *KEY, F.col("entity_id").alias("final_id"), F.lit(True).alias("fresh")))
    while not state.filter("fresh").isEmpty():
        back = state.filter("fresh").select("cohort", F.col("entity_id").alias("next_id"), "final_id").join(
            steps, "next_id").select(*KEY, "final_id", F.lit(None).cast("bigint").alias("had"))
        both = state.select(*KEY, "final_id", F.col("final_id").alias("had")).unionByName(back)
        merged = both.groupBy(*KEY).agg(F.min("final_id").alias("final_id"), F.min("had").alias("had"))
        state = kept(merged.select(*KEY, "final_id", (~F.col("had").eqNullSafe(F.col("final_id"))).alias("fresh")))
    return state.drop("fresh")


def final_forms(evolutions: DataFrame, scoped: DataFrame, options: DataFrame) -> DataFrame:
    """Every family of a cohort with its final form there, null if it has none, and its starter option."""
    steps = evolutions.filter(F.col("evolves_to") != F.col("index_no")).select(
        F.col("index_no").alias("entity_id"), F.col("evolves_to").alias("next_id")).distinct()
    named = scoped.groupBy(*KEY).agg(F.min("name").alias("final_name"))
    ends = chain_ends(kept(steps), named.select(*KEY))
    offered = options.select(*KEY, "option").distinct()
    return named.select(*KEY).join(offered, KEY, "left").join(ends, KEY, "left").join(
        named.withColumnRenamed("entity_id", "final_id"), ["cohort", "final_id"], "left").select(
        *KEY, "option", "final_id", "final_name")
