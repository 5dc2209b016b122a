"""The approximate queries stay inside their stated error bounds, checked against exact computations."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from counterpick.plans import jobs
from counterpick.plans.recommender import Recommender


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_distinct_sessions_within_five_percent(spark, folder):
    est = jobs.approx_distinct_sessions(spark, folder).withColumnRenamed("game", "g")
    exact = Recommender.from_folder(spark, folder).raw.team_requests.groupBy(F.col("game").alias("g2")).agg(
        F.count_distinct("session_id").alias("exact")
    )
    joined = est.join(exact, est.g.eqNullSafe(exact.g2), "full_outer")
    assert joined.filter(F.col("g").isNull() & F.col("g2").isNotNull()).count() == 0
    assert joined.filter(F.abs(F.col("est_sessions") - F.col("exact")) > 0.05 * F.col("exact")).count() == 0


def test_distinct_opponent_names_within_five_percent(spark, folder):
    p = Recommender.from_folder(spark, folder)
    est = jobs.approx_distinct_opponent_names(spark, folder)
    exact = p.spelled(p.matched.groupBy("context").agg(F.count_distinct("member").alias("exact")))
    joined = est.join(exact, "context", "full_outer")
    assert joined.filter(F.col("est_names").isNull() | F.col("exact").isNull()).count() == 0
    assert joined.filter(F.abs(F.col("est_names") - F.col("exact")) > 0.05 * F.col("exact")).count() == 0


def test_score_quartiles_meet_rank_bounds(spark, folder):
    q = jobs.approx_score_quantiles(spark, folder)
    clean = Recommender.from_folder(spark, folder).clean_catalog.filter(F.col("score").isNotNull())
    for col, p in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
        ranks = clean.join(q.select("cat1", "n", F.col(col).alias("v")), "cat1").groupBy("cat1", "n", "v").agg(
            F.count(F.when(F.col("score") < F.col("v"), True)).alias("below"),
            F.count(F.when(F.col("score") <= F.col("v"), True)).alias("at_or_below"),
        )
        bad = ranks.filter(
            (F.col("below") > p * F.col("n") + 0.01 * F.col("n"))
            | (F.col("at_or_below") < p * F.col("n") - 0.01 * F.col("n"))
        )
        assert bad.count() == 0, col


def test_top_members_counts_and_coverage(spark, folder):
    top = jobs.approx_top_members(spark, folder)
    raw = Recommender.from_folder(spark, folder).raw.trainer_rosters.filter(F.col("member").isNotNull())
    exact = raw.groupBy("game", "member").agg(F.count(F.lit(1)).alias("c"))
    totals = raw.groupBy("game").agg(F.count(F.lit(1)).alias("N"))
    listed = top.join(exact, ["game", "member"]).join(totals, "game")
    assert listed.filter(F.abs(F.col("est_count") - F.col("c")) > 0.005 * F.col("N")).count() == 0
    assert top.groupBy("game").count().filter("count > 10").count() == 0
    tenth = exact.withColumn("r", F.row_number().over(Window.partitionBy("game").orderBy(F.desc("c")))).filter(
        "r = 10"
    ).select("game", F.col("c").alias("c10"))
    must = exact.join(tenth, "game").join(totals, "game").filter(F.col("c") >= F.col("c10") + 0.01 * F.col("N"))
    assert must.join(top, ["game", "member"], "left_anti").count() == 0
