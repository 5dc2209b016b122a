"""Laws of the whole job and shape checks of the physical plans."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from counterpick.operators import reports
from counterpick.plans import jobs
from counterpick.plans.recommender import Recommender


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def recommender(spark, folder):
    return Recommender.from_folder(spark, folder)


def test_team_laws(recommender):
    teams = recommender.teams
    sizes = teams.groupBy("game", "starter_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("claimed").alias("claims"),
        F.count_distinct("claimed").alias("distinct_claims"),
        F.count_distinct("slot").alias("slots"),
    )
    assert sizes.filter("n > 6 OR claims != distinct_claims OR slots != n").count() == 0
    pins = recommender.resolved.filter(F.col("pin_id").isNotNull()).select("game", "starter_name", "pin_id", "pin_name")
    placed = teams.filter("is_pin").select("game", "starter_name", F.col("entity_id").alias("pin_id"),
                                           F.col("name").alias("pin_name"))
    assert pins.exceptAll(placed).count() == 0


def test_alternatives_are_not_members(recommender):
    alts = recommender.alternatives.select("game", "starter_name", "name")
    members = recommender.teams.select("game", "starter_name", "name")
    assert alts.join(members, ["game", "starter_name", "name"]).count() == 0


def test_answers_do_not_depend_on_batching_or_order(spark, recommender):
    log = recommender.raw.team_requests
    whole = recommender.answers
    # Split by request, so that retried copies of one request stay in one batch.
    ids = log.select("request_id").distinct().randomSplit([0.5, 0.5], seed=11)
    halves = [log.join(i, "request_id", "left_semi").orderBy(F.rand(7)) for i in ids]
    parts = [recommender.for_requests(h).answers for h in halves]
    batched = parts[0].unionByName(parts[1])
    assert whole.exceptAll(batched).count() == 0 and batched.exceptAll(whole).count() == 0


def test_ranked_alternatives_are_dense(recommender):
    ranked = reports.ranked_alternatives(recommender.alternatives)
    per = ranked.groupBy("game", "starter_name").agg(
        F.count(F.lit(1)).alias("n"), F.max("alt_rank").alias("top"), F.count_distinct("alt_rank").alias("d")
    )
    assert per.filter("n != top OR n != d").count() == 0


PLANNED = ["recommend_alternatives", "serve_requests", "what_if_pins", "match_context", "attach_assets",
           "eligible_candidates", "roster_by_opponent"]


@pytest.mark.parametrize("name", PLANNED)
def test_plans_stay_in_the_jvm_without_nested_loops(spark, folder, name):
    plan = getattr(jobs, name)(spark, folder)._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plans {bad}"


def test_scans_prune_columns(spark, folder):
    plan = jobs.daily_request_volume(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<request_id:bigint,session_id:bigint,requested_at:timestamp,game:string>" in plan
