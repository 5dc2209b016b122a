"""The request log: deduplication, answers, and traffic reports.

Retried deliveries repeat a row exactly, so grouping by all columns keeps one
row per request_id (a hash aggregation, combined map-side before the shuffle). Answers
are computed once per distinct (game, starter_name) scenario and then
joined to the requests null-safely: a null game or starter is a scenario of
its own. The scenario table is small; the planner broadcasts it when its
measured size allows and otherwise falls back to a skew-aware shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from counterpick import functions as fx

LATE_AFTER_SECONDS = 3600


def dedupe(requests: DataFrame) -> DataFrame:
    """One row per request_id with its values and the number of copies that arrived."""
    cols = ["request_id", *[c for c in requests.columns if c != "request_id"]]
    return requests.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def scenario_status(scenarios: DataFrame, ctx: DataFrame, resolved: DataFrame, names: DataFrame) -> DataFrame:
    """Per scenario: why it fails, or whether it has a team, and the team's names."""
    with_cohort = scenarios.join(ctx.withColumnRenamed("context", "game"), "game", "left")
    with_start = with_cohort.join(
        resolved.select("game", "starter_name", F.lit(True).alias("_resolved")), ["game", "starter_name"], "left"
    )
    with_names = with_start.join(names, ["game", "starter_name"], "left")
    status = (
        F.when(F.col("game").isNull() | (F.coalesce(F.col("cohort"), F.lit(0)) == 0), F.lit("unknown_context"))
        .when(F.col("_resolved").isNull(), F.lit("invalid_starter"))
        .when(F.col("names").isNotNull(), F.lit("served"))
        .otherwise(F.lit("empty_team"))
    )
    return with_names.select("game", "starter_name", status.alias("status"), "names")


def rejects(scenario_states: DataFrame, unknown: DataFrame) -> DataFrame:
    """(game, starter_name, reason) for scenarios that fail or use categories the matrix lacks."""
    failed = scenario_states.filter(F.col("status").isin("unknown_context", "invalid_starter")).select(
        "game", "starter_name", F.col("status").alias("reason")
    )
    contexts = unknown.select(F.lower("context").alias("_key")).distinct()
    candidates = scenario_states.filter(F.col("game").isNotNull() & (F.col("status") != "unknown_context"))
    missing = candidates.withColumn("_key", F.lower("game")).join(contexts, "_key", "left_semi").select(
        "game", "starter_name", F.lit("unknown_category").alias("reason")
    )
    return failed.unionByName(missing)


def answers(deduped: DataFrame, scenario_states: DataFrame) -> DataFrame:
    """One answer per request: status and, when served, the team's names."""
    joined = _null_safe_join(deduped, scenario_states, ["game", "starter_name"])
    return joined.select("request_id", "session_id", "requested_at", "game", "starter_name", "status", "names")


def outcome_counts(served: DataFrame) -> DataFrame:
    return served.groupBy("game", "status").agg(
        F.count_distinct("request_id").alias("n_requests"), F.count_distinct("session_id").alias("n_sessions")
    )


def popular_starters(deduped: DataFrame, resolved: DataFrame) -> DataFrame:
    """Per cohort and offered starter: requests choosing it and game spellings, ranked."""
    chosen = deduped.join(resolved.select("game", "starter_name", "cohort", "starter_id", "starter"),
                          ["game", "starter_name"])
    counts = chosen.groupBy("cohort", "starter_id").agg(
        F.min("starter").alias("starter"),
        F.count_distinct("request_id").alias("n_requests"),
        F.count_distinct("game").alias("n_games"),
    )
    w = Window.partitionBy("cohort").orderBy(F.desc("n_requests"), F.asc("starter_id"))
    return counts.withColumn("rank", F.row_number().over(w).cast("bigint"))


def daily_volume(deduped: DataFrame) -> DataFrame:
    """Distinct requests and sessions per UTC day of asking and game spelling."""
    return deduped.groupBy(fx.utc_date(F.col("requested_at")).alias("day"), "game").agg(
        F.count_distinct("request_id").alias("n_requests"), F.count_distinct("session_id").alias("n_sessions")
    )


def late_arrivals(deduped: DataFrame) -> DataFrame:
    """Per UTC day of asking: requests, late ones (over an hour in transit), the worst delay."""
    delay = F.unix_micros("received_at") - F.unix_micros("requested_at")
    return deduped.groupBy(fx.utc_date(F.col("requested_at")).alias("day")).agg(
        F.count_distinct("request_id").alias("n_requests"),
        F.count(F.when(delay > F.lit(LATE_AFTER_SECONDS * 1_000_000), True)).alias("n_late"),
        F.max(F.floor(delay / F.lit(1_000_000))).cast("bigint").alias("max_delay_seconds"),
    )


def session_summary(served: DataFrame) -> DataFrame:
    return served.groupBy("session_id").agg(
        F.count_distinct("request_id").alias("n_requests"),
        F.count_distinct("game").alias("n_games"),
        F.min("requested_at").alias("first_at"),
        F.max("requested_at").alias("last_at"),
        F.count(F.when(F.col("status") == "served", True)).alias("n_served"),
    )


def approx_distinct_sessions(requests: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct sessions per game spelling (null is a group)."""
    return requests.groupBy("game").agg(F.approx_count_distinct("session_id", rsd).alias("est_sessions"))
