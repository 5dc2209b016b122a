"""Which choices prepare a player best for the creatures that the opponents of a game really use.

All that matters of a creature is its category pair, so the opponents' creatures are folded into one weight per game and
pair before any team meets them. A game has a few hundred pairs at most, however large the rosters are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from counterpick.operators.opponents import opponent_creatures
from counterpick.operators.ranking import top_rows
from counterpick.operators.selection import TEAM_SIZE, candidate_order


def creature_weights(matches: DataFrame, counts: DataFrame, scoped: DataFrame) -> DataFrame:
    """(context, cat1, cat2, n): creatures of each pair, each as often as opponents have it."""
    return opponent_creatures(matches, counts, scoped).groupBy("context", "cat1", "cat2").agg(F.sum("n").alias("n"))


def offers(ctx: DataFrame, options: DataFrame) -> DataFrame:
    """(context, option, starter_name) of every starter on offer; the smallest name if an option has several."""
    named = options.groupBy("cohort", "option").agg(F.min("name").alias("starter_name"))
    return ctx.filter(F.col("cohort") > 0).join(named, "cohort").select("context", "option", "starter_name")


def ranked_starters(offered: DataFrame, teams: DataFrame, weights: DataFrame, reach: DataFrame) -> DataFrame:
    """Offered starters by how many of the opponents' creatures their final team leaves open, then by its score.

    `teams` and `reach` are keyed by (game, starter_name), where the game is the context.
    """
    scores = teams.groupBy(F.col("game").alias("context"), "starter_name").agg(F.sum("score").alias("team_score"))
    reach = reach.withColumnRenamed("game", "context")
    left_open = (
        offered.join(weights, "context", "left").join(reach, ["context", "starter_name", "cat1", "cat2"], "left")
        .groupBy("context", "option", "starter_name")
        .agg(F.coalesce(F.sum(F.when(F.col("reached").isNull(), F.col("n"))), F.lit(0)).alias("n_open"))
    )
    found = left_open.join(scores, ["context", "starter_name"], "left").withColumn(
        "team_score", F.coalesce("team_score", F.lit(0)))
    best_first = Window.partitionBy("context").orderBy("n_open", F.desc("team_score"), "option")  # three rows each
    return found.select("context", "option", "starter_name", "n_open", "team_score",
                        F.row_number().over(best_first).cast("bigint").alias("starter_rank"))


def _added(c: Column, still_open: Column) -> Column:
    """The weight of the open pairs that a candidate's categories hit hard."""
    return F.aggregate(still_open, F.lit(0).cast("bigint"), lambda total, pair: total + F.when(_covers(c, pair), pair["n"]).otherwise(0))


def _covers(c: Column, pair: Column) -> Column:
    return F.coalesce(F.arrays_overlap(pair["beaten_by"], F.array(c["cat1"], c["cat2"])), F.lit(False))


def covering_teams(ctx: DataFrame, rows: DataFrame, weights: DataFrame, beaten: DataFrame) -> DataFrame:
    """Per context, a team whose members are picked one by one for the weight of open creatures that they cover.

    `rows` are those that may join a team, `beaten` holds (attacker, cat1, cat2). Equal additions go to the higher score,
    then to the smaller id, name and categories. Candidates of one category pair cover the same, so only the first
    `TEAM_SIZE` of each pair can be picked, and the fold below sees a bounded number of candidates and pairs.
    """
    columns = ["entity_id", "name", "cat1", "cat2", "score"]
    pool = top_rows(rows.select("cohort", *columns).distinct(), ["cohort", "cat1", "cat2"], candidate_order(), TEAM_SIZE, "_k")
    cands = pool.groupBy("cohort").agg(F.collect_list(F.struct(*columns)).alias("cands"))
    hit_by = beaten.groupBy("cat1", "cat2").agg(F.collect_set("attacker").alias("beaten_by"))
    pairs = weights.join(hit_by, ["cat1", "cat2"], "left").withColumn("beaten_by", F.coalesce("beaten_by", F.array().cast("array<string>")))
    creatures = pairs.groupBy("context").agg(F.collect_list(F.struct("beaten_by", "n")).alias("pairs"), F.sum("n").alias("total"))
    none = F.array().cast("array<struct<beaten_by:array<string>,n:bigint>>")
    games = ctx.filter(F.col("cohort") > 0).join(cands, "cohort").join(creatures, "context", "left").select(
        "context", "cands", F.coalesce("pairs", none).alias("pairs"), F.coalesce("total", F.lit(0)).alias("total"))

    def with_next(acc: Column, _: Column) -> Column:
        best = F.array_min(F.transform(acc["cands"], lambda c: F.struct(
            (-_added(c, acc["pairs"])).alias("less"), (-c["score"]).alias("low"), c["entity_id"].alias("entity_id"),
            c["name"].alias("name"), c["cat1"].alias("cat1"), c["cat2"].alias("cat2"), c["score"].alias("score"))))
        # Wrapped in an array, so that the search runs once and not for each use of its result.
        return F.transform(F.array(best), lambda b: F.when(b.isNull(), acc).otherwise(F.struct(
            F.array_append(acc["team"], b).alias("team"),
            F.filter(acc["pairs"], lambda pair: ~_covers(b, pair)).alias("pairs"),
            F.filter(acc["cands"], lambda c: ~c.eqNullSafe(F.struct(*[b[name].alias(name) for name in columns]))).alias("cands"))))[0]

    member = "less:bigint,low:int,entity_id:bigint,name:string,cat1:string,cat2:string,score:int"
    start = F.struct(F.array().cast(f"array<struct<{member}>>").alias("team"), "pairs", "cands")
    slots = F.sequence(F.lit(1), F.lit(TEAM_SIZE))
    team = games.select("context", "total", F.posexplode(F.aggregate(slots, start, with_next)["team"]).alias("at", "m"))
    so_far = Window.partitionBy("context").orderBy("at")  # a team's few members
    return team.select("context", (F.col("at") + 1).cast("int").alias("slot"), *[f"m.{name}" for name in columns],
                       (-F.col("m.less")).alias("n_new"), (F.col("total") + F.sum("m.less").over(so_far)).alias("n_open"))
