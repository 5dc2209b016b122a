"""Team selection: eligible candidates, the greedy diverse pick, and the pin.

The greedy walk is sequential by nature: candidates are taken in score
order and each pick claims one counter category nobody claimed before. It
is still exact on a pruned input. If a row claims category t, every earlier
row carrying t saw t unclaimed and was picked, and at most `team_size` rows
are picked, so the row is among the first `team_size` carriers of t. Rows
that are never picked change no state. So keeping the first `team_size`
carriers of each counter category (a bounded top-k per group, limited
map-side) and folding over those, at most team_size x counters rows per
context, gives the same team as walking every candidate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from counterpick.operators.ranking import rank_within, top_rows

TEAM_SIZE = 6

def candidate_order() -> list[F.Column]:
    """Score descending, then entity_id and name ascending."""
    return [F.desc("score"), F.asc("entity_id"), F.asc("name")]


def counter_sets(counters: DataFrame) -> DataFrame:
    """(context, counters array) — at most a handful of categories per context."""
    return counters.groupBy("context").agg(F.collect_set("category").alias("counters"))


def common_rows(scoped: DataFrame, reserved: DataFrame) -> DataFrame:
    """Scoped rows that any team may have: common, scored and not reserved."""
    rows = scoped.filter(~F.col("legendary") & ~F.col("mythical") & F.col("score").isNotNull())
    return rows.join(reserved, ["cohort", "entity_id"], "left_anti")


def eligible(scoped: DataFrame, ctx: DataFrame, counters: DataFrame, reserved: DataFrame) -> DataFrame:
    """Scoped rows that may join a context's team: common, unreserved, scored, carrying a counter."""
    rows = common_rows(scoped, reserved)
    wanted = ctx.filter(F.col("cohort") > 0).join(counter_sets(counters), "context")
    cands = rows.join(wanted, "cohort")
    return cands.filter(
        F.array_contains("counters", F.col("cat1")) | F.array_contains("counters", F.col("cat2"))
    )


def ranked_candidates(cands: DataFrame) -> DataFrame:
    ranked = rank_within(cands, ["context"], candidate_order(), "cand_rank")
    return ranked.select("context", "cand_rank", "entity_id", "name", "cat1", "cat2", "score")


def _carriers(cands: DataFrame) -> DataFrame:
    """One row per (candidate, counter category it carries)."""
    carried = F.array_distinct(
        F.filter(F.array("cat1", "cat2"), lambda c: F.array_contains(F.col("counters"), c))
    )
    return cands.withColumn("category", F.explode(carried))


_FOLD = """
aggregate(
  cands,
  named_struct('claimed', cast(array() as array<string>), 'team', team_init),
  (acc, x) -> CASE
    WHEN size(acc.team) >= {size} THEN acc
    WHEN array_contains(counters, x.cat1) AND NOT array_contains(acc.claimed, x.cat1)
      THEN named_struct('claimed', array_append(acc.claimed, x.cat1),
                        'team', array_append(acc.team, named_struct(
                          'entity_id', x.entity_id, 'name', x.name, 'cat1', x.cat1, 'cat2', x.cat2,
                          'score', x.score, 'image', x.image, 'claimed', x.cat1)))
    WHEN x.cat2 != '' AND array_contains(counters, x.cat2) AND NOT array_contains(acc.claimed, x.cat2)
      THEN named_struct('claimed', array_append(acc.claimed, x.cat2),
                        'team', array_append(acc.team, named_struct(
                          'entity_id', x.entity_id, 'name', x.name, 'cat1', x.cat1, 'cat2', x.cat2,
                          'score', x.score, 'image', x.image, 'claimed', x.cat2)))
    ELSE acc
  END
).team
"""

_MEMBER_TYPE = (
    "array<struct<entity_id:bigint,name:string,cat1:string,cat2:string,score:int,image:string,claimed:string>>"
)


def team_arrays(cands: DataFrame, team_size: int = TEAM_SIZE) -> DataFrame:
    """(context, team) where team is the greedy pick as an array in slot order."""
    top = top_rows(_carriers(cands), ["context", "category"], candidate_order(), team_size, "_k")
    # Equal candidates are numbered, so that only the category copies of one candidate become one again.
    columns = ["entity_id", "name", "cat1", "cat2", "score", "image"]
    alike = Window.partitionBy("context", "category", *columns).orderBy("context")
    pool = top.withColumn("copy", F.row_number().over(alike)).select(
        "context",
        "counters",
        F.struct(
            (-F.col("score")).alias("neg_score"),
            "entity_id",
            "name",
            "cat1",
            "cat2",
            "score",
            "image",
            "copy",
        ).alias("c"),
    ).distinct()
    grouped = pool.groupBy("context").agg(
        F.first("counters").alias("counters"), F.array_sort(F.collect_list("c")).alias("cands")
    )
    fold = _FOLD.format(size=team_size)
    return grouped.select("context", F.expr(fold.replace("team_init", f"cast(array() as {_MEMBER_TYPE})")).alias("team"))


def team_rows(teams: DataFrame) -> DataFrame:
    """Explode team arrays to one row per member with its slot."""
    return teams.select("context", F.posexplode("team").alias("_p", "m")).select(
        "context", (F.col("_p") + 1).cast("int").alias("slot"), "m.*"
    )


_PIN = """
CASE
  WHEN pin_id IS NULL THEN transform(team, m -> named_struct(
      'slot', m.slot, 'entity_id', m.entity_id, 'name', m.name, 'cat1', m.cat1, 'cat2', m.cat2,
      'score', m.score, 'image', m.image, 'claimed', m.claimed, 'is_pin', false))
  WHEN size(team) < {size} THEN array_append(transform(team, m -> named_struct(
      'slot', m.slot, 'entity_id', m.entity_id, 'name', m.name, 'cat1', m.cat1, 'cat2', m.cat2,
      'score', m.score, 'image', m.image, 'claimed', m.claimed, 'is_pin', false)),
      named_struct('slot', size(team) + 1, 'entity_id', pin_id, 'name', pin_name, 'cat1', pin_cat1,
      'cat2', pin_cat2, 'score', pin_score, 'image', pin_image, 'claimed', cast(null as string),
      'is_pin', true))
  ELSE transform(team, m -> IF(m.slot = target,
      named_struct('slot', m.slot, 'entity_id', pin_id, 'name', pin_name, 'cat1', pin_cat1,
      'cat2', pin_cat2, 'score', pin_score, 'image', pin_image, 'claimed', cast(null as string),
      'is_pin', true),
      named_struct('slot', m.slot, 'entity_id', m.entity_id, 'name', m.name, 'cat1', m.cat1,
      'cat2', m.cat2, 'score', m.score, 'image', m.image, 'claimed', m.claimed, 'is_pin', false)))
END
"""

# The slot the pin replaces in a full team: the first member carrying a pin
# category when the pin shares a claimed category, else the weakest member.
_TARGET = """
CASE
  WHEN exists(team, m -> array_contains(pin_cats, m.claimed))
    THEN array_min(transform(filter(team, m -> array_contains(pin_cats, m.cat1)
                                          OR array_contains(pin_cats, m.cat2)), m -> m.slot))
  ELSE array_min(transform(team, m -> named_struct('score', m.score, 'slot', m.slot))).slot
END
"""


def slotted(teams: DataFrame) -> DataFrame:
    """Team arrays whose members carry their slot number."""
    return teams.select(
        "context",
        F.expr(
            "transform(team, (m, i) -> named_struct('slot', i + 1, 'entity_id', m.entity_id, 'name', m.name,"
            " 'cat1', m.cat1, 'cat2', m.cat2, 'score', m.score, 'image', m.image, 'claimed', m.claimed))"
        ).alias("team"),
    )


def apply_pin(df: DataFrame, team_size: int = TEAM_SIZE) -> DataFrame:
    """Given columns `team` (slotted, possibly null) and the pin columns, add `final`."""
    empty = "cast(array() as array<struct<slot:int,entity_id:bigint,name:string,cat1:string,cat2:string,score:int,image:string,claimed:string>>)"
    df = df.withColumn("team", F.coalesce(F.col("team"), F.expr(empty)))
    df = df.withColumn(
        "pin_cats", F.filter(F.array("pin_cat1", "pin_cat2"), lambda c: c.isNotNull() & (c != F.lit("")))
    )
    df = df.withColumn("target", F.expr(_TARGET))
    return df.withColumn("final", F.expr(_PIN.format(size=team_size)))


def pinned_teams(resolved: DataFrame, teams: DataFrame, team_size: int = TEAM_SIZE) -> DataFrame:
    """Final team rows per scenario: the context's greedy team with the pin put in."""
    keyed = slotted(teams).withColumnRenamed("context", "_key")
    joined = resolved.withColumn("_key", F.lower("game")).join(keyed, "_key", "left").drop("_key")
    final = apply_pin(joined, team_size)
    return final.select("game", "starter_name", "cohort", F.explode("final").alias("m")).select(
        "game", "starter_name", "cohort", "m.*"
    )


def pin_effects(resolved: DataFrame, teams: DataFrame, team_size: int = TEAM_SIZE) -> DataFrame:
    """Per resolved scenario: which rule placed the pin, whom it replaced, and whether a claim was lost.

    `rule` is 'none' (no pin), 'append', 'overlap' or 'weakest'. A replaced
    member's claimed category is lost when no member of the final team
    carries it on either side, so the team no longer covers that counter.
    """
    keyed = slotted(teams).withColumnRenamed("context", "_key")
    df = resolved.withColumn("_key", F.lower("game")).join(keyed, "_key", "left").drop("_key")
    df = apply_pin(df, team_size)
    rule = (
        F.when(F.col("pin_id").isNull(), F.lit("none"))
        .when(F.size("team") < team_size, F.lit("append"))
        .when(F.expr("exists(team, m -> array_contains(pin_cats, m.claimed))"), F.lit("overlap"))
        .otherwise(F.lit("weakest"))
    )
    df = df.withColumn("rule", rule).withColumn(
        "_replaced",
        F.when(F.col("rule").isin("overlap", "weakest"), F.expr("try_element_at(filter(team, m -> m.slot = target), 1)")),
    )
    final_cats = F.expr("filter(flatten(transform(final, m -> array(m.cat1, m.cat2))), c -> c IS NOT NULL)")
    lost = F.when(F.col("_replaced.claimed").isNotNull(), ~F.array_contains(final_cats, F.col("_replaced.claimed")))
    return df.select(
        "game",
        "starter_name",
        "rule",
        F.col("_replaced.slot").alias("replaced_slot"),
        F.col("_replaced.name").alias("replaced_name"),
        F.col("_replaced.claimed").alias("replaced_claim"),
        lost.alias("claim_lost"),
    )


def what_if_pins(ctx: DataFrame, teams: DataFrame, scoped: DataFrame, team_size: int = TEAM_SIZE) -> DataFrame:
    """Per context, the final team for every scoped row of its cohort taken as the pin.

    The replacement rules depend on the pin only through its two categories,
    so the replaced slot is worked out once per (context, category pair), a
    small table, and the output rows (which grow as contexts times cohort
    size) come from plain joins: every pin with its slot, and every team
    member except the one in that slot.
    """
    pins = scoped.groupBy("cohort", F.col("entity_id").alias("pin_id"), F.col("name").alias("pin_name")).agg(
        F.min(F.struct("cat1", "cat2", "score", "image")).alias("p")
    ).select("cohort", "pin_id", "pin_name", F.col("p.cat1").alias("pin_cat1"), F.col("p.cat2").alias("pin_cat2"))
    contexts = ctx.filter(F.col("cohort") > 0).select("context", "cohort")
    pairs = pins.select("cohort", "pin_cat1", "pin_cat2").distinct()
    per_pair = contexts.join(slotted(teams), "context", "left").join(pairs, "cohort")
    empty = "cast(array() as array<struct<slot:int,entity_id:bigint,name:string,cat1:string,cat2:string,score:int,image:string,claimed:string>>)"
    per_pair = per_pair.withColumn("team", F.coalesce(F.col("team"), F.expr(empty))).withColumn(
        "pin_cats", F.filter(F.array("pin_cat1", "pin_cat2"), lambda c: c.isNotNull() & (c != F.lit("")))
    )
    target = F.when(F.size("team") < team_size, F.size("team") + 1).otherwise(F.expr(_TARGET))
    slots = per_pair.select(
        "context",
        "cohort",
        F.col("pin_cat1").alias("_c1"),
        F.col("pin_cat2").alias("_c2"),
        target.cast("int").alias("target"),
    )
    placed = pins.join(
        slots,
        (pins.cohort == slots.cohort) & pins.pin_cat1.eqNullSafe(slots._c1) & pins.pin_cat2.eqNullSafe(slots._c2),
    ).select("context", "pin_id", "pin_name", "target")
    members = team_rows(teams).select("context", "slot", "entity_id", "name")
    stay = placed.join(members, "context").filter(F.col("slot") != F.col("target")).select(
        "context", "pin_id", "pin_name", "slot", "entity_id", "name", F.lit(False).alias("is_pin")
    )
    pinned = placed.select(
        "context",
        "pin_id",
        "pin_name",
        F.col("target").alias("slot"),
        F.col("pin_id").alias("entity_id"),
        F.col("pin_name").alias("name"),
        F.lit(True).alias("is_pin"),
    )
    return stay.unionByName(pinned)


def counter_coverage(counters: DataFrame, cands: DataFrame) -> DataFrame:
    """Per vote_counters row: eligible carriers of the category and the strongest one."""
    per = _carriers(cands).groupBy("context", "category").agg(
        F.count(F.lit(1)).alias("n_carriers"),
        F.min(F.struct((-F.col("score")).alias("neg"), "entity_id", "name", "score")).alias("best"),
    )
    joined = counters.join(per, ["context", "category"], "left")
    return joined.select(
        "context",
        "category",
        F.coalesce(F.col("n_carriers"), F.lit(0)).cast("bigint").alias("n_carriers"),
        F.col("best.name").alias("best_name"),
        F.col("best.score").alias("best_score"),
    )


def _ways(acc: Column, x: Column) -> Column:
    """Every way to give the team and one more member a counter each; none if the member cannot join."""
    def with_free(way: Column) -> Column:
        free = F.filter(x["carried"], lambda c: ~F.array_contains(way, c))
        return F.transform(free, lambda c: F.array_append(way, c))

    return F.flatten(F.transform(acc["ways"], with_free))


def best_teams(ranked: DataFrame, counters: DataFrame, greedy: DataFrame) -> DataFrame:
    """Per context, the strongest of the largest teams in which each member has a counter category of its own.

    `ranked` holds the candidates with their `cand_rank`, `greedy` the context's greedy team. Candidates join by rank
    whenever all members can still be given a counter each, which a list of all ways to hand out counters tells (at most
    two for each member before). Sets that can be served like this form a matroid, so taking the best that fits gives
    the most members, then the highest total, then the first ranks. As in the greedy pick, the first `TEAM_SIZE`
    carriers of a counter are enough: a later one could be exchanged for one of them.
    """
    columns = ["cand_rank", "entity_id", "name", "cat1", "cat2", "score"]
    carriers = _carriers(ranked.join(counter_sets(counters), "context"))
    carried = F.array_distinct(F.filter(F.array("cat1", "cat2"), lambda c: F.array_contains("counters", c)))
    pool = (
        top_rows(carriers, ["context", "category"], [F.asc("cand_rank")], TEAM_SIZE, "_k")
        .select("context", F.struct(*columns, carried.alias("carried")).alias("c")).distinct()
        .groupBy("context").agg(F.array_sort(F.collect_list("c")).alias("cands"))
    )
    no_team = F.filter("cands", lambda _: F.lit(False))
    start = F.struct(F.expr("array(cast(array() as array<string>))").alias("ways"), no_team.alias("team"))

    def joined(acc: Column, x: Column) -> Column:
        ways = _ways(acc, x)
        return F.when(F.size(ways) > 0, F.struct(ways.alias("ways"), F.array_append(acc["team"], x).alias("team"))).otherwise(acc)

    best = pool.select("context", F.aggregate("cands", start, joined).alias("best"))
    members = best.select("context", F.posexplode("best.team").alias("at", "m"), F.col("best.ways")[0].alias("way"))
    totals = best.select("context", F.aggregate("best.team", F.lit(0).cast("bigint"), lambda t, m: t + m["score"]).alias("total")).join(
        greedy.groupBy("context").agg(F.sum("score").alias("greedy_total")), "context")
    return members.join(totals, "context").select(
        "context", (F.col("at") + 1).cast("int").alias("slot"), *[f"m.{c}" for c in columns],
        F.element_at("way", F.col("at") + 1).alias("claimed"), (F.col("total") - F.col("greedy_total")).alias("lead"))
