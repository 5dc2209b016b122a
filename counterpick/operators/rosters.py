"""Opponent rosters: relabelling, splitting, matching to contexts, threat counts.

The roster is the largest input. Every job here first folds it into counts
per (label, opponent, member), and later joins work on the folded table. Nearly
all of these keys are unique, so rows are dealt by them before they are counted:
a hash table of all rows of a file would only take memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from counterpick import functions as fx

TOP_THREATS = 6
#: Rows that one task groups. Spark sizes tasks by shuffled bytes, which take several times as much memory when grouped.
GROUPED_ROWS = 500_000


def dealt(rows: DataFrame, *key: str, source: DataFrame | None = None) -> DataFrame:
    """Rows with the same key in one task; the number of tasks grows with the rows, so that each stays small.

    The rows of `source` are counted instead where `rows` come from a table that is quicker to count.
    """
    return rows.repartition(8 + (rows if source is None else source).count() // GROUPED_ROWS, *key)


def relabelled(raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """Raw roster rows with `label`: the alias target when the game equals an alias exactly."""
    a = aliases.select(F.col("label").alias("_alias"), F.col("new_label"))
    joined = raw.join(a, raw.game == a._alias, "left")
    return joined.withColumn("label", F.coalesce(F.col("new_label"), F.col("game"))).drop("_alias", "new_label")


def roster(raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """One row per member name piece of every raw row: (label, opponent, member), a bag."""
    rows = relabelled(raw, aliases).filter(F.col("member").isNotNull())
    # Explode, drop empty pieces, then trim: the same as fx.member_pieces, without
    # higher-order functions, so the whole step stays in generated code.
    pieces = rows.select(
        "label",
        F.col("gym_leader").alias("opponent"),
        F.explode(F.split(F.col("member"), ", ", -1)).alias("piece"),
    )
    return pieces.filter(F.col("piece") != "").select("label", "opponent", fx.trimmed(F.col("piece")).alias("member"))


def roster_counts(roster_rows: DataFrame) -> DataFrame:
    """The bag folded into (label, opponent, member, n)."""
    key = ["label", "opponent", "member"]
    return dealt(roster_rows, *key).groupBy(*key).agg(F.count(F.lit(1)).alias("n"))


def label_members(counts: DataFrame) -> DataFrame:
    """(label, member, n) of roster rows or of their counts, without the opponents."""
    n = F.sum("n") if "n" in counts.columns else F.count(F.lit(1))
    return counts.groupBy("label", "member").agg(n.alias("n"))


def label_counts(raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """Raw rows per raw game value, with the label it becomes."""
    counts = raw.groupBy("game").agg(F.count(F.lit(1)).alias("n_rows"))
    return relabelled(counts, aliases).select("game", "label", "n_rows")


def split_report(raw: DataFrame) -> DataFrame:
    """Member texts whose split differs from the text itself, with their pieces and rows."""
    counts = raw.filter(F.col("member").isNotNull()).groupBy("member").agg(F.count(F.lit(1)).alias("n_rows"))
    with_pieces = counts.withColumn("pieces", fx.member_pieces(F.col("member")))
    changed = ~((F.size("pieces") == 1) & (F.col("pieces")[0] == F.col("member")))
    return with_pieces.filter(changed).select("member", "pieces", "n_rows")


def matched_labels(ctx: DataFrame, counts: DataFrame) -> DataFrame:
    """(context, label, n_rows) where the lower-cased label contains the lower-cased context.

    A substring test is a theta join. It is turned into an equi-join: each distinct label is exploded into its
    distinct substrings, of the lengths that occur among the context names only, and joined to those names. The
    work grows with the number and length of distinct labels, not with roster rows.
    """
    wanted = ctx.filter(F.col("cohort") > 0).select("context", "cohort", F.lower("context").alias("_needle"))
    lengths = wanted.agg(F.collect_set(F.length("_needle"))).scalar()
    labels = counts.groupBy("label").agg(F.sum("n").alias("n_rows")).withColumn("_text", F.lower("label"))
    sized = labels.withColumn("_lengths", lengths).select(
        "label", "n_rows", "_text", F.explode(F.filter("_lengths", lambda n: n <= F.length("_text"))).alias("_n"))
    starts = F.sequence(F.lit(1), F.length("_text") - F.col("_n") + 1)
    needles = sized.select("label", "n_rows", F.explode(F.array_distinct(
        F.transform(starts, lambda i: F.substring("_text", i, F.col("_n"))))).alias("_needle"))
    return wanted.join(needles, "_needle").select("context", "cohort", "label", F.col("n_rows").cast("bigint"))


def matched_counts(matches: DataFrame, counts: DataFrame) -> DataFrame:
    """(context, cohort, opponent, member, n) over the roster rows of matched labels."""
    return counts.join(matches.select("context", "cohort", "label"), "label").select(
        "context", "cohort", "label", "opponent", "member", "n"
    )


def roster_by_opponent(matched: DataFrame) -> DataFrame:
    """Members of each (context, opponent) joined with ', ' in binary order, repeats kept.

    Rows are dealt by opponent once, for both groupings.
    """
    per_member = dealt(matched, "context", "opponent").groupBy("context", "opponent", "member").agg(F.sum("n").alias("n"))
    grouped = per_member.groupBy("context", "opponent").agg(
        F.array_sort(F.collect_list(F.struct("member", "n"))).alias("ms"),
        F.sum("n").cast("bigint").alias("n_members"),
    )
    text = F.array_join(F.flatten(F.transform("ms", lambda m: F.array_repeat(m["member"], m["n"].cast("int")))), ", ")
    return grouped.select("context", "opponent", text.alias("members"), "n_members")


def opponent_entities(matches: DataFrame, listed: DataFrame, scoped: DataFrame) -> DataFrame:
    """Scoped catalog rows of each context's cohort whose name an opponent lists exactly.

    `listed` holds (label, member). Only names that the scoped catalog knows are repeated for every context
    that matches their label.
    """
    known = listed.select("label", F.col("member").alias("name")).join(scoped.select("name"), "name", "left_semi")
    names = known.distinct().join(matches.select("context", "cohort", "label"), "label")
    return names.select("context", "cohort", "name").distinct().join(scoped, ["cohort", "name"]).select(
        "context", "entity_id", "name", "cat1", "cat2")


def type_histograms(entities: DataFrame) -> DataFrame:
    """Counts of opponent entities per (context, side, category), ranked within each side."""
    sides = entities.select(
        "context",
        F.explode(
            F.array(
                F.struct(F.lit("primary").alias("side"), F.col("cat1").alias("category")),
                F.struct(F.lit("secondary").alias("side"), F.col("cat2").alias("category")),
            )
        ).alias("s"),
    ).select("context", "s.side", "s.category")
    counts = sides.groupBy("context", "side", "category").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("context", "side").orderBy(F.desc("n"), F.asc("category"))
    return counts.withColumn("rank", F.row_number().over(w).cast("bigint"))


def rank_threats(histograms: DataFrame, top_n: int = TOP_THREATS) -> DataFrame:
    """The top categories of a context, each weighted by the larger of its two counts.

    Secondary rows below the smallest primary count are dropped first; on
    equal counts a secondary row comes before a primary one.
    """
    floor = F.min(F.when(F.col("side") == "primary", F.col("n"))).over(Window.partitionBy("context"))
    rows = histograms.withColumn("_floor", floor).filter(
        ((F.col("side") == "primary") | (F.col("n") >= F.col("_floor"))) & fx.non_empty(F.col("category"))
    )
    order = [F.desc("n"), F.when(F.col("side") == "secondary", 0).otherwise(1), F.asc("category")]
    first_per_category = rows.withColumn(
        "_k", F.row_number().over(Window.partitionBy("context", "category").orderBy(*order))
    ).filter("_k = 1")
    ranked = first_per_category.withColumn(
        "threat_rank", F.row_number().over(Window.partitionBy("context").orderBy(*order)).cast("bigint")
    ).filter(F.col("threat_rank") <= top_n)
    return ranked.select("context", "threat_rank", "category", "n", "side")


def unmatched_opponents(matched: DataFrame, scoped: DataFrame, clean: DataFrame) -> DataFrame:
    """Member names of matched rosters that no scoped row of the context's cohort carries."""
    per_member = matched.groupBy("context", "cohort", "member").agg(F.sum("n").cast("bigint").alias("n_rows"))
    scoped_names = scoped.select("cohort", F.col("name").alias("member")).distinct()
    missing = per_member.join(scoped_names, ["cohort", "member"], "left_anti")
    known = clean.select(F.col("name").alias("member")).distinct().withColumn("in_catalog", F.lit(True))
    return missing.join(known, "member", "left").select(
        "context", "member", "n_rows", F.coalesce(F.col("in_catalog"), F.lit(False)).alias("in_catalog")
    )


def opponent_strength(raw_labelled: DataFrame, matches: DataFrame, matched: DataFrame, scoped: DataFrame) -> DataFrame:
    """Per (context, opponent): raw rows, mean level, members the scoped catalog knows, best score."""
    per_label = raw_labelled.groupBy("label", F.col("gym_leader").alias("opponent")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("level").alias("level_sum"),
        F.count("level").alias("level_n"),
    )
    base = (
        per_label.join(matches.select("context", "label"), "label")
        .groupBy("context", "opponent")
        .agg(F.sum("rows").alias("n_rows"), F.sum("level_sum").alias("level_sum"), F.sum("level_n").alias("level_n"))
    )
    names = scoped.groupBy("cohort", F.col("name").alias("member")).agg(F.max("score").alias("score"))
    known = (
        matched.join(names, ["cohort", "member"])
        .groupBy("context", "opponent")
        .agg(F.sum("n").alias("n_known"), F.max("score").alias("max_score"))
    )
    joined = base.join(known, ["context", "opponent"], "left")
    return joined.select(
        "context",
        "opponent",
        F.col("n_rows").cast("bigint"),
        (F.col("level_sum") / F.col("level_n")).alias("avg_level"),
        F.coalesce(F.col("n_known"), F.lit(0)).cast("bigint").alias("n_known"),
        F.col("max_score").cast("int"),
    )


def approx_distinct_members(matched: DataFrame, rsd: float = 0.01) -> DataFrame:
    """An estimate of distinct member names per context (HyperLogLog++, relative error rsd)."""
    return matched.groupBy("context").agg(F.approx_count_distinct("member", rsd).alias("est_names"))


def top_members(raw: DataFrame, k: int = 10) -> DataFrame:
    """The k most listed member texts per raw game label, with their counts.

    Counts are exact: a grouped count is combined map-side, so its state is
    one row per distinct (game, member) and a hot game costs no more than a
    cold one; exact counts are within any error allowance of an estimate.
    """
    counts = raw.filter(F.col("member").isNotNull()).groupBy("game", "member").agg(
        F.count(F.lit(1)).alias("est_count")
    )
    w = Window.partitionBy("game").orderBy(F.desc("est_count"), F.asc("member"))
    return counts.withColumn("rank", F.row_number().over(w).cast("bigint")).filter(F.col("rank") <= k).select(
        "game", "rank", "member", "est_count"
    )
