"""Reports over final teams: alternatives, envelopes, category mix, cards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from counterpick import functions as fx
from counterpick.operators.ranking import rank_within

SCENARIO = ["game", "starter_name"]


def spellings(resolved: DataFrame) -> DataFrame:
    """Per scenario, the one that stands for all scenarios equal to it but for case: (game, starter_name, first).

    Cohort, threats, team and alternatives ignore the case of both names.
    """
    scenario = F.struct(*SCENARIO)
    keys = [F.lower(c).alias(f"_{c}") for c in SCENARIO]
    first = resolved.groupBy(*keys).agg(F.min(scenario).alias("first"), F.collect_set(scenario).alias("all"))
    return first.select("first", F.explode("all").alias("one")).select("one.*", "first")


def of_first_spelling(rows: DataFrame, spelled: DataFrame) -> DataFrame:
    """The rows of those scenarios that stand for their other spellings."""
    return rows.join(spelled.select("first.*").distinct(), SCENARIO, "left_semi")


def for_every_spelling(rows: DataFrame, spelled: DataFrame) -> DataFrame:
    """Rows of standing-in scenarios, repeated for every scenario that they stand for."""
    named = rows.withColumn("first", F.struct(*SCENARIO)).drop(*SCENARIO)
    return named.join(spelled, "first").select(*rows.columns)


def team_names(teams: DataFrame) -> DataFrame:
    """Per scenario, member names in slot order."""
    return teams.groupBy(*SCENARIO).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("slot", "name"))), lambda m: m["name"]).alias("names")
    )


def _team_categories(cat1: str = "cat1", cat2: str = "cat2") -> F.Column:
    cats = F.flatten(F.collect_list(F.array(cat1, cat2)))
    return F.array_sort(F.array_distinct(F.filter(cats, lambda c: c.isNotNull() & (c != F.lit("")))))


def team_envelope(teams: DataFrame) -> DataFrame:
    """Per scenario: member count, score band, sorted distinct categories."""
    return teams.groupBy(*SCENARIO).agg(
        F.count(F.lit(1)).alias("n_members"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
        _team_categories().alias("categories"),
    )


def team_category_mix(teams: DataFrame) -> DataFrame:
    """Per scenario and category: members carrying it on either side, once per member."""
    cats = teams.select(*SCENARIO, F.explode(F.array_distinct(F.array("cat1", "cat2"))).alias("category"))
    return cats.filter(fx.non_empty(F.col("category"))).groupBy(*SCENARIO, "category").agg(
        F.count(F.lit(1)).alias("n_members")
    )


def alternatives(teams: DataFrame, scoped: DataFrame, reserved: DataFrame) -> DataFrame:
    """Scoped rows inside each team's score band sharing a category with it, not members, not reserved.

    The category test is split into two equi-joins on (cohort, category):
    rows whose first category is a team category, and rows whose second one
    is while the first is not. The two sets are disjoint, so no row is
    produced twice and no deduplication is needed. Teams without any
    category join on the cohort alone.
    """
    env = teams.groupBy(*SCENARIO, "cohort").agg(
        F.min("score").alias("lo"),
        F.max("score").alias("hi"),
        _team_categories().alias("types"),
        F.collect_set("name").alias("member_names"),
    )
    pool = scoped.filter(F.col("score").isNotNull()).join(reserved, ["cohort", "entity_id"], "left_anti")
    typed = env.filter(F.size("types") > 0).select(*SCENARIO, "cohort", "lo", "hi", "types", "member_names",
                                                     F.explode("types").alias("category"))
    in_band = (F.col("score") >= F.col("lo")) & (F.col("score") <= F.col("hi"))
    not_member = ~F.array_contains(F.col("member_names"), F.col("name"))
    by_first = typed.join(pool.withColumn("category", F.col("cat1")), ["cohort", "category"])
    by_second = typed.join(pool.withColumn("category", F.col("cat2")), ["cohort", "category"]).filter(
        ~F.array_contains(F.col("types"), F.col("cat1"))
    )
    untyped = env.filter(F.size("types") == 0).join(pool, "cohort")
    cols = [*SCENARIO, "entity_id", "name", "cat1", "cat2", "score", "legendary", "mythical"]
    found = (
        by_first.filter(in_band & not_member).select(*cols)
        .unionByName(by_second.filter(in_band & not_member).select(*cols))
        .unionByName(untyped.filter(in_band & not_member).select(*cols))
    )
    return found


def alternative_order() -> list[F.Column]:
    return [F.asc("cat1"), F.desc("score"), F.asc("entity_id"), F.asc("name")]


def ranked_alternatives(alts: DataFrame) -> DataFrame:
    ranked = rank_within(alts, SCENARIO, alternative_order(), "alt_rank")
    return ranked.select(*SCENARIO, "alt_rank", "entity_id", "name", "cat1", "cat2", "score")


def alternatives_summary(teams: DataFrame, alts: DataFrame) -> DataFrame:
    """Per scenario with a team: number of alternatives, the first one, flagged ones."""
    per = alts.groupBy(*SCENARIO).agg(
        F.count(F.lit(1)).alias("n_alternatives"),
        F.min(F.struct("cat1", (-F.col("score")).alias("neg"), "entity_id", "name")).alias("first"),
        F.count(F.when(F.col("legendary") | F.col("mythical"), True)).alias("n_flagged"),
    )
    scen = teams.select(*SCENARIO).distinct()
    joined = scen.join(per, SCENARIO, "left")
    return joined.select(
        *SCENARIO,
        F.coalesce(F.col("n_alternatives"), F.lit(0)).cast("bigint").alias("n_alternatives"),
        F.col("first.name").alias("first_name"),
        F.coalesce(F.col("n_flagged"), F.lit(0)).cast("bigint").alias("n_flagged"),
    )


def file_status(sprites: DataFrame) -> DataFrame:
    """Per sprite file: its last path segment, full path, length and PNG check.

    The binary content is reduced to one boolean before anything shuffles.
    """
    return sprites.select(
        fx.file_name_of(F.col("path")).alias("_leaf"),
        "path",
        "length",
        fx.is_png(F.col("content")).alias("png"),
    )


def attach_assets(rows: DataFrame, sprites: DataFrame) -> DataFrame:
    """Rows with a non-null image, their file name, file status and file length.

    A file matches when its path ends with '/' + file name. The join is an
    equi-join on the last path segment, refined by that suffix test.
    """
    with_name = rows.filter(F.col("image").isNotNull()).withColumn("file_name", fx.asset_file_name(F.col("image")))
    with_name = with_name.withColumn("_leaf", fx.file_name_of(F.col("file_name")))
    files = file_status(sprites).withColumnRenamed("_leaf", "_file_leaf")
    matches = (F.col("_leaf") == F.col("_file_leaf")) & F.col("path").endswith(
        F.concat(F.lit("/"), F.col("file_name"))
    )
    status = F.when(F.col("length") == 0, F.lit("missing")).when(F.col("png"), F.lit("ok")).otherwise(F.lit("unreadable"))
    # Several folders may hold a file of one name: a readable one counts, then one with content.
    best = F.struct(F.col("status") == "ok", F.col("length") > 0, "path")
    found = (
        with_name.select("file_name", "_leaf").distinct().join(files, matches).withColumn("status", status)
        .groupBy(F.col("file_name").alias("_name")).agg(F.max_by(F.struct("length", "status"), best).alias("_file"))
    )
    joined = with_name.join(found, F.col("file_name") == F.col("_name"), "left")
    return joined.withColumns({"length": F.col("_file.length"), "status": F.coalesce("_file.status", F.lit("missing"))}).drop(
        "_leaf", "_name", "_file")


def sprite_status_counts(clean: DataFrame, sprites: DataFrame) -> DataFrame:
    """Catalog rows per file status (all four statuses present) and unused files."""
    attached = attach_assets(clean, sprites)
    statuses = attached.groupBy("status").agg(F.count(F.lit(1)).alias("n"))
    no_image = clean.filter(F.col("image").isNull()).agg(F.count(F.lit(1)).alias("n")).withColumn(
        "status", F.lit("no_image")
    )
    counted = statuses.unionByName(no_image)
    all_statuses = clean.sparkSession.createDataFrame(
        [("ok",), ("unreadable",), ("missing",), ("no_image",)], "status string"
    )
    rows = all_statuses.join(counted, "status", "left").select(
        F.lit("row").alias("kind"), "status", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")
    )
    used = clean.filter(F.col("image").isNotNull()).select(
        fx.file_name_of(fx.asset_file_name(F.col("image"))).alias("_leaf"),
        fx.asset_file_name(F.col("image")).alias("file_name"),
    ).distinct()
    files = sprites.select(fx.file_name_of(F.col("path")).alias("_leaf"))
    unused = files.join(used.filter(F.col("_leaf") == F.col("file_name")).select("_leaf"), "_leaf", "left_anti").agg(
        F.count(F.lit(1)).alias("n")
    )
    file_row = unused.select(F.lit("file").alias("kind"), F.lit("unused").alias("status"), F.col("n").cast("bigint"))
    return rows.unionByName(file_row)


def entity_cards(teams: DataFrame, sprites: DataFrame) -> DataFrame:
    """A display card per final team member, with its image file and status."""
    attached = attach_assets(teams, sprites)
    keyed = [*SCENARIO, "slot"]
    no_image = teams.filter(F.col("image").isNull()).select(
        *teams.columns, F.lit(None).cast("string").alias("file_name"), F.lit("missing").alias("status")
    )
    cards = attached.select(*teams.columns, "file_name", "status").unionByName(no_image)
    return cards.select(
        *keyed,
        "name",
        fx.display_name(F.col("name")).alias("display_name"),
        fx.category_label(F.col("cat1"), F.col("cat2")).alias("label"),
        "score",
        "file_name",
        F.col("status").alias("image_status"),
    )


def threat_coverage(teams: DataFrame, threats: DataFrame, matrix: DataFrame) -> DataFrame:
    """Per scenario and threat of its context: the best multiplier the team's categories reach.

    `covered` is true when some member's category hits the threat for more
    than neutral damage. A threat the matrix does not know has a null best
    multiplier and is not covered.
    """
    scen = teams.select(*SCENARIO).distinct()
    targets = scen.withColumn("context", F.lower("game")).join(threats, "context").select(
        *SCENARIO, "threat_rank", "category"
    )
    cats = teams.select(*SCENARIO, F.explode(F.array_distinct(F.array("cat1", "cat2"))).alias("attacker")).filter(
        fx.non_empty(F.col("attacker"))
    ).distinct()
    hits = cats.join(matrix, "attacker").select(*SCENARIO, F.col("defender").alias("category"), "multiplier")
    best = hits.groupBy(*SCENARIO, "category").agg(F.max("multiplier").alias("best_multiplier"))
    joined = targets.join(best, [*SCENARIO, "category"], "left")
    return joined.select(
        *SCENARIO,
        "threat_rank",
        "category",
        "best_multiplier",
        F.coalesce(F.col("best_multiplier") > 1.0, F.lit(False)).alias("covered"),
    )
