"""Cohort membership, contexts and starters.

A cohort is a numbered group of families. Its members come from stored
responses of the membership service (one JSON document per fetched page).
A context is a requested game name; it maps to one cohort through the
game-key list, or to 0 when the name is unknown.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from counterpick import functions as fx
from counterpick.operators.ranking import rank_within, top_rows
from counterpick.sources.schemas import COHORT_BODY

RESERVED_POSITIONS = 9  # a cohort's first nine members are reserved for the starters
STARTER_POSITIONS = (1, 4, 7)  # the offered starters, as options 1, 2 and 3
FINAL_FORM_OFFSET = 2  # a starter's final form is the family two ids higher


def parsed_pages(pages: DataFrame) -> DataFrame:
    """Pages with their body parsed; `usable` marks a 200 whose body has a member array."""
    doc = F.from_json(F.col("body"), COHORT_BODY, {"mode": "PERMISSIVE"})
    parsed = pages.withColumn("doc", F.when(F.col("http_status") == 200, doc))
    return parsed.withColumn(
        "usable", (F.col("http_status") == 200) & F.col("doc.member_species").isNotNull()
    )


def document_elements(docs: DataFrame) -> DataFrame:
    """One row per member element of the usable documents, with the id read from its url.

    `docs` holds `cohort`, the parsed body `doc` and the `usable` flag.
    """
    return docs.filter("usable").select(
        *[c for c in ("page_id",) if c in docs.columns],
        "cohort",
        F.col("doc.main_region.name").alias("region"),
        F.explode("doc.member_species").alias("el"),
    ).select(
        *[c for c in ("page_id",) if c in docs.columns],
        "cohort",
        "region",
        F.col("el.name").alias("species_name"),
        F.col("el.url").alias("url"),
        fx.id_from_url(F.col("el.url")).alias("entity_id"),
    )


def species_elements(pages: DataFrame) -> DataFrame:
    """One row per member element of a usable page, with the id read from its url."""
    return document_elements(parsed_pages(pages))


def members_from_documents(docs: DataFrame) -> DataFrame:
    """Distinct (cohort, entity_id) with the smallest species name and the cohort's region."""
    members = (
        document_elements(docs)
        .filter(F.col("entity_id").isNotNull())
        .groupBy("cohort", "entity_id")
        .agg(F.min("species_name").alias("species_name"))
    )
    regions = docs.filter("usable").groupBy("cohort").agg(F.min("doc.main_region.name").alias("region"))
    return members.join(regions, "cohort", "left")


def with_positions(members: DataFrame) -> DataFrame:
    """Membership with `pos`, the rank of entity_id in its cohort, from 1."""
    ranked = rank_within(members, ["cohort"], [F.col("entity_id")], "pos")
    return ranked.select("cohort", "entity_id", "species_name", "pos", "region")


def cohort_members(pages: DataFrame) -> DataFrame:
    """Distinct (cohort, entity_id) with the smallest species name and the region; no position."""
    return members_from_documents(parsed_pages(pages))


def membership(pages: DataFrame) -> DataFrame:
    """Membership with `pos`, the rank of entity_id in its cohort, from 1."""
    return with_positions(cohort_members(pages))


def leading_members(members: DataFrame, k: int = RESERVED_POSITIONS) -> DataFrame:
    """The first k members of each cohort by id, with their position (a bounded top-k)."""
    return top_rows(members.select("cohort", "entity_id"), ["cohort"], [F.col("entity_id")], k, "pos")


def membership_rejects(pages: DataFrame) -> DataFrame:
    """Failed fetches, unusable bodies, and member elements whose url holds no id."""
    parsed = parsed_pages(pages)
    page_level = parsed.filter(~F.col("usable")).select(
        "page_id",
        "cohort",
        F.when(F.col("http_status") == 200, F.lit("bad_body")).otherwise(F.lit("failed_fetch")).alias("reason"),
        F.lit(None).cast("string").alias("species_name"),
        F.lit(None).cast("string").alias("url"),
    )
    element_level = species_elements(pages).filter(F.col("entity_id").isNull()).select(
        "page_id", "cohort", F.lit("bad_url").alias("reason"), "species_name", "url"
    )
    return page_level.unionByName(element_level)


def cohort_summary(members: DataFrame) -> DataFrame:
    """Region, species count and the first and last species by id, per cohort."""
    first = F.min_by(F.col("species_name"), F.col("entity_id"))
    last = F.max_by(F.col("species_name"), F.col("entity_id"))
    return members.groupBy("cohort").agg(
        F.min("region").alias("region"),
        F.count_distinct("entity_id").alias("n_species"),
        F.min("entity_id").alias("first_id"),
        fx.display_name(first).alias("first_name"),
        F.max("entity_id").alias("last_id"),
        fx.display_name(last).alias("last_name"),
    )


def page_fetch_audit(pages: DataFrame) -> DataFrame:
    """Per cohort: fetches, failures, unusable bodies, member elements, fetch time span."""
    parsed = parsed_pages(pages)
    return parsed.groupBy("cohort").agg(
        F.count(F.lit(1)).alias("n_pages"),
        F.count(F.when(F.col("http_status") != 200, True)).alias("n_failed"),
        F.count(F.when((F.col("http_status") == 200) & ~F.col("usable"), True)).alias("n_bad_body"),
        F.coalesce(
            F.sum(F.when(F.col("usable"), F.size("doc.member_species"))), F.lit(0)
        ).cast("bigint").alias("n_elements"),
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"),
    )


def url_ids(pages: DataFrame) -> DataFrame:
    """Every distinct species url of usable pages with its segment and id."""
    urls = species_elements(pages).select("url").distinct()
    return urls.select("url", fx.url_segment(F.col("url")).alias("segment"), fx.id_from_url(F.col("url")).alias("entity_id"))


def contexts(requests: DataFrame, game_cohorts: DataFrame) -> DataFrame:
    """Each distinct requested game name with its cohort, 0 when the lower-cased name is no key."""
    names = requests.select(F.col("game").alias("context")).filter(F.col("context").isNotNull()).distinct()
    keys = game_cohorts.select(F.col("game_key").alias("_key"), F.col("cohort"))
    joined = names.join(keys, F.lower(F.col("context")) == F.col("_key"), "left")
    return joined.select("context", F.coalesce(F.col("cohort"), F.lit(0)).cast("int").alias("cohort"))


def scoped_catalog(clean: DataFrame, members: DataFrame) -> DataFrame:
    """Clean catalog rows under every cohort that lists their family."""
    return members.select("cohort", "entity_id").join(clean, "entity_id").select(
        "cohort", *clean.columns
    )


def starter_options(scoped: DataFrame, leading: DataFrame) -> DataFrame:
    """Catalog rows at the starter positions of each cohort, as options 1 to 3."""
    positions = leading.filter(F.col("pos").isin(*STARTER_POSITIONS)).select(
        "cohort", "entity_id", ((F.col("pos") + 2) / 3).cast("int").alias("option")
    )
    return positions.join(scoped, ["cohort", "entity_id"]).select(
        "cohort", "option", "entity_id", "name", "cat1", "cat2", "score"
    )


def reserved_ids(leading: DataFrame) -> DataFrame:
    return leading.filter(F.col("pos") <= RESERVED_POSITIONS).select("cohort", "entity_id")


def final_forms(scoped: DataFrame) -> DataFrame:
    """Each scoped (cohort, entity_id, name) with the row two ids higher in its cohort."""
    sources = scoped.select("cohort", "entity_id", "name")
    targets = scoped.groupBy(F.col("cohort").alias("_cohort"), F.col("entity_id").alias("final_id")).agg(
        F.min("name").alias("final_name")
    )
    return sources.join(
        targets,
        (F.col("cohort") == F.col("_cohort"))
        & (F.col("final_id") == F.col("entity_id") + FINAL_FORM_OFFSET),
    ).select("cohort", "entity_id", "name", "final_id", "final_name")


def scenarios(requests: DataFrame) -> DataFrame:
    """Distinct requested (game, starter_name) pairs, nulls included."""
    return requests.select("game", "starter_name").distinct()


def _row_struct(cols: list[str]) -> Column:
    return F.struct(*[F.col(c) for c in cols])


def lookup_by_name(requests: DataFrame, ctx: DataFrame, scoped: DataFrame) -> DataFrame:
    """For each requested (game, starter_name), the smallest scoped row with that name, any case."""
    pairs = (
        scenarios(requests)
        .filter(F.col("game").isNotNull() & F.col("starter_name").isNotNull())
        .join(ctx.withColumnRenamed("context", "game"), "game")
        .filter(F.col("cohort") > 0)
        .withColumn("_key", F.lower("starter_name"))
    )
    rows = scoped.select(
        "cohort", F.lower("name").alias("_key"), _row_struct(["entity_id", "name", "cat1", "cat2", "score"]).alias("r")
    )
    best = pairs.join(rows, ["cohort", "_key"]).groupBy("game", "starter_name").agg(F.min("r").alias("r"))
    return best.select("game", "starter_name", "r.*")


def resolve_starters(requests: DataFrame, ctx: DataFrame, options: DataFrame, scoped: DataFrame) -> DataFrame:
    """Scenarios whose starter is on offer, with the starter and its pin (the final form)."""
    pairs = (
        scenarios(requests)
        .join(ctx.withColumnRenamed("context", "game"), "game")
        .filter(F.col("cohort") > 0)
        .filter(F.col("starter_name").isNotNull())
        .withColumn("_key", F.lower("starter_name"))
    )
    offered = options.select(
        "cohort", F.lower("name").alias("_key"), _row_struct(["entity_id", "name"]).alias("s")
    )
    starters = (
        pairs.join(offered, ["cohort", "_key"])
        .groupBy("game", "starter_name", "cohort")
        .agg(F.min("s").alias("s"))
        .select("game", "starter_name", "cohort", F.col("s.entity_id").alias("starter_id"), F.col("s.name").alias("starter"))
    )
    pins = scoped.select(
        F.col("cohort").alias("_cohort"),
        F.struct(
            F.col("name"), F.col("cat1"), F.col("cat2"), F.col("score"), F.col("image"), F.col("entity_id")
        ).alias("p"),
    )
    joined = starters.join(
        pins,
        (F.col("cohort") == F.col("_cohort"))
        & (F.col("p.entity_id") == F.col("starter_id") + FINAL_FORM_OFFSET),
        "left",
    ).groupBy("game", "starter_name", "cohort", "starter_id", "starter").agg(F.min("p").alias("p"))
    return joined.select(
        "game",
        "starter_name",
        "cohort",
        "starter_id",
        "starter",
        F.col("p.entity_id").alias("pin_id"),
        F.col("p.name").alias("pin_name"),
        F.col("p.cat1").alias("pin_cat1"),
        F.col("p.cat2").alias("pin_cat2"),
        F.col("p.score").alias("pin_score"),
        F.col("p.image").alias("pin_image"),
    )


def category_mix(scoped: DataFrame) -> DataFrame:
    """Per cohort and category: rows carrying it on either side, and rows with it first."""
    cats = scoped.select(
        "cohort",
        "cat1",
        F.explode(F.array_distinct(F.array("cat1", "cat2"))).alias("category"),
    ).filter(fx.non_empty(F.col("category")))
    return cats.groupBy("cohort", "category").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("cat1") == F.col("category"), True)).alias("n_primary"),
    )
