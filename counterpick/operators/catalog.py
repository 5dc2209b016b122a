"""Cleaning of the creature catalog.

The raw catalog has one row per creature form; forms of one family share
`index_no`. Cleaning renames the columns, adds the rarity flags, fills a
missing second category with the first, and removes alternate forms in two
passes: first mega/hisuian/breed/partner forms, then, after recounting
family sizes, regional forms. A pattern only removes a name that occurs in a
family of two or more rows, so a lone creature whose name happens to contain
one stays; but removal is by name, so the name goes from every family.

Family sizes come from a grouped count (partial aggregation before the
shuffle), never from a window, so a huge family does not land in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from counterpick.sources.tables import kept

# Name patterns of the first pass: mega, hisuian, breed and partner forms (case-sensitive).
VARIANT_PATTERNS = ("Mega", "Hisuian", "Breed", "Partner")
# Name patterns of the second pass: regional forms (case-sensitive).
REGIONAL_PATTERNS = ("Alolan", "Galarian", "Paldean")

CLEAN_COLUMNS = ["entity_id", "name", "cat1", "cat2", "score", "image", "legendary", "mythical"]


def contains_any(name: Column, patterns: tuple[str, ...]) -> Column:
    return reduce(lambda a, b: a | b, [name.contains(p) for p in patterns])


def first_pattern(name: Column, patterns: tuple[str, ...]) -> Column:
    """The first pattern, in the given order, that the name contains."""
    expr = None
    for p in patterns:
        expr = F.when(name.contains(p), F.lit(p)) if expr is None else expr.when(name.contains(p), F.lit(p))
    return expr


def distinct_raw(raw: DataFrame) -> DataFrame:
    """Identical raw rows count once."""
    return kept(raw.distinct())


def projected(rows: DataFrame) -> DataFrame:
    """Raw columns renamed; a null second category takes the first (an empty one stays)."""
    return rows.select(
        F.col("index_no").alias("entity_id"),
        "name",
        F.col("type_1").alias("cat1"),
        F.coalesce(F.col("type_2"), F.col("type_1")).alias("cat2"),
        F.col("total").alias("score"),
        "image",
    )


def families_of_two_or_more(rows: DataFrame, key: str) -> DataFrame:
    return rows.groupBy(key).agg(F.count(F.lit(1)).alias("family_rows")).filter("family_rows >= 2").select(key)


def removed_names(rows: DataFrame, patterns: tuple[str, ...], key: str = "index_no") -> DataFrame:
    """Distinct names that contain a pattern and occur in a family of two or more rows."""
    hits = rows.filter(contains_any(F.col("name"), patterns)).select(key, "name")
    return hits.join(families_of_two_or_more(rows, key), key, "left_semi").select("name").distinct()


def without_names(rows: DataFrame, names: DataFrame) -> DataFrame:
    return rows.join(names, "name", "left_anti")


def variant_passes(rows: DataFrame, key: str = "index_no") -> tuple[DataFrame, DataFrame]:
    """Rows after the first pass and after the second pass (with its recount)."""
    after_variants = kept(without_names(rows, removed_names(rows, VARIANT_PATTERNS, key)))
    after_regional = without_names(after_variants, removed_names(after_variants, REGIONAL_PATTERNS, key))
    return after_variants, after_regional


def rarity(flags: DataFrame) -> DataFrame:
    """One row per flagged id with its two booleans."""
    return flags.groupBy(F.col("index_no").alias("entity_id")).agg(
        F.bool_or(F.col("flag") == "legendary").alias("legendary"),
        F.bool_or(F.col("flag") == "mythical").alias("mythical"),
    )


def with_flags(rows: DataFrame, flags: DataFrame) -> DataFrame:
    joined = rows.join(rarity(flags), "entity_id", "left")
    return joined.select(
        *[c for c in rows.columns],
        F.coalesce(F.col("legendary"), F.lit(False)).alias("legendary"),
        F.coalesce(F.col("mythical"), F.lit(False)).alias("mythical"),
    )


def clean_catalog(raw: DataFrame, flags: DataFrame, keep: bool = True) -> DataFrame:
    """The clean catalog: one row per distinct raw row that survives both passes.

    With `keep` the result is written as a stage table; callers that write
    it as a named table themselves pass False so it is written once.
    """
    _, survivors = variant_passes(distinct_raw(raw))
    clean = with_flags(projected(survivors), flags).select(*CLEAN_COLUMNS)
    return kept(clean) if keep else clean


def cleaning_counts(raw: DataFrame, flags: DataFrame) -> DataFrame:
    """Rows and families at each cleaning stage."""
    distinct_rows = distinct_raw(raw)
    after_variants, after_regional = variant_passes(distinct_rows)
    clean = with_flags(projected(after_regional), flags)

    def stage(name: str, df: DataFrame, key: str) -> DataFrame:
        return df.agg(
            F.count(F.lit(1)).alias("n_rows"), F.count_distinct(F.col(key)).alias("n_families")
        ).select(F.lit(name).alias("stage"), "n_rows", "n_families")

    flagged = clean.filter(F.col("legendary") | F.col("mythical"))
    parts = [
        stage("raw", raw, "index_no"),
        stage("distinct", distinct_rows, "index_no"),
        stage("after_variants", after_variants, "index_no"),
        stage("after_regional", after_regional, "index_no"),
        stage("flagged", flagged, "entity_id"),
    ]
    return reduce(DataFrame.unionByName, parts)


def family_sizes(raw: DataFrame) -> DataFrame:
    """Distinct rows, distinct names and distinct variant names per family."""
    per_name = distinct_raw(raw).groupBy("index_no", "name").agg(F.count(F.lit(1)).alias("rows"))
    variant = contains_any(F.col("name"), VARIANT_PATTERNS + REGIONAL_PATTERNS)
    return per_name.groupBy(F.col("index_no").alias("entity_id")).agg(
        F.sum("rows").cast("bigint").alias("n_rows"),
        F.count(F.col("name")).alias("n_names"),
        F.count(F.when(variant, F.col("name"))).alias("variant_names"),
    )


def _removal_report(rows: DataFrame, patterns: tuple[str, ...]) -> DataFrame:
    names = removed_names(rows, patterns)
    counts = rows.join(names, "name", "left_semi").groupBy("name").agg(
        F.count(F.lit(1)).alias("n_removed")
    )
    return counts.select("name", first_pattern(F.col("name"), patterns).alias("pattern"), "n_removed")


def dropped_variants(raw: DataFrame) -> DataFrame:
    """Names the first pass removes, the pattern that caught each, and rows removed."""
    return _removal_report(distinct_raw(raw), VARIANT_PATTERNS)


def dropped_regional_variants(raw: DataFrame) -> DataFrame:
    """Names the second pass removes after the first pass and a recount."""
    after_variants, _ = variant_passes(distinct_raw(raw))
    return _removal_report(after_variants, REGIONAL_PATTERNS)


def category_stats(clean: DataFrame) -> DataFrame:
    """Rows, families, score range and mean, and flagged rows per first category."""
    return clean.groupBy("cat1").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("entity_id").alias("n_families"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
        F.avg("score").alias("avg_score"),
        F.count(F.when(F.col("legendary") | F.col("mythical"), True)).alias("n_flagged"),
    )


def flag_check(raw: DataFrame, flags: DataFrame, clean: DataFrame) -> DataFrame:
    """Per flag: listed ids, ids found in the catalog, and clean rows carrying it."""
    catalog_ids = raw.select("index_no").distinct().withColumn("found", F.lit(True))
    ids = flags.join(catalog_ids, "index_no", "left").groupBy("flag").agg(
        F.count(F.lit(1)).alias("n_ids"),
        F.count(F.col("found")).alias("n_found"),
    )
    carried = clean.select(
        F.explode(
            F.array(
                F.when(F.col("legendary"), F.lit("legendary")),
                F.when(F.col("mythical"), F.lit("mythical")),
            )
        ).alias("flag")
    ).filter(F.col("flag").isNotNull())
    rows = carried.groupBy("flag").agg(F.count(F.lit(1)).alias("n_rows"))
    return ids.join(rows, "flag", "left").select(
        "flag", "n_ids", "n_found", F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows")
    )


def score_quartiles(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of score per first category (rank error at most n/accuracy)."""
    q = F.percentile_approx("score", [0.25, 0.5, 0.75], accuracy)
    return (
        clean.filter(F.col("score").isNotNull())
        .groupBy("cat1")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(
            "cat1",
            "n",
            F.col("q")[0].alias("p25"),
            F.col("q")[1].alias("p50"),
            F.col("q")[2].alias("p75"),
        )
    )
