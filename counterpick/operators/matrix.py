"""The category effectiveness matrix: from wide loose text to long numbers.

Rows attack, columns defend. The wide table is unpivoted once (one
expression, instead of one projection per column) and every cell is parsed
by the same column expression.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from counterpick import functions as fx

KEY = "types"
ATTACKERS_PER_THREAT = 2


def cells(wide: DataFrame) -> DataFrame:
    """Every cell of the wide matrix as (attacker, defender, raw)."""
    defenders = [c for c in wide.columns if c != KEY]
    return wide.unpivot(KEY, defenders, "defender", "raw").withColumnRenamed(KEY, "attacker")


def categories(wide: DataFrame) -> DataFrame:
    """Names that are both a row key and a column name."""
    columns = [c for c in wide.columns if c != KEY]
    return wide.select(F.col(KEY).alias("category")).filter(F.col("category").isin(*columns)).distinct()


def kept_cells(wide: DataFrame) -> DataFrame:
    """Cells whose attacker and defender are both categories."""
    cats = categories(wide)
    c = cells(wide)
    c = c.join(cats.withColumnRenamed("category", "attacker"), "attacker", "left_semi")
    return c.join(cats.withColumnRenamed("category", "defender"), "defender", "left_semi")


def long_matrix(wide: DataFrame) -> DataFrame:
    """One numeric row per (attacker, defender); unreadable or missing cells are neutral."""
    return kept_cells(wide).select("attacker", "defender", fx.multiplier(F.col("raw")).alias("multiplier"))


def cell_readings(wide: DataFrame) -> DataFrame:
    """Every distinct raw cell text (null included) with how it is read and how often it occurs."""
    counts = cells(wide).groupBy("raw").agg(F.count(F.lit(1)).alias("n_cells"))
    return counts.select(
        "raw",
        fx.parsed_multiplier(F.col("raw")).alias("parsed"),
        fx.multiplier(F.col("raw")).alias("multiplier"),
        "n_cells",
    )


def axis_mismatch(wide: DataFrame) -> DataFrame:
    """Categories on one axis only, and kept cells that hold text but no readable number."""
    columns = [c for c in wide.columns if c != KEY]
    keys = wide.select(F.col(KEY).alias("attacker")).distinct()
    row_only = keys.filter(~F.col("attacker").isin(*columns)).select(
        F.lit("row_only").alias("kind"),
        "attacker",
        F.lit(None).cast("string").alias("defender"),
        F.lit(None).cast("string").alias("raw"),
    )
    column_names = wide.sparkSession.createDataFrame([(c,) for c in columns], "defender string")
    column_only = column_names.join(keys.withColumnRenamed("attacker", "defender"), "defender", "left_anti").select(
        F.lit("column_only").alias("kind"),
        F.lit(None).cast("string").alias("attacker"),
        "defender",
        F.lit(None).cast("string").alias("raw"),
    )
    bad = kept_cells(wide).filter(
        F.col("raw").isNotNull() & (F.trim("raw") != "") & fx.parsed_multiplier(F.col("raw")).isNull()
    ).select(F.lit("bad_cell").alias("kind"), "attacker", "defender", "raw")
    return row_only.unionByName(column_only).unionByName(bad)


def best_attackers(matrix: DataFrame, k: int = ATTACKERS_PER_THREAT) -> DataFrame:
    """The k attackers with the highest multiplier against each defender, by name on ties."""
    w = Window.partitionBy("defender").orderBy(F.desc("multiplier"), F.asc("attacker"))
    ranked = matrix.withColumn("attacker_rank", F.row_number().over(w).cast("bigint"))
    return ranked.filter(F.col("attacker_rank") <= k).select("defender", "attacker_rank", "attacker", "multiplier")


def effectiveness_summary(matrix: DataFrame) -> DataFrame:
    """Per category: defenders it beats, is resisted by or cannot touch; how exposed it is."""
    m = F.col("multiplier")
    both = matrix.select(
        F.explode(
            F.array(
                F.struct(F.col("attacker").alias("category"), F.lit(True).alias("as_attacker"), m.alias("m")),
                F.struct(F.col("defender").alias("category"), F.lit(False).alias("as_attacker"), m.alias("m")),
            )
        ).alias("r")
    ).select("r.*")
    a, x = F.col("as_attacker"), F.col("m")
    return both.groupBy("category").agg(
        F.count(F.when(a & (x > 1), True)).alias("atk_strong"),
        F.count(F.when(a & (x > 0) & (x < 1), True)).alias("atk_weak"),
        F.count(F.when(a & (x == 0), True)).alias("atk_none"),
        F.count(F.when(~a & (x > 1), True)).alias("def_weak"),
        F.count(F.when(~a & (x > 0) & (x < 1), True)).alias("def_resist"),
        F.count(F.when(~a & (x == 0), True)).alias("def_immune"),
    )
