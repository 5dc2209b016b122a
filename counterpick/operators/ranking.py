"""Ranks that stay distributed when one group holds a large share of the rows.

`row_number().over(Window.partitionBy(g).orderBy(o))` sends every row of a
group to one task. That is fine for small groups (categories of a context,
the top few rows of a group), but a cohort's members or a context's
candidates grow with the data. `rank_within` numbers such groups with a
range-partitioned sort instead:

1. range-partition and sort by (group, order): a large group is spread over
   many partitions, each holding one contiguous run of it;
2. give each row its position inside its partition;
3. count rows per (partition, group), a table of at most
   partitions + groups rows, and prefix-sum it across partitions;
4. rank = rows of the group in earlier partitions + position in this one.

The sorted rows are checkpointed to the session's reliable checkpoint folder
first, so step 3 and step 4 see the very same partitions even if an
executor is lost and a stage is recomputed.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from counterpick.sources.tables import workspace

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def rank_within(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column],
    name: str,
) -> DataFrame:
    """Add `name`, the 1-based row number of each row inside its group in `order`.

    `order` must make a total order inside a group for the result to be
    deterministic; ties are numbered in an arbitrary but consistent way.
    """
    workspace(df.sparkSession)  # the checkpoint below needs the shared folder
    keys = [F.col(c) for c in group_cols]
    # Range partitioning samples its input in a job of its own; keep the input
    # so that the sample and the sort read it instead of recomputing its plan.
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    sorted_rows = (
        kept.repartitionByRange(*keys, *order)
        .sortWithinPartitions(*keys, *order)
        .withColumn("_row_id", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    kept.unpersist()
    part = F.shiftright(F.col("_row_id"), _LOCAL_BITS)
    local = F.col("_row_id").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    sorted_rows = sorted_rows.withColumn("_part", part).withColumn("_local", local)

    spans = sorted_rows.groupBy("_part", *group_cols).agg(
        F.min("_local").alias("_first_local"), F.count(F.lit(1)).alias("_n")
    )
    earlier = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    spans = spans.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))

    # Group keys may be null (a null game is a group of its own): join null-safe.
    spans = spans.select(
        F.col("_part").alias("_s_part"),
        *[F.col(c).alias(f"_s_{i}") for i, c in enumerate(group_cols)],
        "_first_local",
        "_before",
    )
    cond = F.col("_part") == F.col("_s_part")
    for i, c in enumerate(group_cols):
        cond = cond & sorted_rows[c].eqNullSafe(F.col(f"_s_{i}"))
    joined = sorted_rows.join(spans, on=cond, how="inner").drop(
        "_s_part", *[f"_s_{i}" for i in range(len(group_cols))]
    )
    ranked = joined.withColumn(
        name, (F.col("_before") + F.col("_local") - F.col("_first_local") + 1).cast("bigint")
    )
    return ranked.drop("_row_id", "_part", "_local", "_first_local", "_before")


def top_rows(df: DataFrame, group_cols: list[str], order: list[Column], k: int, name: str) -> DataFrame:
    """The first `k` rows of each group in `order`, numbered from 1.

    Spark plans this as a window group limit: each map task keeps only its
    first k rows per group before the shuffle, so a large group costs k rows
    per task, not all of its rows.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("bigint")).filter(F.col(name) <= k)
