"""Mix sources to target weights by weighted fair queueing.

Every document waits in its source's queue in a shuffled, repeatable order. Its virtual finish time is the
number of source words served up to and including it, divided by the source's target. Serving documents of all
queues by finish time interleaves the sources in proportion to their targets, and the mix ends where the total
budget is spent. A source may be served several times over, up to `max_repeat`.

No queue is ever held by one task: the order within a source is cut into slices of the shuffle key, and running
totals are sums inside a slice plus the offset of the slices before it. Finish times are cut into ranges the same
way, so that only the range that holds the end of the budget is looked at row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from counterpick.llm.text import stored

WEIGHTS = (5, 2, 1)
BUDGET = 1.5
MAX_REPEAT = 2
#: Slices of a source's queue and ranges of finish times: each holds about this share of the rows.
SLICE_BITS = 12


def source_targets(sizes: DataFrame, weights=WEIGHTS, budget: float = BUDGET, max_repeat: int = MAX_REPEAT) -> DataFrame:
    """The words that each source contributes; `sizes` has (source, source_size), one row per source.

    Sources in code point order, null last, take the weights in turn and share `budget` times all words. A
    target stops at `max_repeat` times its source's size and the others share the excess by weight: sorted by
    cap per weight, the capped sources come first, and the rest split what those leave. Columns: source,
    source_size, target.
    """
    in_turn = Window.orderBy(F.col("source").asc_nulls_last())
    by_ratio = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_ratio.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everyone = Window.partitionBy()
    turn = (F.row_number().over(in_turn) - 1) % len(weights)
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), turn)
    return (
        sizes.select("source", "source_size", weight.alias("weight"))
        .withColumn("cap", F.col("source_size") * float(max_repeat))
        .withColumn("ratio", F.col("cap") / F.col("weight"))
        .withColumn("budget", F.sum("source_size").over(everyone) * float(budget))
        .withColumn("level", (F.col("budget") - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
                    / F.sum("weight").over(onward))
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("ratio"), F.col("level"))).over(everyone))
        .select("source", "source_size",
                F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))).alias("target"))
    )


def _slice(key: Column) -> Column:
    return F.shiftright(key, 64 - SLICE_BITS)


def _range(finish: Column) -> Column:
    """A number that never falls as finish times grow; about half the ranges lie below time 1, where mixes end."""
    return F.floor(finish / (finish + 1) * (1 << SLICE_BITS)).cast("int")


def queued(rows: DataFrame, size: str, source: str, key: list[str], weights=WEIGHTS, budget: float = BUDGET,
           max_repeat: int = MAX_REPEAT, seed: int = 17, ties: list[str] | None = None) -> DataFrame:
    """Each row with its place in the mix.

    `key` names columns that tell rows apart; rows with equal keys share a shuffle position, where they are ordered by size
    and then by a hash of the columns `ties`. Null or zero sizes cost nothing and are served with their neighbours. Columns: row (all given
    columns as a struct, so no name can clash), size, source, source_size, target, lap, first_finish, taken_times.
    """
    size_of = F.coalesce(F.col(size).cast("long"), F.lit(0).cast("long"))
    base = rows.select(F.struct("*").alias("row"), size_of.alias("size"), F.col(source).alias("source"),
                       F.xxhash64(F.lit(seed), *key).alias("place"), F.xxhash64(*(ties or key)).alias("tie"))
    # Totals and the end of the mix need only sizes, which are counted once.
    thin = stored(base.drop("row"), "queue")
    sums = thin.groupBy("source", _slice(F.col("place")).alias("slice")).agg(F.sum("size").alias("slice_size"))
    targets = source_targets(sums.groupBy("source").agg(F.sum("slice_size").alias("source_size")),
                             weights, budget, max_repeat)
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        sums.withColumn("offset", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)))
        .join(targets.withColumnRenamed("source", "of_source"), F.col("source").eqNullSafe(F.col("of_source")))
        .select(F.col("source").alias("of_source"), F.col("slice").alias("of_slice"), "offset", "source_size", "target")
    )
    served = Window.partitionBy("source", "slice").orderBy("place", "size", "tie").rowsBetween(Window.unboundedPreceding, 0)

    def timed(entries: DataFrame) -> DataFrame:
        finish = (F.col("offset") + F.col("served")) / F.col("target")
        return (
            entries.withColumn("slice", _slice(F.col("place")))
            .withColumn("served", F.sum("size").over(served))
            .join(offsets, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("slice") == F.col("of_slice")))
            .withColumn("lap", F.when(F.col("target") > 0, F.col("source_size") / F.col("target")).otherwise(0.0))
            .withColumn("first_finish", F.when(F.col("target") > 0, finish).otherwise(0.0))
            .drop("place", "tie", "slice", "served", "offset", "of_source", "of_slice")
        )

    end = _last_finish(timed(thin), budget, max_repeat)
    laps = [F.when(F.col("first_finish") + F.col("lap") * i <= F.lit(end), 1).otherwise(0) for i in range(max_repeat)]
    return timed(base).withColumn("taken_times", sum(laps[1:], laps[0]))


def _last_finish(timed: DataFrame, budget: float, max_repeat: int) -> float:
    """The latest finish time up to which all served words fit the total budget."""
    entries = timed.select("size", F.explode(F.array(*[F.col("first_finish") + F.col("lap") * i
                                                       for i in range(max_repeat)])).alias("finish"))
    by_range = entries.groupBy(_range(F.col("finish")).alias("range")).agg(F.sum("size").alias("range_size"))
    so_far = Window.orderBy("range")
    cut = (
        by_range.withColumn("through", F.sum("range_size").over(so_far))
        .withColumn("spend", F.sum("range_size").over(Window.partitionBy()) * (budget / max_repeat))
        .filter(F.col("through") > F.col("spend")).orderBy("range").limit(1).collect()
    )
    if not cut:
        return float("inf")
    here = cut[0]
    peers = Window.orderBy("finish").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    times = (entries.filter(_range(F.col("finish")) == here["range"])
             .groupBy("finish").agg(F.sum("size").alias("size"))
             .withColumn("total", F.sum("size").over(peers) + F.lit(here["through"] - here["range_size"])))
    fits = times.filter(F.col("total") <= F.lit(here["spend"])).agg(F.max("finish")).first()[0]
    if fits is not None:
        return fits
    # Nothing of this range fits: the mix ends just before its first document.
    first = times.agg(F.min("finish")).first()[0]
    return first - abs(first) * 1e-15 - 5e-324


def mix(docs: DataFrame, size: Column, source: str = "source", key: str = "doc_id", **settings) -> DataFrame:
    """The mixed rows themselves, in the order of service; a row that is served twice appears twice.

    Sorted by finish time through range partitions, so each output file is one stretch of the mix. Rows without
    words are left out, as they add nothing to it.
    """
    hashed = [name for name, kind in docs.dtypes if "map<" not in kind and "variant" not in kind]
    queue = queued(docs.select(F.struct("*").alias("doc"), size.alias("n"), F.col(source).alias("s"), F.col(key).alias("k"),
                               F.xxhash64(*hashed).alias("t")), "n", "s", ["k"], ties=["t"], **settings)
    times = F.transform(F.sequence(F.lit(0), F.col("taken_times") - 1), lambda i: F.col("first_finish") + F.col("lap") * i)
    return (
        queue.filter((F.col("taken_times") > 0) & (F.col("size") > 0))
        .select("row.doc", F.explode(times).alias("finish"))
        .repartitionByRange("finish", F.col("doc")[key]).sortWithinPartitions("finish", F.col("doc")[key])
        .select("doc.*")
    )
