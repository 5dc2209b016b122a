"""Traffic over time: bursts of requests, and distinct sessions of any range of days from daily summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from counterpick import functions as fx

BASELINE_HOURS = 168
BURST_FACTOR = 3
#: 2^17 registers: a relative standard error of 0.3%, so that even the worst of many ranges stays within 2%.
SKETCH_BITS = 17


def _median_with_zeros(counts: Column, n: int) -> Column:
    """The median of `n` (even) values, of which all but the positive `counts` are zero."""
    ordered = F.array_sort(counts)
    zeros = F.lit(n) - F.size(counts)

    def at(place: int) -> Column:
        return F.when(zeros >= place, 0).otherwise(F.get(ordered, F.lit(place - 1) - zeros))

    return (at(n // 2) + at(n // 2 + 1)) / 2.0


def request_bursts(requests: DataFrame) -> DataFrame:
    """Hours in which a game was asked for more than three times as often as usual.

    Usual is the median of the 168 hours before, those without requests included, and at least one request an hour. They
    are not filled in as rows: a window over the hours with requests knows how many of the 168 are missing. Requests are
    counted by hour first, so that the busiest game has as many rows as the log has hours.
    """
    hour = F.floor(F.unix_seconds("requested_at") / 3600)
    hourly = requests.select("request_id", "game", hour.alias("at")).distinct().groupBy("game", "at").agg(
        F.count(F.lit(1)).alias("n_requests"))
    by_game = Window.partitionBy("game").orderBy("at")
    earlier = F.collect_list("n_requests").over(by_game.rangeBetween(-BASELINE_HOURS, -1))
    first = F.min("at").over(by_game.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    judged = hourly.select("game", "at", "n_requests", first.alias("first"), earlier.alias("earlier")).filter(
        F.col("at") - F.col("first") >= BASELINE_HOURS).withColumn("baseline", _median_with_zeros(F.col("earlier"), BASELINE_HOURS))
    return judged.filter(F.col("n_requests") > BURST_FACTOR * F.greatest("baseline", F.lit(1.0))).select(
        "game", F.timestamp_seconds(F.col("at") * 3600).alias("hour"), "n_requests", "baseline")


def daily_sessions(requests: DataFrame) -> DataFrame:
    """(day, sketch): a summary of the sessions of each UTC day of asking, which can be merged with others."""
    return requests.groupBy(fx.utc_date(F.col("requested_at")).alias("day")).agg(
        F.hll_sketch_agg("session_id", F.lit(SKETCH_BITS)).alias("sketch"))


def sessions_by_range(daily: DataFrame) -> DataFrame:
    """Distinct sessions of every range of days, from the daily summaries alone.

    All ranges with one first day are answered in one pass over the days from there on: each day is merged into what the
    days before it gave.
    """
    firsts = daily.select(F.col("day").alias("first_day"))
    ranges = firsts.join(daily, F.col("first_day") <= F.col("day"))
    so_far = Window.partitionBy("first_day").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return ranges.select("first_day", F.col("day").alias("last_day"),
                         F.hll_sketch_estimate(F.hll_union_agg("sketch").over(so_far)).alias("est_sessions"))
