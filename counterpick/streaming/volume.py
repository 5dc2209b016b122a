"""Hourly request counts as a stream that closes each hour after an allowance.

A request belongs to the UTC hour that contains `requested_at`. It counts
only if it arrived (`received_at`) before that hour's end plus the
allowance; later ones go to a late-rows table instead. Requests land in
arrival order, so the event-time watermark (latest `requested_at` seen minus
the allowance) never passes an hour while a request that still counts for
it can arrive: such a request arrives before the hour's end plus the
allowance, and everything seen earlier was asked even earlier. A client whose
clock runs ahead must not close hours, so requests dated after their own
arrival count but do not move the watermark.

Counting is native streaming aggregation in append mode: the first
aggregation folds retried copies into one row per (hour, game,
request_id), the second counts requests per (hour, game). State is keyed
and partitioned by those keys, so no hour or game is gathered in one place,
and each closed hour is written exactly once by the file sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from counterpick.sources.tables import table_exists

WINDOW = "1 hour"
ALLOWANCE = "2 hours"


def _with_window(stream: DataFrame) -> DataFrame:
    w = stream.withColumn("window", F.window("requested_at", WINDOW))
    deadline = F.col("window.end") + F.expr(f"INTERVAL {ALLOWANCE}")
    return w.withColumn("on_time", F.col("received_at") < deadline)


def _with_arrival_watermark(stream: DataFrame) -> DataFrame:
    """All dated rows; event time follows only those that were asked before they arrived.

    The lower of the two watermarks holds for the whole query. The second one sees every row, so it is never
    the lower one and never holds hours open.
    """
    past = stream.filter("requested_at <= received_at").withWatermark("requested_at", ALLOWANCE)
    ahead = stream.withWatermark("requested_at", ALLOWANCE).filter("requested_at > received_at")
    return past.unionByName(ahead)


def hourly_counts(stream: DataFrame) -> DataFrame:
    """Closed (hour, game) windows with their number of distinct on-time requests."""
    rows = _with_window(_with_arrival_watermark(stream)).filter("on_time")
    per_request = rows.groupBy("window", "game", "request_id").agg(F.count(F.lit(1)).alias("copies"))
    counts = per_request.groupBy("window", "game").agg(F.count(F.lit(1)).alias("n_requests"))
    return counts.select(F.col("window.start").alias("window_start"), "game", "n_requests")


def _append_late(batch: DataFrame, late_path: str) -> None:
    spark = batch.sparkSession
    late = batch.dropDuplicates(["request_id"])
    if table_exists(spark, late_path):
        late = late.join(spark.read.parquet(late_path).select("request_id"), "request_id", "left_anti")
    late.write.mode("append").parquet(late_path)


def start_hourly_counts(
    spark: SparkSession,
    stream: DataFrame,
    output_path: str,
    late_path: str,
    checkpoint_root: str,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Start the counting stream and the late-rows stream over the same request stream."""
    counts = (
        hourly_counts(stream)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", output_path)
        .option("checkpointLocation", f"{checkpoint_root}/counts")
    )
    late_rows = _with_window(stream).filter(~F.col("on_time")).drop("window", "on_time")
    late = late_rows.writeStream.foreachBatch(lambda b, _id: _append_late(b, late_path)).option(
        "checkpointLocation", f"{checkpoint_root}/late"
    )
    if available_now:
        counts, late = counts.trigger(availableNow=True), late.trigger(availableNow=True)
    return [counts.start(), late.start()]
