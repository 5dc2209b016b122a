"""Follow visits as they happen: a visit ends after 30 idle minutes and is then written once.

Requests land in the order of their arrival. One that arrived two hours or more after it was asked is set aside as late. So
when a batch has ended, every request still to come was asked later than two hours before the newest arrival, and visits
that were idle by then are complete. Only requests of visits that are still open are kept for the next batch; what a batch
reads doesn't grow with the log.

A retried copy either belongs to an open visit, where its id is known, or was asked before the time up to which the last
batch looked, and is left out. Each batch writes folders of its own, so a batch that runs again after a failure replaces what
it wrote before. When a log ends, `finish` closes the visits that are still open.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from counterpick.sources.tables import complete_folders, kept

IDLE_SECONDS = 30 * 60
ALLOWANCE_SECONDS = 2 * 3600
_MICROS = 1_000_000
OPEN = "session_id bigint, request_id bigint, asked bigint, game string"
VISITS = "session_id bigint, started_at timestamp, ended_at timestamp, n_requests bigint, n_games bigint"
CLOCK = "looked_until bigint"


def _slot(asked: Column) -> Column:
    return F.floor(asked / (IDLE_SECONDS * _MICROS))


def visit_slots(requests: DataFrame) -> DataFrame:
    """Distinct requests folded by session and half hour, with the number of the visit that each half hour belongs to.

    Requests of one half hour always belong to one visit, so a busy session is folded before it is sorted.
    """
    slots = requests.groupBy("session_id", _slot(F.col("asked")).alias("slot")).agg(
        F.min("asked").alias("first"), F.max("asked").alias("last"), F.count(F.lit(1)).alias("n"), F.collect_set("game").alias("games"))
    in_order = Window.partitionBy("session_id").orderBy("slot")
    begins = F.coalesce(F.col("first") - F.lag("last").over(in_order) > IDLE_SECONDS * _MICROS, F.lit(True))
    return slots.withColumn("begins", begins.cast("int")).withColumn("visit", F.sum("begins").over(in_order))


def visits(slots: DataFrame) -> DataFrame:
    """One row per visit, with the micros of its last request as `last`."""
    return slots.groupBy("session_id", "visit").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n_requests"),
        F.size(F.array_distinct(F.flatten(F.collect_list("games")))).cast("bigint").alias("n_games"))


def still_open(requests: DataFrame, found: DataFrame) -> DataFrame:
    """The requests whose visit is open in `found`.

    Visits that follow an open one are open too, so these are all requests since any open visit of their session began.
    The open visits are written, so that the join knows their size and leaves the requests in place when they are few.
    """
    begun = kept(found.filter("is_open").select("session_id", "first")).withColumnRenamed("session_id", "visitor")
    return requests.join(begun, (F.col("session_id") == F.col("visitor")) & (F.col("asked") >= F.col("first")), "left_semi")


def _shown(found: DataFrame) -> DataFrame:
    return found.select("session_id", F.timestamp_micros("first").alias("started_at"), F.timestamp_micros("last").alias("ended_at"),
                        "n_requests", "n_games")


def _before(spark: SparkSession, root: str, name: str, batch_id: int, schema: str) -> DataFrame:
    """What the batch before left behind."""
    if batch_id == 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root}/{name}/{batch_id - 1}")


def follow_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    """Add a batch's requests to the open visits and write those that are complete."""
    spark = batch.sparkSession
    asked, received = F.unix_micros("requested_at"), F.unix_micros("received_at")
    is_late = received - asked >= ALLOWANCE_SECONDS * _MICROS
    batch.filter(is_late).dropDuplicates(["request_id"]).write.mode("overwrite").parquet(f"{root}/late/{batch_id}")

    until_before = _before(spark, root, "clock", batch_id, CLOCK).agg(F.max("looked_until")).first()[0]
    newest = batch.agg(F.max(received)).first()[0]
    known = [t for t in (until_before, newest and newest - ALLOWANCE_SECONDS * _MICROS) if t is not None]
    until = max(known, default=None)

    fresh = batch.filter(~is_late).select("session_id", "request_id", asked.alias("asked"), "game")
    if until_before is not None:
        fresh = fresh.filter(F.col("asked") > until_before)
    requests = kept(_before(spark, root, "open", batch_id, OPEN).unionByName(fresh).distinct())

    found = visits(visit_slots(requests)).withColumn("is_open", F.col("last") + IDLE_SECONDS * _MICROS >= F.lit(until))
    _shown(found.filter("not is_open")).write.mode("overwrite").parquet(f"{root}/visits/{batch_id}")
    still_open(requests, found).write.mode("overwrite").parquet(f"{root}/open/{batch_id}")
    spark.createDataFrame([(until,)], CLOCK).coalesce(1).write.mode("overwrite").parquet(f"{root}/clock/{batch_id}")


def start_following(stream: DataFrame, root: str, checkpoint_path: str, available_now: bool = True) -> StreamingQuery:
    """Follow the requests of `stream`; visits, late requests and what is still open are written under `root`."""
    writer = stream.writeStream.foreachBatch(lambda batch, batch_id: follow_batch(batch, batch_id, root)).option(
        "checkpointLocation", checkpoint_path)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def finish(spark: SparkSession, root: str) -> DataFrame:
    """All visits of a log that has ended; those still open after the last batch are written as closed."""
    last = max((int(batch) for batch in complete_folders(spark, f"{root}/clock")), default=None)
    if last is not None:
        still_open = spark.read.schema(OPEN).parquet(f"{root}/open/{last}")
        _shown(visits(visit_slots(still_open))).write.mode("overwrite").parquet(f"{root}/visits/last")
    return written(spark, root)


def written(spark: SparkSession, root: str) -> DataFrame:
    """The visits written so far."""
    if not complete_folders(spark, f"{root}/visits"):
        return spark.createDataFrame([], VISITS)
    return spark.read.schema(VISITS).parquet(f"{root}/visits/*")


def late_requests(spark: SparkSession, root: str) -> DataFrame:
    """Requests beyond the allowance, one row each however often they were delivered."""
    return spark.read.parquet(f"{root}/late/*").distinct()
