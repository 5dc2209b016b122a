"""Answer requests continuously as they land, exactly once per request_id.

New request files in a landing folder are read as a stream. Each
micro-batch folds retried copies within the batch, drops request ids the
answers table already holds (copies that arrived in an earlier batch, or a
batch replayed after a failure), answers the rest with the batch recommender
over the clean tables, and appends the answers. The append commits
atomically, and the anti-join makes a replayed batch a no-op, so stops,
restarts and lost executors neither lose nor repeat an answer.

Answers are filed by the day of asking. Copies of a request were asked on the
same day, so a batch reads only the answers of its own days, however long the
history is.

The clean catalog, roster counts, matrix and membership are stored when the
stream starts for the first time, and so are the catalog of each cohort and its
offered starters; every batch and every restart reads them back.
The teams of games are stored beside them when a game is first asked for, so
that later batches pick teams only for games that are new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, DateType, StringType, StructField, StructType

from counterpick import functions as fx
from counterpick.operators import cohorts, requests
from counterpick.plans.recommender import Recommender
from counterpick.sources import schemas
from counterpick.sources.tables import RawTables, complete_folders, kept, table_exists


def request_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Request files of a landing folder as a stream, oldest files first."""
    return (
        spark.readStream.schema(schemas.TEAM_REQUESTS)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )


def answer_batch(recommender: Recommender, batch: DataFrame, output_path: str, teams_path: str) -> None:
    """Answer the requests of one batch that the answers table does not hold yet."""
    spark = batch.sparkSession
    fresh = requests.dedupe(batch).drop("copies")
    day = fx.utc_date(F.col("requested_at"))
    if table_exists(spark, output_path):
        days = [row["day"] for row in batch.select(day.alias("day")).distinct().collect()]  # a batch spans few days
        done = spark.read.schema(_answer_schema()).parquet(output_path).filter(F.col("day").isin(days)).select("request_id")
        fresh = fresh.join(done, "request_id", "left_anti")
    # Teams need the scenarios only. Their few states are written, so that joins know their size and leave requests in place.
    p = recommender.for_requests(kept(cohorts.scenarios(batch))).with_game_teams(teams_path)
    answers = requests.answers(fresh, kept(p.scenario_states))
    answers.withColumn("day", day).write.mode("append").partitionBy("day").parquet(output_path)


def _answer_schema() -> StructType:
    base = {f.name: f for f in schemas.TEAM_REQUESTS.fields}
    return StructType(
        [base["request_id"], base["session_id"], base["requested_at"], base["game"], base["starter_name"],
         StructField("status", StringType(), True), StructField("names", ArrayType(StringType(), True), True),
         StructField("day", DateType(), True)]
    )


def start_serving(
    spark: SparkSession,
    source_dir: str,
    landing_dir: str,
    output_path: str,
    checkpoint_path: str,
    tables_root: str,
    available_now: bool = True,
    files_per_batch: int = 1,
) -> StreamingQuery:
    """Start the serving stream; `tables_root` holds the clean tables it answers from, or receives them."""
    if not complete_folders(spark, f"{tables_root}/together"):
        Recommender(RawTables(spark, source_dir)).materialized(tables_root)
    version = complete_folders(spark, f"{tables_root}/together")[-1]
    folder = version.replace("=", "-")
    recommender = Recommender.from_store(spark, source_dir, tables_root, version).with_scope(f"{tables_root}/scope/{folder}")
    teams_path = f"{tables_root}/game_teams/{folder}"
    writer = (
        request_stream(spark, landing_dir, files_per_batch)
        .writeStream.foreachBatch(lambda batch, _id: answer_batch(recommender, batch, output_path, teams_path))
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def served(spark: SparkSession, output_path: str) -> DataFrame:
    """The answers written so far."""
    return spark.read.schema(_answer_schema()).parquet(output_path).drop("day")
