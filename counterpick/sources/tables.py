"""Scans of the raw input tables and the table sink.

Raw tables are Parquet files (or folders) named after the table inside one
input folder. Each is scanned with its declared schema; Catalyst then prunes
columns and pushes filters into the scan for every job built on top.
"""

from __future__ import annotations

import hashlib
import tempfile
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from counterpick.sources import schemas


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Scan one raw table with its declared schema."""
    path = table_path(source_dir, name)
    if name == "type_chart":
        # The header names the defending categories; read it from the file
        # footer (no data scan) and declare every column as text.
        header = spark.read.parquet(path).columns
        return spark.read.schema(schemas.type_chart_schema(header)).parquet(path)
    return spark.read.schema(schemas.RAW_SCHEMAS[name]).parquet(path)


@dataclass
class RawTables:
    """Lazy handles on every raw input of one input folder."""

    spark: SparkSession
    source_dir: str

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name in ("spark", "source_dir"):
            raise AttributeError(name)
        return read_raw(self.spark, self.source_dir, name)


def workspace(spark: SparkSession) -> str:
    """The shared folder for written tables: the session's checkpoint folder.

    On a cluster this is the reliable shared storage named by
    `spark.checkpoint.dir`, and a job without it fails rather than fall back
    to a machine-local folder. Only a local-mode session, whose one machine
    is all the storage there is, gets a fresh temporary folder.
    """
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder:
            spark.sparkContext.setCheckpointDir(folder)
            folder = spark.sparkContext.getCheckpointDir()
    if not folder and spark.sparkContext.master.startswith("local"):
        # A local session has no cluster storage: its own machine is the shared folder.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="counterpick-"))
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir to a shared folder "
            "so that tables and checkpoints survive lost executors"
        )
    return folder.rstrip("/")


def qualified(spark: SparkSession, path: str) -> str:
    """The full name of `path` with its file system, the same from every working directory unless it is relative."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hadoop_path).toString()


def store_root(spark: SparkSession, source_dir: str) -> str:
    """Folder of the named tables of one input folder, the same in every session.

    Each session has a checkpoint folder of its own inside the configured one; named tables go beside those
    folders, so that later sessions find and replace them.
    """
    shared = spark.conf.get("spark.checkpoint.dir", None) or workspace(spark).rsplit("/", 1)[0]
    tag = hashlib.sha1(qualified(spark, source_dir).encode()).hexdigest()[:12]
    return f"{shared.rstrip('/')}/counterpick-tables/{tag}"


def write_version(df: DataFrame, path: str) -> str:
    """Write `df` as the next version of the named table at `path` and return the folder of that version."""
    version = f"{path}/version={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(version)
    return version


def store_table(df: DataFrame, path: str) -> DataFrame:
    """Make `df` the current version of the named table at `path` and return a scan of that version.

    The version before stays until its replacement is complete, and beyond: running readers keep their files,
    and whoever owns the folder decides when old versions go.
    """
    return df.sparkSession.read.schema(df.schema).parquet(write_version(df, path))


def publish_together(spark: SparkSession, versions: dict[str, str], root: str) -> None:
    """Make complete versions of several named tables under `root` current at one moment.

    They are listed in a table of its own, written in one piece; `stored_together` reads only what it lists.
    """
    listed = spark.createDataFrame(list(versions.items()), "name string, version string")
    store_table(listed.coalesce(1), f"{root}/together")


def stored_together(spark: SparkSession, root: str, version: str | None = None) -> dict[str, DataFrame]:
    """The tables that were published together under `root`, last or as the folder `version` of that list, by name."""
    table = spark.read.parquet(f"{root}/together/{version}") if version else stored_table(spark, f"{root}/together")
    listed = table.collect()  # one row per named table
    return {row["name"]: spark.read.parquet(row["version"]) for row in listed}


def complete_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in `path` that hold a completely written table, in order."""
    markers = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/*/_SUCCESS")
    fs = markers.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(found.getPath().getParent().getName() for found in fs.globStatus(markers) or [])


def stored_table(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete version of the named table at `path`."""
    versions = [name for name in complete_folders(spark, path) if name.startswith("version=")]
    if not versions:
        raise FileNotFoundError(f"no table has been stored at {path}")
    return spark.read.parquet(f"{path}/{versions[-1]}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when `path` exists on its file system (local, HDFS or an object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when `path` holds a written table (its success marker is present)."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def kept(df: DataFrame) -> DataFrame:
    """Write `df` as Parquet to a fresh folder of the shared workspace and continue from it.

    A stage read by several branches of a plan is otherwise recomputed in
    each of them: Catalyst pushes different filters and projections into
    every branch, so the branches stop being identical and their shuffles
    cannot be shared. A written Parquet copy keeps file-size statistics (so
    small stages are still broadcast) and columnar reads, and each copy has
    a folder of its own, so no earlier result is ever overwritten.
    """
    path = f"{workspace(df.sparkSession)}/stages/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
