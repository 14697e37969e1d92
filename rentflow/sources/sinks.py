"""Writing job outputs so that readers only ever see complete results.

All tables of one run go to a new folder named by a sortable run id, and a marker is
written there last.  Readers take the newest folder with a marker, so they see either
every table of a run or none, and a rerun replaces what they see; nothing already on
storage is overwritten or removed.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from rentflow.session import work_dir

SUCCESS = "_SUCCESS"


def new_run(out: str) -> str:
    """A new run folder under ``out``, named by UTC time to the microsecond and a random suffix."""
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{out.rstrip('/')}/run={now}-{uuid.uuid4().hex[:8]}"


def filesystem(spark: SparkSession, path: str):
    """Hadoop file system and path object for ``path`` (local, HDFS or object store alike)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = filesystem(spark, path)
    return bool(fs.exists(hpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` (empty if it does not exist)."""
    fs, hpath = filesystem(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath) if s.isDirectory())


def write_table(df: DataFrame, run: str, name: str) -> DataFrame:
    """Write ``df`` as table ``name`` of a run and return it as read from there."""
    target = f"{run}/{name}"
    df.write.mode("errorifexists").option("compression", "zstd").parquet(target)
    return df.sparkSession.read.schema(df.schema).parquet(target)


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared work folder, compressed by column, and read back.

    Spark estimates the size of what follows from the files.  After ``checkpoint()`` it keeps
    the estimate of the plan, which every join multiplies, so in a loop it grows with each round.
    """
    path = f"{work_dir(df.sparkSession, purpose)}/rows.parquet"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def finish_run(spark: SparkSession, run: str) -> None:
    """Mark a run as complete, which makes all its tables current at once."""
    fs, marker = filesystem(spark, f"{run}/{SUCCESS}")
    fs.create(marker, False).close()


def latest_run(spark: SparkSession, out: str, name: str) -> str | None:
    """Folder of the newest complete run under ``out`` that wrote table ``name``, if any."""
    for child in reversed(list_children(spark, out)):
        run = f"{out.rstrip('/')}/{child}"
        if child.startswith("run=") and path_exists(spark, f"{run}/{SUCCESS}") and path_exists(spark, f"{run}/{name}"):
            return run
    return None


def read_latest(spark: SparkSession, out: str, name: str) -> DataFrame:
    """The current version of table ``name`` under ``out``."""
    run = latest_run(spark, out, name)
    if run is None:
        raise FileNotFoundError(f"no complete run of {name} under {out}")
    return spark.read.parquet(f"{run}/{name}")
