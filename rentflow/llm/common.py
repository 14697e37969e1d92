"""Helpers shared by the operators: reading, writing once, and the held-out split."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentflow.session import work_dir

HELD_OUT_FOLDS = 5


def table(spark: SparkSession, path: str, name: str, *columns: str) -> DataFrame:
    """The named columns of the Parquet table ``name`` under ``path``."""
    return spark.read.parquet(f"{path}/{name}.parquet").select(*columns)


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Later steps start from the files, so they neither repeat the work nor depend
    on an executor that may be lost.
    """
    path = f"{work_dir(df.sparkSession, purpose)}/rows.parquet"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def held_out(key: str = "doc_id") -> Column:
    """True for the fifth of all documents that no model may learn from.

    A document without an id is never held out.
    """
    return F.coalesce(F.crc32(F.col(key).cast("string")) % HELD_OUT_FOLDS == 0, F.lit(False))


def drawn(df: DataFrame, key: str, size: int) -> tuple[DataFrame, int]:
    """About ``size`` rows of ``df``, or all if fewer, and the step: one key in that many is drawn.

    Drawn evenly by a hash of ``key``, so reruns agree.
    """
    step = -(-df.count() // size) or 1
    return df.where(F.pmod(F.xxhash64(key), F.lit(step)) == 0), step
