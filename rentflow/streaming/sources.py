"""Streaming reads of the request feeds with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from rentflow.sources.schemas import SCHEMAS
from rentflow.sources.sinks import filesystem
from rentflow.sources.tables import table_path


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` under ``root`` as a stream of Parquet files in arrival order.

    A table stored as a folder streams each new file as it lands; a table stored as
    one file is read as a one-file stream.
    """
    path = table_path(root, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    fs, hpath = filesystem(spark, path)
    if fs.exists(hpath) and not fs.getFileStatus(hpath).isDirectory():
        parent, base = os.path.split(path.rstrip("/"))
        return reader.option("basePath", parent).parquet(f"{parent}/{base[:-1]}[{base[-1]}]")
    return reader.parquet(path)
