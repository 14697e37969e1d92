"""A store of completed micro-batches: exactly-once effects on plain Parquet folders.

Each micro-batch writes its results to a new attempt folder
``<store>/batches/<batch id>-<attempt>`` and, last, a ``_DONE`` marker.  Readers use
only attempts with a marker, the first complete attempt of each batch id.  A batch
replayed after a restart finds its marker and writes nothing, so nothing is posted
twice; an attempt cut off before its marker is simply never read.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentflow.sources.sinks import SUCCESS, filesystem, list_children, path_exists

DONE = "_DONE"


class BatchStore:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._done: dict[int, str] = {}
        self._claimed = False

    @property
    def batches_dir(self) -> str:
        return f"{self.folder}/batches"

    def completed(self) -> dict[int, str]:
        """Batch id to the folder of its first complete attempt."""
        for child in list_children(self.spark, self.batches_dir):
            batch = int(child.partition("-")[0])
            folder = f"{self.batches_dir}/{child}"
            if batch not in self._done and path_exists(self.spark, f"{folder}/{DONE}/{SUCCESS}"):
                self._done[batch] = folder
        return self._done

    def claim(self, checkpoint: str) -> None:
        """Tie this folder to the stream of ``checkpoint``; refuse it if it belongs to another.

        Batch numbers start again with a new checkpoint, so the batches finished under
        another one say nothing about those to come.
        """
        if self._claimed:
            return
        stream = json.loads(self.spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]
        owner = list_children(self.spark, f"{self.folder}/stream")
        if not owner:
            fs, path = filesystem(self.spark, f"{self.folder}/stream/{stream}")
            fs.mkdirs(path)
        elif owner != [stream]:
            raise ValueError(f"{self.folder} holds the state of another checkpoint than {checkpoint}")
        self._claimed = True

    def is_done(self, batch_id: int) -> bool:
        return batch_id in self.completed()

    def new_attempt(self, batch_id: int) -> str:
        return f"{self.batches_dir}/{batch_id:012d}-{uuid.uuid4().hex[:12]}"

    def finish(self, attempt: str, batch_id: int) -> None:
        self.spark.range(1).select(F.lit(batch_id).cast("long").alias("batch_id")) \
            .write.mode("errorifexists").parquet(f"{attempt}/{DONE}")

    def read(self, part: str, schema: str, after: int | None = None) -> DataFrame:
        """Union of ``part`` over completed batches (those after batch ``after``), with ``batch_id``."""
        folders = [f"{folder}/{part}" for b, folder in sorted(self.completed().items())
                   if after is None or b > after]
        if not folders:
            return self.spark.createDataFrame([], schema).withColumn("batch_id", F.lit(None).cast("long"))
        batch = F.regexp_extract(F.col("_metadata.file_path"), r"/batches/(\d+)-", 1).cast("long")
        return self.spark.read.schema(schema).parquet(*folders).withColumn("batch_id", batch)

    def latest_with(self, part: str) -> tuple[int, str] | None:
        """The newest completed batch that wrote ``part``: its id and the folder of ``part``."""
        for batch_id, folder in sorted(self.completed().items(), reverse=True):
            if path_exists(self.spark, f"{folder}/{part}"):
                return batch_id, f"{folder}/{part}"
        return None
