"""Tables laid out by key, so that a micro-batch opens only the files of its own documents and articles.

Each table is cut into buckets by a hash of its document or article, one folder per
bucket.  Posted micro-batches add to a short history beside the folders; from time to
time the buckets that this history reaches are written anew, and all others stay where
they are.  A map names the current folder of every bucket.  It becomes current with the
micro-batch that wrote it, so a run cut off half-way leaves the earlier map in force.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentflow.sources.schemas import SCHEMAS
from rentflow.sources.sinks import list_children
from rentflow.sources.tables import table_path
from rentflow.streaming.batches import BatchStore

# What decides the bucket of a row.  Lines without a document are spread by their article.
BUCKET_KEYS: dict[str, tuple[str, ...]] = {
    "rent_doc": ("number_rent_doc",),
    "payment": ("number_rent_doc",),
    "rent_line": ("number_rent_doc", "article"),
    "product": ("article",),
    "price_item": ("article",),
}

LINES_PER_BUCKET = 500_000

MAP_SCHEMA = "name string, bucket int, folder string, buckets int"

Touched = Mapping[str, set[int]]


def _bucket(name: str, buckets: int) -> Column:
    """Bucket of a row of ``name``, or of a request for it; NULL without a key."""
    keys = [F.col(key) for key in BUCKET_KEYS[name]]
    key = F.coalesce(*keys)
    return F.when(key.isNotNull(), F.pmod(F.hash(key), F.lit(buckets)))


def bucket_count(rent_line: DataFrame) -> int:
    """Buckets for tables whose largest one is ``rent_line``."""
    return 1 + rent_line.count() // LINES_PER_BUCKET


@dataclass(frozen=True)
class KeyedTables:
    """Where the buckets of each table lie, as of the end of micro-batch ``through``."""

    store: BatchStore
    through: int
    buckets: int
    folders: Mapping[tuple[str, int], str]

    @staticmethod
    def latest(store: BatchStore) -> KeyedTables | None:
        """The map that the newest completed micro-batch with one wrote."""
        found = store.latest_with("map")
        if found is None:
            return None
        batch_id, folder = found
        rows = store.spark.read.schema(MAP_SCHEMA).parquet(folder).collect()
        return KeyedTables(store, batch_id - 1, rows[0]["buckets"] if rows else 1,
                           {(r["name"], r["bucket"]): r["folder"] for r in rows})

    def touched(self, requests: DataFrame, names: Iterable[str]) -> Touched:
        """The buckets of ``names`` that the documents and articles of ``requests`` fall into."""
        places = [F.struct(F.lit(name).alias("name"), _bucket(name, self.buckets).alias("bucket")) for name in names]
        rows = requests.select(F.explode(F.array(*places)).alias("_at")).select("_at.*").distinct().collect()
        return {name: {r["bucket"] for r in rows if r["name"] == name and r["bucket"] is not None} for name in names}

    def read(self, touched: Touched | None = None) -> dict[str, DataFrame]:
        """The tables' rows in the buckets ``touched``, or all rows of all tables laid out."""
        names = {name for name, _ in self.folders} if touched is None else touched
        spark = self.store.spark
        tables = {}
        for name in names:
            folders = [f"{self.store.batches_dir}/{folder}" for (table, bucket), folder in sorted(self.folders.items())
                       if table == name and (touched is None or bucket in touched[name])]
            tables[name] = spark.read.schema(SCHEMAS[name]).parquet(*folders) if folders \
                else spark.createDataFrame([], SCHEMAS[name])
        return tables

    def rewritten(self, tables: Mapping[str, DataFrame], attempt: str, batch_id: int) -> KeyedTables:
        """Write the buckets that ``tables`` hold, whole, into ``attempt`` and point the map to them."""
        folders = dict(self.folders)
        for name, rows in tables.items():
            target = table_path(f"{attempt}/tables", name)
            placed = rows.select(*SCHEMAS[name].names).withColumn("_bucket", F.coalesce(_bucket(name, self.buckets), F.lit(0)))
            placed.repartition("_bucket").sortWithinPartitions("_bucket", *BUCKET_KEYS[name]) \
                .write.mode("errorifexists").partitionBy("_bucket").parquet(target)
            inside = target.removeprefix(f"{self.store.batches_dir}/")
            for child in list_children(self.store.spark, target):
                if child.startswith("_bucket="):
                    folders[name, int(child.partition("=")[2])] = f"{inside}/{child}"
        self.store.spark.createDataFrame(
            [(name, bucket, folder, self.buckets) for (name, bucket), folder in sorted(folders.items())], MAP_SCHEMA
        ).write.mode("errorifexists").parquet(f"{attempt}/map")
        return KeyedTables(self.store, batch_id - 1, self.buckets, folders)
