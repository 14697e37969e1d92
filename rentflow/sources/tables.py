"""Reading and writing the rental tables.

``load_tables`` gives a :class:`Tables` mapping of lazily read DataFrames.  Each
read uses the declared schema, so Catalyst prunes columns and pushes filters
into the Parquet scan of exactly the columns a job touches.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from rentflow.sources.schemas import RENTAL_TABLES, REQUEST_FEEDS, SCHEMAS


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (one Parquet file or folder each)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables(Mapping[str, DataFrame]):
    """The rental tables of one data set, read on first use and cached as DataFrames.

    Jobs that change tables return a new ``Tables`` via :meth:`replace`, which keeps
    the untouched tables and swaps in the changed ones.
    """

    def __init__(self, spark: SparkSession, root: str | None = None,
                 frames: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = dict(frames or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.root is None or name not in SCHEMAS:
                raise KeyError(name)
            self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]

    def __iter__(self) -> Iterator[str]:
        names = set(self._frames)
        if self.root is not None:
            names.update(RENTAL_TABLES + REQUEST_FEEDS)
        return iter(sorted(names))

    def __len__(self) -> int:
        return len(list(iter(self)))

    def replace(self, **frames: DataFrame) -> "Tables":
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.root, merged)


def load_tables(spark: SparkSession, root: str) -> Tables:
    """All rental tables and request feeds under ``root``."""
    return Tables(spark, root)

