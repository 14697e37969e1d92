"""Shared steps of the two vector searches: usable vectors, bounded work units, the final ranking."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUERIES = 20_000  # most queries that meet one unit's rows at a time

Search = Callable[[np.ndarray, np.ndarray, pd.DataFrame], pd.DataFrame]


def usable(vectors: DataFrame, element: str = "double") -> DataFrame:
    """(vec_id, embedding) of the vectors that can take part in a search.

    Left out are NULL and empty vectors, those holding a NULL or non-finite component,
    those of another length than most, and rows without vec_id.  Of rows that repeat a
    vec_id the smallest vector counts.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False)))
    whole = vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite)
    length = whole.agg(F.mode(F.size("embedding"), True)).scalar()
    return whole.where(F.size("embedding") == length).groupBy("vec_id").agg(
        F.min("embedding").cast(f"array<{element}>").alias("embedding"))


def matrix(column: pd.Series) -> np.ndarray:
    """Equally long arrays as rows of one matrix."""
    return np.stack(column.to_numpy()).astype(float)


def searched(rows: DataFrame, queries: DataFrame, unit_rows: int, search: Search, score: str) -> DataFrame:
    """Every query against every row of its cell, as (query_id, vec_id, score).

    ``rows`` are (cell, vec_id, embedding), ``queries`` (cell, query_id, embedding, ...).
    A cell is worked on in units of about ``unit_rows`` rows and ``QUERIES`` queries, so
    a crowded cell becomes many tasks of the same size.  Cells are few: their counts are
    broadcast.  ``search`` gets a unit's
    vectors, their ids and its queries.
    """
    asked = queries.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / QUERIES).alias("blocks"))
    cells = F.broadcast(rows.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / unit_rows).alias("units")).join(asked, "cell"))

    def one_of(count: str, key: str) -> Column:
        return F.pmod(F.xxhash64(key), F.col(count))

    def every(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    rows = rows.join(cells, "cell").withColumn("unit", one_of("units", "vec_id")).withColumn("block", every("blocks")) \
        .drop("units", "blocks")
    queries = queries.join(cells.toDF(*cells.columns), "cell").withColumn("block", one_of("blocks", "query_id")).withColumn("unit", every("units")) \
        .drop("units", "blocks")

    def both(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if not len(rows) or not len(queries):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        rows = rows.sort_values("vec_id")
        return search(matrix(rows["embedding"]), rows["vec_id"].to_numpy(), queries)

    key = ["cell", "unit", "block"]
    return rows.groupBy(*key).cogroup(queries.groupBy(*key)).applyInPandas(both, f"query_id long, vec_id long, score {score}")


def ranked(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of each query: query_id, rank, vec_id, score; ties to the smaller vec_id."""
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")
