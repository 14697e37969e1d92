"""Relational building blocks used across the jobs.

Each helper keeps the work distributed: maxima and thresholds travel as scalar
subqueries (one value), and rankings are computed over bounded sets of distinct
values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentflow.sources.sinks import saved


def top_with_ties(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` equals the column's maximum; empty if the maximum is NULL.

    The maximum is an uncorrelated scalar subquery, so no row crosses a single
    partition and ties are all kept.
    """
    greatest = df.agg(F.max(column)).scalar()
    return df.where(F.col(column) == greatest)


def top_k_with_ties(df: DataFrame, column: str, k: int, rank_name: str = "rank") -> DataFrame:
    """Rows whose ``column`` is at least the k-th greatest value, with a competition rank.

    The k-th value comes from a per-partition top-k merge (``orderBy().limit()``), and
    the rank is ``1 + rows with a strictly greater value``.  Among kept rows there are
    at most ``k`` distinct values, so the ranking window sees at most ``k`` rows.
    """
    kth = df.where(F.col(column).isNotNull()).orderBy(F.col(column).desc()).limit(k) \
        .agg(F.min(column)).scalar()
    kept = df.where(F.col(column) >= kth)
    per_value = kept.groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    ranked = per_value.select(
        column,
        (F.coalesce(
            F.sum("_n").over(Window.orderBy(F.col(column).desc())
                             .rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)) + 1).cast("long").alias(rank_name),
    )
    return kept.join(F.broadcast(ranked), on=column, how="inner")


def dense_rank_desc(df: DataFrame, column: str, rank_name: str = "dense_rank") -> DataFrame:
    """Dense rank of ``column`` descending: 1 + distinct values strictly greater.

    Ranks are computed over the distinct values only.  For counts of rows (the use
    here) m distinct values need at least m(m-1)/2 counted rows, so the ranking
    window sees at most about sqrt(2 * rows) values.
    """
    values = df.select(column).where(F.col(column).isNotNull()).distinct()
    ranked = values.select(column, F.dense_rank().over(Window.orderBy(F.col(column).desc()))
                           .cast("long").alias(rank_name))
    return df.join(ranked, on=column, how="left")


def running_totals(rows: DataFrame, key: str, order: Sequence[str], value: str, name: str) -> DataFrame:
    """``rows`` with ``name``: the sum of ``value`` within ``key`` up to and including each row.

    ``key`` is never NULL.  Rows that ``order`` (ascending, NULL first) does not tell apart
    follow each other in any order.
    Rows are cut into slices by ranges of key and order and written once.  Every slice
    sums its own rows; only a key that reaches over a cut takes over the total of its
    earlier slices, so even a key with most of the rows is shared by many tasks.  At most
    one key reaches over each cut, which bounds the totals that are broadcast.
    """
    sliced = rows.repartitionByRange(key, *order).withColumn("_slice", F.spark_partition_id())
    sliced = saved(sliced, "running_totals")
    earlier = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = sliced.groupBy(key, "_slice").agg(F.sum(value).alias("_sum")) \
        .select(key, "_slice", F.sum("_sum").over(earlier).alias("_carried")).where(F.col("_carried").isNotNull())
    inside = Window.partitionBy(key, "_slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return sliced.withColumn(name, F.sum(value).over(inside)) \
        .join(F.broadcast(carried), on=[key, "_slice"], how="left") \
        .withColumn(name, F.col(name) + F.coalesce(F.col("_carried"), F.lit(0))).drop("_slice", "_carried")


def first_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key, for inputs whose rows with equal keys are identical copies."""
    return df.dropDuplicates(list(keys))


def update_by_key(target: DataFrame, changes: DataFrame, keys: Sequence[str],
                  columns: Sequence[str]) -> DataFrame:
    """``UPDATE target SET columns = changes.columns WHERE keys match``.

    Rows without a change keep their values; a matched change may set NULL.  Row
    count and column order of ``target`` are preserved.  ``changes`` holds at most
    one row per key.
    """
    marked = changes.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in columns],
                            F.lit(True).alias("_matched"))
    joined = target.join(marked, on=list(keys), how="left")
    out = []
    for name in target.columns:
        if name in columns:
            out.append(F.when(F.col("_matched"), F.col(f"_new_{name}"))
                       .otherwise(F.col(name)).alias(name))
        else:
            out.append(F.col(name))
    return joined.select(*out)


def upsert_by_key(target: DataFrame, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace rows of ``target`` whose key is in ``rows`` and append the new keys."""
    kept = target.join(rows.select(*keys), on=list(keys), how="left_anti")
    return kept.unionByName(rows.select(*target.columns))

