"""Training mixture: sources brought to target weights along a time-varying curriculum.

Every source gets a target number of words.  Its weight over training time is a
piecewise linear curve; the curve's integral says how many of those words are due
by any moment.  A document's place in its source's (shuffled) queue of words is put
through the inverse of that integral, which gives its training position, and
documents are range-sorted by position.  A source whose target exceeds its size is
read again from the front.

All of it is DataFrame work on narrow rows.  The running sums that place documents
in their queue are made per slice of a source, and once more over its slices.  There
are as many slices as the square root of the number of documents, so no task sums
more than about that many rows, even for a source that holds most of them.

Odd input: NULL sources form a source of their own, last in order; a NULL or empty
text has size 0, takes no words and keeps its place in the order; equal rows count one
by one.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentflow.llm.common import saved

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)  # of the sources in order, repeating
SHARE = 1.5  # words of the mixture against words of all sources
REPEATS = 2  # most times a source is read

# Weight of a source at equally spaced moments of training, for the sources in order, repeating:
# steady, rising, falling.
CURVES = ((1.0, 1.0), (1.0, 2.0, 4.0), (4.0, 2.0, 1.0))

SEED = 17


def sizes(documents: DataFrame) -> DataFrame:
    """(doc_id, source, size): the number of words of each text."""
    return documents.select("doc_id", "source", F.coalesce(
        F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))


def targets(sized: DataFrame, weights: Sequence[int] = WEIGHTS, share: float = SHARE, repeats: int = REPEATS) -> DataFrame:
    """(source, source_size, turn, target): words due from each source.

    Sources share ``share`` times all words by weight; none gets more than ``repeats``
    times its size, and what it leaves goes to the others by weight.  With sources
    ordered by how soon they fill up, the common level (words per unit of weight) is
    the greatest that any number of full sources allows.
    """
    per_source = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    turned = per_source.withColumn("turn", F.row_number().over(in_order) - 1).select(
        "source", "source_size", "turn", (F.col("source_size") * repeats).alias("most"),
        F.element_at(F.array(*map(F.lit, weights)), F.col("turn") % len(weights) + 1).alias("weight"))
    filling = Window.orderBy(F.col("most") / F.col("weight"), "turn")
    everything = Window.partitionBy()
    full = F.coalesce(F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    due = F.sum("source_size").over(everything) * share
    levels = turned.withColumn("due", due).withColumn(
        "level", (due - full) / F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing)))
    level = F.when(F.col("due") < F.sum("most").over(everything), F.max("level").over(everything))
    return levels.select("source", "source_size", "turn", F.least(
        F.col("most").cast("double"), level * F.col("weight")).alias("target"))


def moment(done: Column, turn: Column, curves: Sequence[Sequence[float]] = CURVES) -> Column:
    """Training time in 0..1 by which the share ``done`` of a source's words is due."""
    chosen = []
    for curve in curves:
        steps = len(curve) - 1
        areas = [(a + b) / 2 / steps for a, b in zip(curve, curve[1:], strict=False)]
        chosen.append(F.array(*[
            F.struct(F.lit(sum(areas[:i])).alias("before"), F.lit(i / steps).alias("start"), F.lit(curve[i]).alias("weight"),
                     F.lit((curve[i + 1] - curve[i]) * steps).alias("slope"), F.lit(sum(areas)).alias("total"))
            for i in range(steps)]))
    parts = F.element_at(F.array(*chosen), turn % len(curves) + 1)
    part = F.element_at(F.filter(parts, lambda p: p["before"] <= done * p["total"]), -1)
    area = done * part["total"] - part["before"]
    return part["start"] + 2 * area / (
        part["weight"] + F.sqrt(part["weight"] * part["weight"] + 2 * part["slope"] * area))


def mixture(sized: DataFrame, weights: Sequence[int] = WEIGHTS, share: float = SHARE, repeats: int = REPEATS,
            curves: Sequence[Sequence[float]] = CURVES) -> DataFrame:
    """``sized`` with source_size, target, ``taken`` words and the training ``positions``.

    ``positions`` has one entry per time the document is read.  The last document that
    a source's target reaches is taken in part, so taken words meet the target exactly.
    """
    slices = max(isqrt(sized.count()), 1)
    queued = sized.withColumn("place", F.xxhash64(F.lit(SEED), "doc_id", "size")) \
        .withColumn("slice", F.pmod(F.col("place"), F.lit(slices)))
    ahead = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = queued.groupBy("source", "slice").agg(F.sum("size").alias("words")).select(
        F.col("source").alias("of"), F.col("slice").alias("part"),
        F.coalesce(F.sum("words").over(ahead), F.lit(0)).alias("start"))
    goals = targets(sized, weights, share, repeats)
    plan = starts.join(goals, F.col("of").eqNullSafe(F.col("source"))).drop("source")
    before = Window.partitionBy("source", "slice").orderBy("place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = queued.withColumn("inside", F.coalesce(F.sum("size").over(before), F.lit(0))) \
        .join(plan, F.col("source").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("part"))) \
        .withColumn("goal", F.round("target").cast("long"))
    starts_at = [F.col("start") + F.col("inside") + F.col("source_size") * i for i in range(repeats)]
    taken = sum((F.greatest(F.lit(0), F.least("size", F.col("goal") - at)) for at in starts_at), F.lit(0))
    positions = F.array(*[F.when(at < F.col("goal"), moment(at / F.col("goal"), F.col("turn"), curves)) for at in starts_at])
    return placed.select("doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken"),
                         F.array_compact(positions).alias("positions"), "place")


def in_training_order(documents: DataFrame) -> DataFrame:
    """``documents`` as the mixture reads them: in training order, repeated or left out as planned.

    Columns are unchanged.  Rows that repeat a doc_id count once in the plan and share
    its places; rows without one are planned one by one, by a number that is written
    with them.  A document that a target cuts through is kept whole.
    """
    row, known = F.struct("*").alias("row"), F.col("doc_id").isNotNull()
    unnamed = saved(documents.where(~known).select(row, F.monotonically_increasing_id().alias("number")), "mixing")
    rows = documents.where(known).select(row, F.lit(None).cast("long").alias("number")).unionByName(unnamed) \
        .select("row", F.struct("row.doc_id", "number").alias("key"))
    sized = sizes(rows.select(F.col("key").alias("doc_id"), "row.source", "row.text")).dropDuplicates(["doc_id"])
    plan = saved(mixture(saved(sized, "mixing")), "mixing").select(
        F.col("doc_id").alias("planned"), F.explode("positions").alias("position"), "place")
    return rows.join(plan, F.col("key") == F.col("planned")).orderBy("position", "place").select("row.*")
