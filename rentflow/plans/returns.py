"""When goods that are still out will be back, from returned and open rentals together."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentflow.functions.rental import end_time

Db = Mapping[str, DataFrame]

EQUAL = 1e-9  # shares closer than this count as equal


def share_still_out(stays: DataFrame) -> DataFrame:
    """Product-limit estimate of the share still out after each day, per ``time_for_rent``.

    ``stays`` hold days_out and whether the goods are ``back``.  They are counted per day
    first, so a curve has at most as many rows as there are calendar days.
    """
    days = stays.groupBy("time_for_rent", "days_out").agg(F.sum(F.col("back").cast("long")).alias("_back"), F.count(F.lit(1)).alias("_n"))
    later = Window.partitionBy("time_for_rent").orderBy(F.col("days_out").desc())
    earlier = Window.partitionBy("time_for_rent").orderBy("days_out")
    return days.withColumn("_stay", 1 - F.col("_back") / F.sum("_n").over(later)) \
        .select("time_for_rent", "days_out", F.product("_stay").over(earlier).alias("share"))


def expected_returns(db: Db, as_of: dt.datetime | None = None) -> DataFrame:
    """For every document still out, the date by which its goods are as likely back as not.

    NULL if too few comparable rentals ever came back for such a date.
    """
    days = F.datediff(end_time(as_of), "date_leave")
    stays = db["rent_doc"].select("number_rent_doc", "time_for_rent", "date_leave", days.alias("days_out"),
                                  F.col("date_return").isNotNull().alias("back")).where("days_out >= 0")
    curve = share_still_out(stays)
    own = F.struct("days_out", "share")
    points = curve.groupBy("time_for_rent").agg(F.array_sort(F.collect_list(own)).alias("curve"))
    half = F.transform("curve", lambda now: F.struct(now["days_out"].alias("days_out"), F.when(
        now["share"] <= 2 * EQUAL, now["days_out"] + 1).otherwise(F.get(F.filter("curve", lambda then: (
            then["days_out"] > now["days_out"]) & (then["share"] <= now["share"] / 2 + EQUAL)), F.lit(0))["days_out"]).alias("until")))
    until = points.select(F.col("time_for_rent").alias("_agreed"), F.inline(half).alias("_days", "_until"))
    open_ = stays.where(~F.col("back"))
    return open_.join(until, F.col("time_for_rent").eqNullSafe(F.col("_agreed")) & (F.col("days_out") == F.col("_days"))) \
        .select("number_rent_doc", "days_out", F.date_add(F.to_date("date_leave"), F.col("_until")).alias("expected_return"))


# Reference SQL for DuckDB, for 2026-01-01 12:00.
EXPECTED_RETURNS_SQL = """
WITH stay AS (
  SELECT number_rent_doc, time_for_rent AS g, date_leave, date_return IS NOT NULL AS back,
         DATE_DIFF('day', CAST(date_leave AS DATE), CAST(COALESCE(date_return, TIMESTAMP '2026-01-01 12:00:00') AS DATE)) AS d
  FROM rent_doc WHERE date_leave IS NOT NULL),
day AS (SELECT g, d, COUNT(*) FILTER (back) AS r, COUNT(*) AS c FROM stay WHERE d >= 0 GROUP BY g, d),
risk AS (SELECT g, d, r, SUM(c) OVER (PARTITION BY g ORDER BY d DESC) AS n FROM day),
curve AS (SELECT g, d, PRODUCT(1 - r / n) OVER (PARTITION BY g ORDER BY d) AS s FROM risk)
SELECT o.number_rent_doc, CAST(o.d AS INT) AS days_out, CAST(o.date_leave AS DATE) + CAST(CASE WHEN c.s <= 2e-9 THEN o.d + 1 ELSE (
         SELECT MIN(t.d) FROM curve t WHERE t.g IS NOT DISTINCT FROM o.g AND t.d > o.d AND t.s <= c.s / 2 + 1e-9) END AS INT) AS expected_return
FROM stay o JOIN curve c ON c.g IS NOT DISTINCT FROM o.g AND c.d = o.d WHERE NOT o.back
"""
