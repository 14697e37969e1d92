"""Expressions shared by the reports and checks.

Time follows the business rules of the rental desk: a document is due
``time_for_rent`` days after it left, at the same time of day; it is late when it
came back (or, still out, the report time ``as_of`` is) strictly after that; the
late penalty is one percent of a line's total per calendar day late, rounded to
cents per line with halves away from zero.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from rentflow.sources.schemas import MONEY_SUM

# Late penalty rate per day and the label text between a name and its article number.
PENALTY_RATE = Decimal("0.01")
ARTICLE_SEPARATOR = " - art. "
# Longest article text the short label prints; longer numbers print as this mark.
SHORT_ARTICLE_WIDTH = 3
SHORT_ARTICLE_OVERFLOW = "*"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_of_literal(as_of: dt.datetime | None) -> Column:
    """The report time without time zone; by default the time at which the query runs, the same for all its rows."""
    return F.localtimestamp() if as_of is None else F.lit(as_of).cast("timestamp_ntz")


def call_time(spark: SparkSession) -> dt.datetime:
    """The session's local time now, for jobs whose several queries share one report time."""
    return spark.range(1).select(F.localtimestamp()).first()[0]


def due_time(date_leave: Column | str = "date_leave", days: Column | str = "time_for_rent") -> Column:
    """Issue time plus the agreed days, keeping the time of day; NULL if either is NULL."""
    return F.timestamp_add("DAY", _col(days), _col(date_leave))


def end_time(as_of: dt.datetime | None, date_return: Column | str = "date_return") -> Column:
    """When the rental ended: the return time, or ``as_of`` while goods are still out."""
    return F.coalesce(_col(date_return), as_of_literal(as_of))


def is_overdue(as_of: dt.datetime | None, date_leave: Column | str = "date_leave",
               days: Column | str = "time_for_rent", date_return: Column | str = "date_return") -> Column:
    """True when the end time is strictly after the due time; never true if not issued."""
    return F.coalesce(end_time(as_of, date_return) > due_time(date_leave, days), F.lit(False))


def is_out(date_leave: Column | str = "date_leave", date_return: Column | str = "date_return") -> Column:
    """Goods issued and not yet returned."""
    return _col(date_leave).isNotNull() & _col(date_return).isNull()


def late_days(due: Column, end: Column) -> Column:
    """Calendar-date boundaries crossed from ``due`` to ``end`` (0 later on the due day)."""
    return F.datediff(end, due)


def late_penalty(price: Column | str, due: Column, end: Column) -> Column:
    """One percent of ``price`` per calendar day late, exact, rounded to cents half away from zero."""
    return (_col(price) * F.lit(PENALTY_RATE) * late_days(due, end)).cast("decimal(20,2)")


def short_article(article: Column | str = "article") -> Column:
    """Article number as text if it fits in three characters, else ``*``."""
    text = _col(article).cast("string")
    return F.when(F.length(text) <= SHORT_ARTICLE_WIDTH, text).otherwise(F.lit(SHORT_ARTICLE_OVERFLOW))


def short_label(name: Column | str = "product_name", article: Column | str = "article") -> Column:
    """``name - art. NNN`` with the short article; NULL when the name is NULL."""
    return F.concat(_col(name), F.lit(ARTICLE_SEPARATOR), short_article(article))


def long_label(name: Column | str = "manufacturer", article: Column | str = "article") -> Column:
    """``name - art. N`` with the full article number; NULL when the name is NULL."""
    return F.concat(_col(name), F.lit(ARTICLE_SEPARATOR), _col(article).cast("string"))


def int_avg(total: str, count: str) -> Column:
    """Integer average of already aggregated columns, truncated toward zero.

    ``total`` and ``count`` name columns; the result is NULL when nothing was counted.
    """
    return F.expr(f"CASE WHEN `{count}` > 0 THEN `{total}` div `{count}` END")


def money_sum(c: Column | str) -> Column:
    """Sum of money values as ``decimal(38,4)``; NULL when every value is NULL."""
    return F.sum(_col(c)).cast(MONEY_SUM)
