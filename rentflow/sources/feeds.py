"""Request feeds: typed reads, collapsing repeated deliveries and quarantining impossible rows.

Both feeds share one ``seq`` numbering that orders all requests.  A repeated
delivery is an identical copy of a row with the same ``seq`` and collapses to one
request.  A request cannot be posted when its ``seq`` also appears in the other
feed (the order would be ambiguous) or, for a line, when it names no article.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentflow.sources.sinks import finish_run, new_run, write_table

Db = Mapping[str, DataFrame]

FEEDS = ("payment_request", "line_request")
SEQ_IN_BOTH = "seq_in_both_feeds"
NO_ARTICLE = "no_article"


def flag_requests(db: Db) -> dict[str, DataFrame]:
    """Distinct requests of each feed with ``quarantine_reason`` (NULL when the request is kept)."""
    pay = db["payment_request"].dropDuplicates(["seq"])
    line = db["line_request"].dropDuplicates(["seq"])
    shared = pay.select("seq").join(line.select("seq"), on="seq", how="inner") \
        .select("seq", F.lit(True).alias("_shared"))
    out = {}
    for name, df in (("payment_request", pay), ("line_request", line)):
        flagged = df.join(shared, on="seq", how="left")
        reason = F.when(F.col("_shared"), F.lit(SEQ_IN_BOTH))
        if name == "line_request":
            reason = reason.when(F.col("article").isNull(), F.lit(NO_ARTICLE))
        out[name] = flagged.withColumn("quarantine_reason", reason).drop("_shared")
    return out


def clean_request_feed(db: Db, out: str) -> DataFrame:
    """Write kept and quarantined requests of both feeds and return per-feed counts."""
    spark = db["payment_request"].sparkSession
    run = new_run(out)
    flagged = flag_requests(db)
    results = []
    for name in FEEDS:
        f = flagged[name]
        kept = write_table(f.where(F.col("quarantine_reason").isNull()).drop("quarantine_reason"), run, name)
        bad = write_table(f.where(F.col("quarantine_reason").isNotNull()), run, f"{name}_quarantine")
        read = db[name].select(F.lit(1).alias("_r"), F.lit(0).alias("_k"), F.lit(0).alias("_q"))
        kept = kept.select(F.lit(0).alias("_r"), F.lit(1).alias("_k"), F.lit(0).alias("_q"))
        bad = bad.select(F.lit(0).alias("_r"), F.lit(0).alias("_k"), F.lit(1).alias("_q"))
        counts = read.unionByName(kept).unionByName(bad).agg(
            F.coalesce(F.sum("_r"), F.lit(0)).alias("rows_read"),
            F.coalesce(F.sum("_k"), F.lit(0)).alias("kept"),
            F.coalesce(F.sum("_q"), F.lit(0)).alias("quarantined"),
        )
        results.append(counts.select(
            F.lit(name).alias("source"),
            F.col("rows_read").cast("long").alias("rows_read"),
            (F.col("kept") + F.col("quarantined")).cast("long").alias("distinct_requests"),
            F.col("quarantined").cast("long").alias("quarantined"),
            F.col("kept").cast("long").alias("kept"),
        ))
    finish_run(spark, run)
    return results[0].unionByName(results[1])


def mixed_feed(db: Db) -> DataFrame:
    """Both feeds as one, ``kind`` 'payment' or 'line', one row per distinct request."""
    pay = db["payment_request"].dropDuplicates(["seq"]).select(
        "seq", F.lit("payment").alias("kind"), "number_rent_doc", F.lit(None).cast("long").alias("article"),
        F.lit(None).cast("int").alias("rent_quantity"), "pay_type", "paid_sum")
    line = db["line_request"].dropDuplicates(["seq"]).select(
        "seq", F.lit("line").alias("kind"), "number_rent_doc", "article", "rent_quantity",
        F.lit(None).cast("int").alias("pay_type"), F.lit(None).cast("decimal(19,4)").alias("paid_sum"))
    return pay.unionByName(line)


# Reference SQL for DuckDB: per feed, rows read, distinct requests, quarantined and kept.
CLEAN_REQUEST_FEED_SQL = """
WITH p AS (SELECT seq, COUNT(*) AS n FROM payment_request GROUP BY seq),
l AS (SELECT seq, COUNT(*) AS n, BOOL_OR(article IS NULL) AS no_article FROM line_request GROUP BY seq),
pq AS (SELECT p.*, p.seq IN (SELECT seq FROM l) AS bad FROM p),
lq AS (SELECT l.*, (l.seq IN (SELECT seq FROM p) OR l.no_article) AS bad FROM l)
SELECT 'payment_request' AS source, CAST(SUM(n) AS BIGINT) AS rows_read, CAST(COUNT(*) AS BIGINT) AS distinct_requests,
       CAST(COUNT(*) FILTER (WHERE bad) AS BIGINT) AS quarantined, CAST(COUNT(*) FILTER (WHERE NOT bad) AS BIGINT) AS kept
FROM pq
UNION ALL
SELECT 'line_request', CAST(SUM(n) AS BIGINT), CAST(COUNT(*) AS BIGINT),
       CAST(COUNT(*) FILTER (WHERE bad) AS BIGINT), CAST(COUNT(*) FILTER (WHERE NOT bad) AS BIGINT)
FROM lq
"""
