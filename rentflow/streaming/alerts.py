"""Alerts for documents that pass their due time with goods still out.

Documents arrive as a stream.  Each micro-batch looks at the new ones and at those that
were not due before, alerts what is due by now, and keeps the rest for later.  A steady
tick makes micro-batches come even when no document does, so alerts are raised when due
times pass.  Every micro-batch is finished once (see ``batches``), so a document has one
alert, also after a restart.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentflow.functions.rental import call_time, due_time
from rentflow.plans.activity import renter_names
from rentflow.sources.tables import Tables, load_tables
from rentflow.streaming.batches import BatchStore
from rentflow.streaming.sources import stream_table

DOC = "number_rent_doc"
WAITING_SCHEMA = "number_rent_doc long, id long, due timestamp_ntz, date_return timestamp_ntz"
ALERT_SCHEMA = "number_rent_doc long, id long, name string, phone string, due timestamp_ntz, units long"
TICK_SECONDS = 60


def with_contacts(db: Tables, due: DataFrame) -> DataFrame:
    """``due`` (document, renter, due time) with the renter's name and phone and the units on the document."""
    units = db["rent_line"].join(due.select(DOC), on=DOC, how="left_semi").groupBy(DOC).agg(F.sum("rent_quantity").alias("units"))
    renters = db["renter"].select("id", "phone").join(due.select("id").distinct(), on="id", how="left_semi") \
        .join(renter_names(db).select("id", "name"), on="id")
    return due.join(renters, on="id", how="left").join(units, on=DOC, how="left").select(
        DOC, "id", "name", "phone", "due", F.coalesce("units", F.lit(0)).cast("long").alias("units"))


def start_alerts(db: Tables, documents: DataFrame, state_dir: str, checkpoint: str, as_of: dt.datetime | None = None,
                 available_now: bool = False):
    """Start alerting on the stream ``documents`` (rows of rent_doc); returns the running query.

    ``as_of`` fixes the time that every micro-batch takes as now.  Alerts are read with
    ``raised_alerts``.
    """
    spark, store = db.spark, BatchStore(db.spark, state_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.claim(checkpoint)
        if store.is_done(batch_id):
            batch.write.format("noop").mode("overwrite").save()
            return
        now, attempt, last = as_of or call_time(spark), store.new_attempt(batch_id), store.latest_with("waiting")
        seen = batch.where(F.col(DOC).isNotNull()).select(DOC, "id", due_time().alias("due"), "date_return").where(F.col("due").isNotNull())
        if last is not None:
            seen = seen.unionByName(spark.read.schema(WAITING_SCHEMA).parquet(last[1]))
        seen.write.mode("errorifexists").parquet(f"{attempt}/seen")
        seen = spark.read.schema(WAITING_SCHEMA).parquet(f"{attempt}/seen")
        passed = F.col("due") < F.lit(now).cast("timestamp_ntz")
        out = F.col("date_return").isNull() | (F.col("date_return") > F.col("due"))
        with_contacts(db, seen.where(passed & out).select(DOC, "id", "due")).write.mode("errorifexists").parquet(f"{attempt}/alerts")
        seen.where(~passed).write.mode("errorifexists").parquet(f"{attempt}/waiting")
        store.finish(attempt, batch_id)

    once = documents.select(DOC, "id", "date_leave", "time_for_rent", "date_return").dropDuplicates([DOC])
    if not available_now:
        tick = spark.readStream.format("rate").option("rowsPerSecond", 1).load()
        once = once.unionByName(tick.where("false").select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in once.schema]))
    writer = once.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=f"{TICK_SECONDS} seconds")).start()


def raised_alerts(store: BatchStore) -> DataFrame:
    """All alerts raised so far."""
    return store.read("alerts", ALERT_SCHEMA).drop("batch_id")


def stream_overdue_alerts(spark: SparkSession, path: str, state_dir: str, checkpoint: str, as_of: dt.datetime | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Alerts of all documents under ``path``, read as a stream to its end."""
    documents = stream_table(spark, path, "rent_doc", max_files_per_trigger)
    start_alerts(load_tables(spark, path), documents, state_dir, checkpoint, as_of, available_now=True).awaitTermination()
    return raised_alerts(BatchStore(spark, state_dir))


# Reference SQL for DuckDB, for 2026-01-01 12:00.
OVERDUE_ALERTS_SQL = """
WITH d AS (SELECT *, date_leave + INTERVAL 1 DAY * time_for_rent AS due FROM rent_doc)
SELECT d.number_rent_doc, d.id, COALESCE(l.firm_name, p.fio) AS name, r.phone, d.due,
       CAST(COALESCE((SELECT SUM(rent_quantity) FROM rent_line n WHERE n.number_rent_doc = d.number_rent_doc), 0) AS BIGINT) AS units
FROM d LEFT JOIN renter r ON r.id = d.id LEFT JOIN legal_person l ON l.id = r.id LEFT JOIN private_person p ON p.id = r.id
WHERE d.due < TIMESTAMP '2026-01-01 12:00:00' AND (d.date_return IS NULL OR d.date_return > d.due)
"""
