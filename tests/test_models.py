"""Held-out checks of the late-return model, a back-test of the demand forecast, and anomaly scores."""

from __future__ import annotations

import datetime as dt
import os
import re

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from rentflow.plans import models
from rentflow.sources.tables import load_tables


def test_late_return_scores_and_held_out_auc(spark, data_root):
    db = load_tables(spark, os.path.join(data_root, "sf0.1"))
    # Hold out a hashed tenth of documents (a different rule than any job uses).
    holdout = db["rent_doc"].where(F.pmod(F.xxhash64("number_rent_doc"), F.lit(10)) == 0).select("number_rent_doc")
    scores = models.predict_late_return(db, holdout)
    issued = db["rent_doc"].where(F.col("date_leave").isNotNull() & F.col("time_for_rent").isNotNull())
    assert scores.count() == issued.count()
    assert scores.where(F.col("p_late").isNull() | (F.col("p_late") < 0) | (F.col("p_late") > 1)).isEmpty()
    labelled = scores.join(models.late_labels(db["rent_doc"]).join(holdout, "number_rent_doc"), "number_rent_doc")
    assert labelled.count() >= 5000
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_late", labelCol="late").evaluate(labelled)
    assert auc >= 0.60
    again = models.predict_late_return(db, holdout)
    diff = scores.join(again.withColumnRenamed("p_late", "q"), "number_rent_doc") \
        .where(F.abs(F.col("p_late") - F.col("q")) > 1e-12)
    assert diff.isEmpty()


def test_demand_forecast_beats_zero_on_held_out_weeks(spark, sf001):
    db = load_tables(spark, sf001)
    weeks = db["rent_doc"].where(F.col("date_leave").isNotNull()) \
        .select(F.date_trunc("week", "date_leave").cast("date").alias("w"))
    last = weeks.agg(F.max("w")).first()[0]
    cut = last - dt.timedelta(weeks=5)
    forecast = models.forecast_article_demand(db, horizon_weeks=4, last_week=cut)
    docs = db["rent_doc"].select("number_rent_doc", F.date_trunc("week", "date_leave").cast("date").alias("week_start"))
    actual = db["rent_line"].join(docs, "number_rent_doc").where(F.col("week_start") > F.lit(cut)) \
        .groupBy("article", "week_start").agg(F.sum("rent_quantity").alias("units"))
    joined = forecast.join(actual, ["article", "week_start"], "left").fillna(0, subset=["units"])
    err = joined.agg(F.avg((F.col("forecast_units") - F.col("units")) ** 2).alias("model"),
                     F.avg(F.col("units") ** 2).alias("zero"),
                     F.sum("forecast_units").alias("forecast_total"), F.sum("units").alias("actual_total")).first()
    assert forecast.count() == db["product"].count() * 4
    assert err["model"] < err["zero"]
    assert abs(err["forecast_total"] - err["actual_total"]) <= 0.5 * err["actual_total"]


def test_demand_forecast_leaves_out_a_week_that_has_only_begun(spark):
    """Made-up rentals: 10 units every week, the last week cut off on its Tuesday."""
    days = [dt.datetime(2024, 1, 3, 9) + dt.timedelta(weeks=i) for i in range(60)] + [dt.datetime(2025, 2, 25, 9)]
    docs = spark.createDataFrame(list(enumerate(days)), "number_rent_doc long, date_leave timestamp_ntz")
    lines = spark.createDataFrame([(i, 7, 10 if i < 60 else 1) for i in range(61)], "number_rent_doc long, article long, rent_quantity int")
    products = spark.createDataFrame([(7,), (8,)], "article long")
    db = {"rent_doc": docs, "rent_line": lines, "product": products}
    found = {(r["article"], str(r["week_start"])): round(r["forecast_units"], 6) for r in models.forecast_article_demand(db, 2).collect()}
    assert found == {(7, "2025-02-24"): 10, (7, "2025-03-03"): 10, (8, "2025-02-24"): 0, (8, "2025-03-03"): 0}


def test_payment_anomalies_rank_mismatches_higher(spark, sf001):
    db = load_tables(spark, sf001)
    scores = models.payment_anomaly_scores(db)
    assert scores.where(F.col("anomaly_score").isNull()
                        | (F.col("anomaly_score") < 0) | (F.col("anomaly_score") > 1)).isEmpty()
    rec = scores.where(F.col("source") == "payment").withColumn(
        "exact", F.coalesce(F.col("paid_sum").cast("double") == F.col("amount_due"), F.lit(False)))
    means = {r["exact"]: r["m"] for r in rec.groupBy("exact").agg(F.avg("anomaly_score").alias("m")).collect()}
    assert means[False] > means[True]
    assert scores.count() == db["payment"].count() + db["payment_request"].select("seq").distinct().count()


def test_forecast_keeps_one_sum_per_article(spark, sf001):
    """Memory follows the number of articles, not that of articles times weeks."""
    plan = models.forecast_article_demand(load_tables(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    assert "keys=[article#" in plan and not re.search(r"keys=\[article#\d+L?, ", plan)
