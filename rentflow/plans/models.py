"""Learned and statistical views: late-return risk, article demand forecast, payment anomalies.

Features are built with DataFrame aggregations and joins; the late-return model
is a Spark ML logistic regression, trained and applied on the executors.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentflow.functions.rental import due_time
from rentflow.operators.payments import amount_due

Db = Mapping[str, DataFrame]
DOC = "number_rent_doc"

# Pseudo-count pulling a renter's or category's late rate toward the overall rate.
PRIOR_WEIGHT = 20.0


def late_labels(rent_doc: DataFrame) -> DataFrame:
    """Returned documents with ``late``: returned after issue time plus the agreed days."""
    return rent_doc.where(
        F.col("date_leave").isNotNull() & F.col("date_return").isNotNull() & F.col("time_for_rent").isNotNull()
    ).select(DOC, (F.col("date_return") > due_time()).cast("double").alias("late"))


def _issue_features(db: Db) -> DataFrame:
    """Per issued document with agreed days: what is known when the goods leave."""
    lines = db["rent_line"].groupBy(DOC).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("rent_quantity").alias("units"),
        F.sum("price").cast("double").alias("billed"))
    company = db["legal_person"].select("id", F.lit(1.0).alias("is_company"))
    person = db["private_person"].select("id", F.lit(1.0).alias("is_person"))
    renters = db["renter"].select("id", F.col("cat_number").alias("renter_cat"))
    docs = db["rent_doc"].where(F.col("date_leave").isNotNull() & F.col("time_for_rent").isNotNull()).select(
        DOC, "id", "cat_number", "time_for_rent", "date_leave")
    x = (docs.join(lines, on=DOC, how="left").join(renters, on="id", how="left")
         .join(company, on="id", how="left").join(person, on="id", how="left"))
    return x.select(
        DOC, "id", "cat_number", "renter_cat",
        F.col("time_for_rent").cast("double").alias("days"),
        F.log1p(F.greatest(F.col("time_for_rent").cast("double"), F.lit(0.0))).alias("log_days"),
        F.coalesce(F.col("n_lines"), F.lit(0)).cast("double").alias("n_lines"),
        F.log1p(F.greatest(F.coalesce(F.col("units"), F.lit(0)).cast("double"), F.lit(0.0))).alias("log_units"),
        F.log1p(F.greatest(F.coalesce(F.col("billed"), F.lit(0.0)), F.lit(0.0))).alias("log_billed"),
        F.coalesce(F.col("is_company"), F.lit(0.0)).alias("is_company"),
        F.coalesce(F.col("is_person"), F.lit(0.0)).alias("is_person"),
        F.hour("date_leave").cast("double").alias("hour"),
        F.dayofweek("date_leave").cast("double").alias("weekday"),
        F.month("date_leave").cast("double").alias("month"),
        (F.col("cat_number") != F.col("renter_cat")).cast("double").alias("cat_mismatch"),
    ).fillna(0.0, subset=["cat_mismatch"])


def _rate_feature(features: DataFrame, train: DataFrame, key: str, name: str, overall) -> DataFrame:
    """Smoothed late rate of ``key`` among training documents, leaving each document's own label out."""
    stats = train.groupBy(key).agg(F.sum("late").alias("_s"), F.count(F.lit(1)).alias("_n"))
    own = train.select(DOC, F.col("late").alias("_own"))
    x = features.join(stats, on=key, how="left").join(own, on=DOC, how="left")
    counted = F.col("_n").isNotNull() & F.col("_own").isNotNull()
    s = F.coalesce(F.col("_s"), F.lit(0.0)) - F.when(counted, F.col("_own")).otherwise(F.lit(0.0))
    n = F.coalesce(F.col("_n"), F.lit(0)) - F.when(counted, 1).otherwise(0)
    rate = (s + overall * PRIOR_WEIGHT) / (n + PRIOR_WEIGHT)
    return x.withColumn(name, rate).withColumn(f"{name}_n", F.log1p(n.cast("double"))).drop("_s", "_n", "_own")


FEATURES = ["days", "log_days", "n_lines", "log_units", "log_billed", "is_company", "is_person", "hour",
            "weekday", "month", "cat_mismatch", "renter_rate", "renter_rate_n", "category_rate", "category_rate_n"]


def _renter_history(features: DataFrame, train: DataFrame, rent_doc: DataFrame, overall) -> DataFrame:
    """Smoothed late rate of the renter's training documents returned before this document left.

    Returns are events and issues are lookups on one time line per renter; a running
    sum over it gives, at each issue, what was known about the renter at that moment.
    """
    returns = train.join(rent_doc.select(DOC, "date_return"), on=DOC, how="inner").select(
        "id", F.col("date_return").alias("_t"), F.lit(1).alias("_order"), F.col("late").alias("_late"),
        F.lit(1).alias("_n"), F.lit(None).cast("long").alias(DOC))
    issues = rent_doc.where(F.col("date_leave").isNotNull()).select(
        "id", F.col("date_leave").alias("_t"), F.lit(0).alias("_order"), F.lit(0.0).alias("_late"),
        F.lit(0).alias("_n"), DOC)
    w = Window.partitionBy("id").orderBy("_t", "_order").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = returns.unionByName(issues).where(F.col("id").isNotNull()).select(
        DOC, F.sum("_late").over(w).alias("_s"), F.sum("_n").over(w).alias("_k"), "_order"
    ).where(F.col("_order") == 0).drop("_order")
    x = features.join(known, on=DOC, how="left")
    s = F.coalesce(F.col("_s"), F.lit(0.0))
    n = F.coalesce(F.col("_k"), F.lit(0))
    return x.withColumn("renter_rate", (s + overall * PRIOR_WEIGHT) / (n + PRIOR_WEIGHT)) \
        .withColumn("renter_rate_n", F.log1p(n.cast("double"))).drop("_s", "_k")


def predict_late_return(db: Db, holdout: DataFrame | None = None, seed: int = 7) -> DataFrame:
    """Chance that each issued document comes back late, from a model of returned documents.

    Features are known when the goods leave: agreed days, lines, units and billed
    total, renter subtype, issue hour, weekday and month, whether the document's
    category differs from the renter's, the renter's late rate over documents
    returned before this one left, and the category's late rate.  A logistic
    regression on standardised features is trained on returned documents.

    ``holdout`` (column ``number_rent_doc``) lists documents whose labels and return
    times must not be used for training; they are still scored.
    """
    labels = late_labels(db["rent_doc"])
    train_labels = labels if holdout is None else labels.join(holdout.select(DOC), on=DOC, how="left_anti")
    base = _issue_features(db)
    train = base.join(train_labels, on=DOC, how="inner").select(DOC, "id", "cat_number", "late")
    overall = train.agg(F.avg("late")).scalar()
    x = _renter_history(base, train, db["rent_doc"], overall)
    x = _rate_feature(x, train, "cat_number", "category_rate", overall).checkpoint()
    training = x.join(train_labels, on=DOC, how="inner")
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="_raw", handleInvalid="keep"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="late", maxIter=50, regParam=0.001),
    ]).fit(training)
    scored = model.transform(x)
    p = vector_to_array(F.col("probability"))[1]
    return scored.select(DOC, F.least(F.greatest(F.coalesce(p, F.lit(0.0)), F.lit(0.0)), F.lit(1.0))
                         .alias("p_late"))


def forecast_article_demand(db: Db, horizon_weeks: int = 4, alpha: float = 0.3, last_week=None) -> DataFrame:
    """Units of each article expected in each of the ``horizon_weeks`` weeks after ``last_week``.

    Units rented per article and issue week are smoothed exponentially over all weeks:
    ``alpha`` is the weight of the latest one, and weeks without rentals count as zero.
    Every line is weighted by the age of its week, so only one sum per article is kept.
    The smoothed level is the forecast for every coming week.  ``last_week`` (its
    Monday) is by default the last week that the documents cover to its end.
    """
    docs = db["rent_doc"].where(F.col("date_leave").isNotNull()).select(
        DOC, F.to_date("date_leave").alias("day"), F.date_trunc("week", F.col("date_leave")).cast("date").alias("week"))
    lines = db["rent_line"].select(DOC, "article", "rent_quantity").join(docs.select(DOC, "week"), on=DOC, how="inner")
    complete = F.date_sub(F.trunc(F.date_add(F.max("day"), 1), "week"), 7)
    end = F.lit(last_week).cast("date") if last_week is not None else docs.agg(complete).scalar()
    weeks = F.datediff(end, docs.agg(F.min("week")).scalar()) / 7 + 1
    age = (F.datediff(end, F.col("week")) / 7).cast("int")
    level = lines.where(age >= 0).groupBy("article").agg(
        F.sum(F.col("rent_quantity") * F.lit(alpha) * F.pow(F.lit(1.0 - alpha), age)).alias("level"))
    products = db["product"].select("article").join(level, on="article", how="left")
    steps = F.explode(F.sequence(F.lit(1), F.lit(horizon_weeks))).alias("step")
    return products.select("article", F.coalesce(F.col("level"), F.lit(0.0)).alias("level"), steps).select(
        "article", F.date_add(end, F.col("step") * 7).alias("week_start"), "step",
        (F.col("level") / (1.0 - F.pow(F.lit(1.0 - alpha), weeks))).alias("forecast_units"))


def payment_anomaly_scores(db: Db) -> DataFrame:
    """Score recorded payments and payment requests in [0, 1] by how unusual they look.

    Parts: distance of the amount from the document's amount due, distance from
    the renter's usual payment (median and median absolute deviation of its
    recorded payments), an unknown payment type and an unknown document.  A distance
    x counts as x / (1 + x), so a larger one always scores higher.
    """
    due = amount_due(db["rent_line"]).select(DOC, F.col("amount_due").cast("double").alias("due"))
    docs = db["rent_doc"].select(DOC, "id", F.lit(True).alias("_doc"))
    recorded = db["payment"].select(F.lit("payment").alias("source"), F.lit(None).cast("long").alias("seq"),
                                    DOC, "pay_type", "paid_sum")
    requests = db["payment_request"].dropDuplicates(["seq"]).select(
        F.lit("payment_request").alias("source"), "seq", DOC, "pay_type", "paid_sum")
    rows = recorded.unionByName(requests).join(docs, on=DOC, how="left").join(due, on=DOC, how="left") \
        .withColumn("paid", F.col("paid_sum").cast("double"))
    history = db["payment"].select(DOC, F.col("paid_sum").cast("double").alias("paid")).join(docs, on=DOC)
    med = history.groupBy("id").agg(F.percentile_approx("paid", 0.5, 1000).alias("_med"))
    mad = history.join(med, on="id").groupBy("id").agg(
        F.percentile_approx(F.abs(F.col("paid") - F.col("_med")), 0.5, 1000).alias("_mad"))
    rows = rows.join(med, on="id", how="left").join(mad, on="id", how="left")

    def bounded(c):
        return c / (1.0 + c)

    amount_part = F.when(F.col("paid").isNull() | F.col("due").isNull(), F.lit(1.0)).otherwise(
        bounded(F.abs(F.col("paid") - F.col("due")) / F.greatest(F.abs(F.col("due")), F.lit(1.0))))
    renter_part = F.coalesce(
        bounded(F.abs(F.col("paid") - F.col("_med")) / F.greatest(F.col("_mad"), F.lit(1.0))), F.lit(0.0))
    type_part = F.when(F.col("pay_type").isin(1, 2, 3), F.lit(0.0)).otherwise(F.lit(1.0))
    doc_part = F.when(F.col("_doc"), F.lit(0.0)).otherwise(F.lit(1.0))
    score = 0.5 * amount_part + 0.3 * renter_part + 0.1 * type_part + 0.1 * doc_part
    return rows.select("source", "seq", DOC, "id", "paid_sum", F.col("due").alias("amount_due"),
                       score.alias("anomaly_score"))
