"""Line rules: held quantities, the stock check, stock changes and line pricing.

A line request asks to hold ``rent_quantity`` units of an article on a document.
It may take what is in stock plus what the same document already holds of that
article; on acceptance stock becomes ``stock + previous - requested`` and the line
is inserted or replaced and repriced at ``quantity x tariff x agreed days``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentflow.sources.schemas import MONEY_SUM

Db = Mapping[str, DataFrame]

DOC = "number_rent_doc"


def stored_lines(rent_line: DataFrame) -> DataFrame:
    """Stored line per (document, article) under the names used when matching requests."""
    return rent_line.select(
        DOC, "article",
        F.col("rent_quantity").alias("old_quantity"),
        F.col("price").alias("old_price"),
        F.lit(True).alias("has_line"),
    )


def previous_quantity(requests: DataFrame, rent_line: DataFrame) -> DataFrame:
    """``previous_quantity`` held by the request's (document, article), 0 if none or NULL; ``is_update``."""
    joined = requests.join(stored_lines(rent_line), on=[DOC, "article"], how="left")
    return joined.withColumn("previous_quantity", F.coalesce(F.col("old_quantity"), F.lit(0)).cast("int")) \
        .withColumn("is_update", F.coalesce(F.col("has_line"), F.lit(False)))


def check_stock(requests: DataFrame, rent_line: DataFrame, product: DataFrame) -> DataFrame:
    """Each request alone: ``in_stock`` when quantity <= stock + previous, both sides known."""
    stock = product.select("article", F.col("quantity").alias("stock"))
    with_prev = previous_quantity(requests, rent_line).join(stock, on="article", how="left")
    return with_prev.withColumn(
        "in_stock",
        F.coalesce(F.col("rent_quantity") <= F.col("stock") + F.col("previous_quantity"), F.lit(False)))


def adjust_stock(product: DataFrame, changes: DataFrame) -> DataFrame:
    """Product stock plus the sum of ``previous_quantity - rent_quantity`` of its accepted changes.

    Changes are summed per article first (a partial aggregation), so a popular
    article costs no more than any other when they meet the product table.
    """
    per_article = changes.groupBy("article").agg(
        F.sum(F.col("previous_quantity").cast("long") - F.col("rent_quantity").cast("long")).alias("_delta"))
    return product.join(per_article, on="article", how="left").select(
        *[F.col(c) for c in product.columns if c != "quantity"],
        (F.col("quantity").cast("long") + F.coalesce(F.col("_delta"), F.lit(0))).alias("quantity"),
    ).select(*product.columns)


def unit_prices(keys: DataFrame, rent_doc: DataFrame, price_item: DataFrame) -> DataFrame:
    """Per (document, article) in ``keys``: tariff of the document's price list times its agreed days.

    NULL when the document, its price list, the tariff or the days are missing.
    """
    docs = rent_doc.select(DOC, "price_number", "time_for_rent")
    tariffs = price_item.select("price_number", "article", F.col("price").alias("tariff"))
    return (
        keys.join(docs, on=DOC, how="left")
        .join(tariffs, on=["price_number", "article"], how="left")
        .withColumn("unit_price", F.col("tariff") * F.col("time_for_rent"))
        .drop("price_number", "tariff", "time_for_rent")
    )


def line_total(quantity: str = "rent_quantity", unit: str = "unit_price"):
    """Quantity times the unit price, exact, as ``decimal(38,4)``."""
    return (F.col(quantity) * F.col(unit)).cast(MONEY_SUM)


def price_lines(db: Db) -> DataFrame:
    """Every stored line repriced at the current tariff; ``changed`` when the total differs."""
    lines = db["rent_line"].select(DOC, "article", "rent_quantity", F.col("price").alias("old_price"))
    priced = unit_prices(lines, db["rent_doc"], db["price_item"])
    new_price = line_total()
    return priced.select(
        DOC, "article", "rent_quantity", "old_price",
        new_price.alias("new_price"),
        (~F.col("old_price").eqNullSafe(new_price)).alias("changed"),
    )


def change_images(requests: DataFrame, rent_line: DataFrame) -> DataFrame:
    """Old and new image of the line each request would write; ``insert`` or ``update``."""
    joined = requests.join(stored_lines(rent_line), on=[DOC, "article"], how="left")
    return joined.select(
        "seq", DOC, "article",
        F.col("rent_quantity").alias("new_quantity"),
        "old_quantity", "old_price",
        F.when(F.col("has_line"), F.lit("update")).otherwise(F.lit("insert")).alias("change_kind"),
    )
