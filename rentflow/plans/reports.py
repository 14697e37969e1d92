"""The five rental reports.

All five follow the same recipe: aggregate the large tables (lines, documents)
to one row per document, then per renter / product / category, and only then join
the small side tables.  This keeps every join on a key whose groups are bounded
and lets partial aggregation absorb hot keys (one renter or one article holding a
large share of the rows).  The "top" reports keep every row tied for the maximum
through a scalar subquery, never through a single-partition window.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentflow.functions.rental import (
    due_time,
    end_time,
    int_avg,
    is_out,
    is_overdue,
    late_penalty,
    long_label,
    short_label,
)
from rentflow.operators.relational import top_with_ties
from rentflow.sources.schemas import MONEY_SUM, PENALTY
from rentflow.sources.sinks import saved

Db = Mapping[str, DataFrame]


def document_facts(db: Db, as_of: dt.datetime | None) -> DataFrame:
    """One row per document with its lines folded in, as the renter reports need them.

    A document joined to its lines gives one row per line, or one row without a line;
    ``rows`` counts those joined rows so later sums can repeat per-document values the
    way a row-level join would, without materialising the join.
    """
    docs = db["rent_doc"].select(
        "number_rent_doc", "id", "time_for_rent",
        is_overdue(as_of).alias("overdue"),
        is_out().alias("out"),
        due_time().alias("due"),
        end_time(as_of).alias("end"),
    )
    lines = db["rent_line"].select("number_rent_doc", "article", "rent_quantity", "price")
    joined = docs.join(lines, on="number_rent_doc", how="left")
    per_doc = joined.groupBy("number_rent_doc").agg(
        F.first("id").alias("id"),
        F.first("time_for_rent").alias("time_for_rent"),
        F.first("overdue").alias("overdue"),
        F.first("out").alias("out"),
        F.count(F.lit(1)).alias("rows"),
        F.sum("price").alias("sum_price"),
        F.sum("rent_quantity").alias("units"),
        F.sum(F.when(F.col("overdue"), late_penalty("price", F.col("due"), F.col("end")))
              .otherwise(F.lit(0).cast("decimal(20,2)"))).alias("penalty"),
    )
    payments = db["payment"].select("number_rent_doc", "paid_sum")
    return per_doc.join(payments, on="number_rent_doc", how="left")


def _renter_names(db: Db) -> DataFrame:
    renters = db["renter"].select("id", "cat_number", "adress", "phone")
    legal = db["legal_person"].select("id", "firm_name")
    private = db["private_person"].select("id", "fio")
    return renters.join(legal, on="id", how="left").join(private, on="id", how="left")


def report_product_rentals(db: Db, as_of: dt.datetime | None = None) -> DataFrame:
    """Per product: label, manufacturer, stock, units ever rented and units on overdue documents.

    Lines are folded per article before meeting the product table; a product without
    lines still gives its row (``in_rent`` NULL, ``bad_rent`` 0).  Sorted by article.
    """
    docs = db["rent_doc"].select("number_rent_doc", is_overdue(as_of).alias("overdue"))
    lines = db["rent_line"].select("number_rent_doc", "article", "rent_quantity")
    per_article = (
        lines.join(docs, on="number_rent_doc", how="left")
        .groupBy("article")
        .agg(
            F.sum("rent_quantity").alias("in_rent"),
            F.sum(F.when(F.coalesce(F.col("overdue"), F.lit(False)), F.col("rent_quantity"))
                  .otherwise(F.lit(0))).alias("bad_rent"),
            F.lit(True).alias("has_lines"),
        )
    )
    products = db["product"].select("article", "product_name", "manufacturer", "quantity")
    return (
        products.join(per_article, on="article", how="left")
        .orderBy("article")
        .select(
            short_label("product_name", "article").alias("name_art"),
            "manufacturer",
            "quantity",
            F.col("in_rent").cast("long").alias("in_rent"),
            F.when(F.col("has_lines"), F.col("bad_rent")).otherwise(F.lit(0)).cast("long").alias("bad_rent"),
        )
    )


def report_renter_accounts(db: Db, as_of: dt.datetime | None = None,
                           facts: DataFrame | None = None) -> DataFrame:
    """Per renter: documents, billed total, payments, overdue rows, late penalty, goods still out.

    Payments and overdue flags repeat once per joined line row, as in a plain
    renter-document-line-payment join; the per-document facts carry that row count.
    Sorted by category, NULL first, then by renter, so that a large category is sorted by
    many tasks.  ``facts`` may pass in ``document_facts(db, as_of)``
    already computed.
    """
    facts = facts if facts is not None else document_facts(db, as_of)
    per_renter = facts.groupBy("id").agg(
        F.count("number_rent_doc").alias("cont_docrent"),
        F.sum("sum_price").alias("sum_price"),
        F.sum(F.col("paid_sum") * F.col("rows").cast("int")).alias("paid"),
        F.sum(F.when(F.col("overdue"), F.col("rows")).otherwise(F.lit(0))).alias("bad_rent_doc"),
        F.sum("penalty").alias("penalty"),
        F.max(F.col("out").cast("long")).alias("not_return"),
        F.lit(True).alias("has_docs"),
    )
    named = _renter_names(db).join(per_renter, on="id", how="left")
    return (
        named.orderBy(F.col("cat_number").asc_nulls_first(), "id")
        .select(
            "cat_number",
            F.coalesce("firm_name", "fio").alias("name"),
            "adress",
            "phone",
            F.coalesce(F.col("cont_docrent"), F.lit(0)).cast("long").alias("cont_docrent"),
            F.col("sum_price").cast(MONEY_SUM).alias("sum_price"),
            F.col("paid").cast(MONEY_SUM).alias("paid"),
            F.coalesce(F.col("bad_rent_doc"), F.lit(0)).cast("long").alias("bad_rent_doc"),
            F.when(F.col("has_docs"), F.col("penalty")).otherwise(F.lit(0)).cast(PENALTY).alias("penalty"),
            F.coalesce(F.col("not_return"), F.lit(0)).cast("long").alias("not_return"),
        )
    )


def report_top_products(db: Db) -> DataFrame:
    """Products with the greatest total agreed rental days, every tie kept.

    Counts only lines whose document exists and whose document's renter exists.  The
    sums per product are written once, for the maximum and the rows that reach it.
    Distinct renters are counted only for products that reach it.
    """
    renters = db["renter"].select("id")
    docs = db["rent_doc"].select("number_rent_doc", "id", "time_for_rent").join(renters, on="id", how="left_semi")
    lines = db["rent_line"].select("number_rent_doc", "article", "rent_quantity", "price")
    per_article = (
        lines.join(docs, on="number_rent_doc", how="inner")
        .groupBy("article")
        .agg(
            F.sum("time_for_rent").alias("sum_time_rent"),
            F.count("time_for_rent").alias("_days_counted"),
            F.count(F.lit(1)).alias("maxcount_docrent"),
            F.sum("price").alias("sum_price"),
            F.sum("rent_quantity").alias("quatity_in_rent"),
        )
    )
    products = db["product"].select("article", "manufacturer", "quantity")
    grouped = per_article.join(products, on="article", how="inner")
    top = saved(top_with_ties(saved(grouped, "product_days"), "sum_time_rent"), "top_products")
    top_lines = saved(lines.select("number_rent_doc", "article").join(top.select("article"), on="article", how="left_semi"),
                      "top_product_lines")
    count_id = db["rent_doc"].select("number_rent_doc", "id").join(top_lines, on="number_rent_doc", how="inner") \
        .join(renters, on="id", how="left_semi").groupBy("article").agg(F.count_distinct("id").alias("count_id"))
    return top.join(count_id, on="article", how="inner").select(
        long_label("manufacturer", "article").alias("name_art"),
        F.col("sum_time_rent").cast("long").alias("sum_time_rent"),
        int_avg("sum_time_rent", "_days_counted").cast("long").alias("avg_time_rent"),
        F.col("maxcount_docrent").cast("long").alias("maxcount_docrent"),
        F.col("count_id").cast("long").alias("count_id"),
        F.col("sum_price").cast(MONEY_SUM).alias("sum_price"),
        "quantity",
        F.col("quatity_in_rent").cast("long").alias("quatity_in_rent"),
    )


def report_top_renters(db: Db, facts: DataFrame | None = None) -> DataFrame:
    """Renters with the most documents, with billed total, distinct payments, units and days.

    Documents are counted first, and only renters with the most are summed up.  When no
    renter has a document, all tie, and renters with identical names, address, phone and
    category are one row.  ``facts`` may pass in ``document_facts`` computed for any
    report time (none is used here).
    """
    counts = db["rent_doc"].groupBy("id").agg(F.count("number_rent_doc").alias("cont_docrent")) \
        .join(db["renter"].select("id"), on="id", how="left_semi")
    top = saved(top_with_ties(counts, "cont_docrent"), "top_renters")
    if top.isEmpty():
        groups = _renter_names(db).select("firm_name", "fio", "adress", "phone", "cat_number").distinct().select(
            "*",
            F.lit(0).cast("long").alias("cont_docrent"),
            F.lit(None).cast(MONEY_SUM).alias("sum_price"),
            F.lit(None).cast(MONEY_SUM).alias("paid"),
            F.lit(None).cast("long").alias("rent_quantity"),
            F.lit(0).cast("long").alias("on_hands"),
            F.lit(None).cast("long").alias("sum_time_rent"),
        )
    else:
        facts = facts if facts is not None else document_facts(db, None)
        per_renter = facts.join(top.select("id"), on="id", how="left_semi").groupBy("id").agg(
            F.count("number_rent_doc").alias("cont_docrent"),
            F.sum("sum_price").alias("sum_price"),
            F.sum_distinct("paid_sum").alias("paid"),
            F.sum("units").alias("rent_quantity"),
            F.sum(F.when(F.col("out"), F.col("units")).otherwise(F.lit(0))).alias("on_hands"),
            F.sum(F.col("time_for_rent") * F.col("rows")).alias("sum_time_rent"),
        )
        groups = _renter_names(db).join(per_renter, on="id", how="inner")
    return groups.select(
        "cat_number",
        F.coalesce("firm_name", "fio").alias("name"),
        "adress",
        "phone",
        F.col("cont_docrent").cast("long").alias("cont_docrent"),
        F.col("sum_price").cast(MONEY_SUM).alias("sum_price"),
        F.col("paid").cast(MONEY_SUM).alias("paid"),
        F.col("rent_quantity").cast("long").alias("rent_quantity"),
        F.col("on_hands").cast("long").alias("on_hands"),
        F.col("sum_time_rent").cast("long").alias("sum_time_rent"),
    )


def report_top_categories(db: Db) -> DataFrame:
    """Category names with the most documents, averaging the article numbers of matching tariffs.

    A category qualifies when it has a document, a renter and a matching tariff (a
    price item on one of its price lists that carries the same category).  The row
    set of the report is matching tariffs x all tariffs x documents x renters per
    category; every figure is computed from per-category counts instead, so nothing
    of that size is built.  Equal category names pool their categories.
    """
    items = db["price_item"].select("price_number", "article", F.col("cat_number").alias("item_cat"))
    lists = db["price_list"].select("price_number", "cat_number")
    matching = (
        items.join(lists, on="price_number", how="inner")
        .where(F.col("item_cat") == F.col("cat_number"))
        .groupBy("cat_number")
        .agg(F.sum(F.col("article").cast("decimal(38,0)")).alias("article_sum"),
             F.count(F.lit(1)).alias("matching"))
    )
    doc_counts = db["rent_doc"].groupBy("cat_number").agg(F.count(F.lit(1)).alias("docs"))
    renter_counts = db["renter"].groupBy("cat_number").agg(F.count(F.lit(1)).alias("renters"))
    categories = db["category"].select("cat_number", "cat_name")
    qualifying = (
        categories.join(matching, on="cat_number", how="inner")
        .join(doc_counts, on="cat_number", how="inner")
        .join(renter_counts, on="cat_number", how="inner")
    )
    weight = F.col("docs").cast("decimal(38,0)") * F.col("renters").cast("decimal(38,0)")
    per_name = qualifying.groupBy("cat_name").agg(
        F.sum(F.col("article_sum") * weight).cast("decimal(38,0)").alias("_num"),
        F.sum(F.col("matching").cast("decimal(38,0)") * weight).cast("decimal(38,0)").alias("_den"),
        F.sum("docs").alias("count_ndr"),
        F.sum("renters").alias("count_id"),
    )
    executors = (
        db["rent_doc"].select("cat_number", "id").where(F.col("id").isNotNull())
        .join(categories, on="cat_number", how="inner")
        .join(qualifying.select("cat_number"), on="cat_number", how="left_semi")
        .groupBy("cat_name").agg(F.count_distinct("id").alias("id_execution"))
    )
    all_articles = db["price_item"].agg(F.count_distinct("article")).scalar()
    result = per_name.join(executors, on="cat_name", how="left").select(
        "cat_name",
        int_avg("_num", "_den").cast("long").alias("avg_art_un_price"),
        all_articles.cast("long").alias("art_in_cat"),
        F.col("count_ndr").cast("long").alias("count_ndr"),
        F.col("count_id").cast("long").alias("count_id"),
        F.coalesce(F.col("id_execution"), F.lit(0)).cast("long").alias("id_execution"),
    )
    return top_with_ties(result, "count_ndr")
