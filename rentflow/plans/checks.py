"""Data-quality checks over the rental tables.

Each check reads only the columns it needs and aggregates the large side per key
before any join, so hot keys (one article on a tenth of all lines, one renter
with many documents) are absorbed by partial aggregation.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentflow.operators.payments import amount_due
from rentflow.sources.schemas import MONEY_SUM

Db = Mapping[str, DataFrame]
DOC = "number_rent_doc"

# Foreign keys checked for orphans: (child table, column, parent table, parent key).
REFERENCES = (
    ("legal_person", "id", "renter", "id"),
    ("private_person", "id", "renter", "id"),
    ("rent_doc", "id", "renter", "id"),
    ("rent_doc", "cat_number", "category", "cat_number"),
    ("renter", "cat_number", "category", "cat_number"),
    ("price_list", "cat_number", "category", "cat_number"),
    ("price_item", "cat_number", "category", "cat_number"),
    ("rent_doc", "price_number", "price_list", "price_number"),
    ("price_item", "price_number", "price_list", "price_number"),
    ("rent_line", "number_rent_doc", "rent_doc", "number_rent_doc"),
    ("payment", "number_rent_doc", "rent_doc", "number_rent_doc"),
    ("rent_line", "article", "product", "article"),
    ("price_item", "article", "product", "article"),
)


def orphan_references(db: Db) -> DataFrame:
    """Per reference ``child.column``: rows checked, NULL values and values with no parent row."""
    results = []
    for child, column, parent, key in REFERENCES:
        per_value = db[child].groupBy(F.col(column).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
        parents = db[parent].select(F.col(key).alias("_v"), F.lit(True).alias("_found"))
        joined = per_value.join(parents, on="_v", how="left")
        results.append(joined.agg(
            F.lit(f"{child}.{column}").alias("reference"),
            F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("checked"),
            F.coalesce(F.sum(F.when(F.col("_v").isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("nulls"),
            F.coalesce(F.sum(F.when(F.col("_v").isNotNull() & F.col("_found").isNull(), F.col("_n"))), F.lit(0))
            .cast("long").alias("orphans"),
        ))
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out


ORPHAN_REFERENCES_SQL = " UNION ALL ".join(
    f"""SELECT '{c}.{col}' AS reference, CAST(COUNT(*) AS BIGINT) AS checked,
       CAST(COUNT(*) FILTER (WHERE x.{col} IS NULL) AS BIGINT) AS nulls,
       CAST(COUNT(*) FILTER (WHERE x.{col} IS NOT NULL AND NOT EXISTS
            (SELECT 1 FROM {p} y WHERE y.{k} = x.{col})) AS BIGINT) AS orphans
    FROM {c} x"""
    for c, col, p, k in REFERENCES
)


def document_state_anomalies(db: Db) -> DataFrame:
    """One row per (document, problem) for each date rule a document breaks."""
    paid = db["payment"].select(DOC, F.lit(True).alias("_has_payment"))
    docs = db["rent_doc"].select(DOC, "date_leave", "date_return", "date_paid", "time_for_rent") \
        .join(paid, on=DOC, how="left")
    has_payment = F.coalesce(F.col("_has_payment"), F.lit(False))
    rules = [
        ("return_before_issue", F.col("date_return") < F.col("date_leave")),
        ("returned_not_issued", F.col("date_return").isNotNull() & F.col("date_leave").isNull()),
        ("paid_date_without_payment", F.col("date_paid").isNotNull() & ~has_payment),
        ("payment_without_paid_date", has_payment & F.col("date_paid").isNull()),
        ("no_agreed_days", F.col("time_for_rent").isNull() | (F.col("time_for_rent") <= 0)),
    ]
    problems = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules])
    return docs.select(DOC, F.explode(F.filter(problems, lambda p: p.isNotNull())).alias("problem"))


DOCUMENT_STATE_ANOMALIES_SQL = """
WITH d AS (SELECT r.*, p.number_rent_doc IS NOT NULL AS has_payment
           FROM rent_doc r LEFT JOIN payment p USING (number_rent_doc))
SELECT number_rent_doc, 'return_before_issue' AS problem FROM d WHERE date_return < date_leave
UNION ALL SELECT number_rent_doc, 'returned_not_issued' FROM d WHERE date_return IS NOT NULL AND date_leave IS NULL
UNION ALL SELECT number_rent_doc, 'paid_date_without_payment' FROM d WHERE date_paid IS NOT NULL AND NOT has_payment
UNION ALL SELECT number_rent_doc, 'payment_without_paid_date' FROM d WHERE has_payment AND date_paid IS NULL
UNION ALL SELECT number_rent_doc, 'no_agreed_days' FROM d WHERE time_for_rent IS NULL OR time_for_rent <= 0
"""


def payment_mismatches(db: Db) -> DataFrame:
    """Recorded payments not exactly equal to their document's amount due (NULL counts as a mismatch)."""
    due = amount_due(db["rent_line"]).select(DOC, "amount_due")
    exists = db["rent_doc"].select(DOC, F.lit(True).alias("_exists"))
    joined = db["payment"].select(DOC, "paid_sum").join(due, on=DOC, how="left").join(exists, on=DOC, how="left")
    return joined.where(~F.coalesce(F.col("paid_sum") == F.col("amount_due"), F.lit(False))).select(
        DOC, "paid_sum", "amount_due",
        (F.col("paid_sum") - F.col("amount_due")).cast(MONEY_SUM).alias("difference"),
        F.coalesce(F.col("_exists"), F.lit(False)).alias("doc_exists"),
    )


PAYMENT_MISMATCHES_SQL = """
WITH due AS (SELECT number_rent_doc, CAST(SUM(price) AS DECIMAL(38,4)) AS amount_due
             FROM rent_line GROUP BY number_rent_doc)
SELECT p.number_rent_doc, p.paid_sum, due.amount_due,
       CAST(p.paid_sum - due.amount_due AS DECIMAL(38,4)) AS difference,
       EXISTS (SELECT 1 FROM rent_doc d WHERE d.number_rent_doc = p.number_rent_doc) AS doc_exists
FROM payment p LEFT JOIN due ON due.number_rent_doc = p.number_rent_doc
WHERE NOT COALESCE(p.paid_sum = due.amount_due, FALSE)
"""


def _disagreement(rows: DataFrame, name: str) -> DataFrame:
    a, b = F.col("_a"), F.col("_b")
    return rows.agg(
        F.lit(name).alias("check"),
        F.count(F.lit(1)).cast("long").alias("compared"),
        F.count(F.when(a.isNotNull() & b.isNotNull() & (a != b), 1)).cast("long").alias("differ"),
        F.count(F.when(a.isNull() | b.isNull(), 1)).cast("long").alias("unknown"),
    )


def category_disagreements(db: Db) -> DataFrame:
    """Rows whose category differs from their parent's: tariffs vs price lists, documents vs renters."""
    items = db["price_item"].select("price_number", F.col("cat_number").alias("_a")).join(
        db["price_list"].select("price_number", F.col("cat_number").alias("_b")), on="price_number", how="inner")
    docs = db["rent_doc"].select("id", F.col("cat_number").alias("_a")).join(
        db["renter"].select("id", F.col("cat_number").alias("_b")), on="id", how="inner")
    return _disagreement(items, "item_vs_list").unionByName(_disagreement(docs, "document_vs_renter"))


CATEGORY_DISAGREEMENTS_SQL = """
SELECT 'item_vs_list' AS "check", CAST(COUNT(*) AS BIGINT) AS compared,
       CAST(COUNT(*) FILTER (WHERE i.cat_number <> l.cat_number) AS BIGINT) AS differ,
       CAST(COUNT(*) FILTER (WHERE i.cat_number IS NULL OR l.cat_number IS NULL) AS BIGINT) AS unknown
FROM price_item i JOIN price_list l ON i.price_number = l.price_number
UNION ALL
SELECT 'document_vs_renter', CAST(COUNT(*) AS BIGINT),
       CAST(COUNT(*) FILTER (WHERE d.cat_number <> r.cat_number) AS BIGINT),
       CAST(COUNT(*) FILTER (WHERE d.cat_number IS NULL OR r.cat_number IS NULL) AS BIGINT)
FROM rent_doc d JOIN renter r ON d.id = r.id
"""


def price_list_coverage(db: Db) -> DataFrame:
    """Per price list: tariffs, priced existing products, missing and zero tariffs, documents using it."""
    products = db["product"].select("article", F.lit(True).alias("_product"))
    items = db["price_item"].select("price_number", "article", "price").join(products, on="article", how="left")
    per_list = items.groupBy("price_number").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_distinct(F.when(F.col("_product") & F.col("price").isNotNull(), F.col("article")))
        .alias("priced_products"),
        F.count(F.when(F.col("price").isNull(), 1)).alias("null_tariffs"),
        F.count(F.when(F.col("price") == 0, 1)).alias("zero_tariffs"),
    )
    docs = db["rent_doc"].groupBy("price_number").agg(F.count(F.lit(1)).alias("documents"))
    return db["price_list"].select("price_number", "cat_number") \
        .join(per_list, on="price_number", how="left").join(docs, on="price_number", how="left").select(
            "price_number", "cat_number",
            *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
              for c in ("items", "priced_products", "null_tariffs", "zero_tariffs", "documents")])


PRICE_LIST_COVERAGE_SQL = """
SELECT l.price_number, l.cat_number,
  CAST((SELECT COUNT(*) FROM price_item i WHERE i.price_number = l.price_number) AS BIGINT) AS items,
  CAST((SELECT COUNT(DISTINCT i.article) FROM price_item i JOIN product p ON p.article = i.article
        WHERE i.price_number = l.price_number AND i.price IS NOT NULL) AS BIGINT) AS priced_products,
  CAST((SELECT COUNT(*) FROM price_item i WHERE i.price_number = l.price_number AND i.price IS NULL) AS BIGINT)
    AS null_tariffs,
  CAST((SELECT COUNT(*) FROM price_item i WHERE i.price_number = l.price_number AND i.price = 0) AS BIGINT)
    AS zero_tariffs,
  CAST((SELECT COUNT(*) FROM rent_doc d WHERE d.price_number = l.price_number) AS BIGINT) AS documents
FROM price_list l
"""


def phone_digits(phone: str = "phone"):
    """The phone number with every character other than 0-9 removed; NULL when nothing is left."""
    digits = F.regexp_replace(F.col(phone), "[^0-9]", "")
    return F.when(F.length(digits) > 0, digits)


def shared_phone_renters(db: Db) -> DataFrame:
    """Digit strings of phone numbers held by two or more renters."""
    renters = db["renter"].select("id", phone_digits().alias("phone_digits")).where(F.col("phone_digits").isNotNull())
    return renters.groupBy("phone_digits").agg(
        F.count_distinct("id").cast("long").alias("renters"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
    ).where(F.col("renters") >= 2)


SHARED_PHONE_RENTERS_SQL = """
SELECT regexp_replace(phone, '[^0-9]', '', 'g') AS phone_digits, CAST(COUNT(DISTINCT id) AS BIGINT) AS renters,
       MIN(id) AS min_id, MAX(id) AS max_id
FROM renter WHERE length(regexp_replace(phone, '[^0-9]', '', 'g')) > 0
GROUP BY 1 HAVING COUNT(DISTINCT id) >= 2
"""


def category_matching_items(db: Db) -> DataFrame:
    """Per category: its price lists and the tariffs on them that carry the same category."""
    lists = db["price_list"].select("price_number", "cat_number")
    list_counts = lists.groupBy("cat_number").agg(F.count(F.lit(1)).alias("lists"))
    items = db["price_item"].select("price_number", "article", F.col("cat_number").alias("_item_cat"))
    matching = items.join(lists, on="price_number", how="inner") \
        .where(F.col("_item_cat") == F.col("cat_number")).groupBy("cat_number").agg(
            F.count(F.lit(1)).alias("matching_items"),
            F.sum(F.col("article").cast("decimal(38,0)")).alias("article_sum"),
            F.count_distinct("article").alias("distinct_articles"))
    return db["category"].select("cat_number", "cat_name") \
        .join(list_counts, on="cat_number", how="left").join(matching, on="cat_number", how="left").select(
            "cat_number", "cat_name",
            F.coalesce(F.col("lists"), F.lit(0)).cast("long").alias("lists"),
            F.coalesce(F.col("matching_items"), F.lit(0)).cast("long").alias("matching_items"),
            F.col("article_sum").cast("decimal(38,0)").alias("article_sum"),
            F.coalesce(F.col("distinct_articles"), F.lit(0)).cast("long").alias("distinct_articles"))


CATEGORY_MATCHING_ITEMS_SQL = """
SELECT c.cat_number, c.cat_name,
  CAST((SELECT COUNT(*) FROM price_list l WHERE l.cat_number = c.cat_number) AS BIGINT) AS lists,
  CAST((SELECT COUNT(*) FROM price_list l JOIN price_item i ON i.price_number = l.price_number
        WHERE l.cat_number = c.cat_number AND i.cat_number = c.cat_number) AS BIGINT) AS matching_items,
  (SELECT CAST(SUM(i.article) AS DECIMAL(38,0)) FROM price_list l JOIN price_item i ON i.price_number = l.price_number
        WHERE l.cat_number = c.cat_number AND i.cat_number = c.cat_number) AS article_sum,
  CAST((SELECT COUNT(DISTINCT i.article) FROM price_list l JOIN price_item i ON i.price_number = l.price_number
        WHERE l.cat_number = c.cat_number AND i.cat_number = c.cat_number) AS BIGINT) AS distinct_articles
FROM category c
"""


def unpriced_lines(db: Db) -> DataFrame:
    """Lines without a total and the first missing input that explains it."""
    lines = db["rent_line"].where(F.col("price").isNull()).select(DOC, "article", "rent_quantity")
    docs = db["rent_doc"].select(DOC, "price_number", "time_for_rent", F.lit(True).alias("_doc"))
    lists = db["price_list"].select("price_number", F.lit(True).alias("_list"))
    tariffs = db["price_item"].where(F.col("price").isNotNull()).select(
        "price_number", "article", F.lit(True).alias("_tariff"))
    joined = (lines.join(docs, on=DOC, how="left").join(lists, on="price_number", how="left")
              .join(tariffs, on=["price_number", "article"], how="left"))
    reason = (F.when(F.col("_doc").isNull(), F.lit("no_document"))
              .when(F.col("_list").isNull(), F.lit("no_price_list"))
              .when(F.col("_tariff").isNull(), F.lit("no_tariff"))
              .when(F.col("rent_quantity").isNull(), F.lit("no_quantity"))
              .when(F.col("time_for_rent").isNull(), F.lit("no_days"))
              .otherwise(F.lit("not_posted")))
    return joined.select(DOC, "article", reason.alias("reason"))


UNPRICED_LINES_SQL = """
SELECT l.number_rent_doc, l.article,
  CASE WHEN d.number_rent_doc IS NULL THEN 'no_document'
       WHEN pl.price_number IS NULL THEN 'no_price_list'
       WHEN i.price IS NULL THEN 'no_tariff'
       WHEN l.rent_quantity IS NULL THEN 'no_quantity'
       WHEN d.time_for_rent IS NULL THEN 'no_days'
       ELSE 'not_posted' END AS reason
FROM rent_line l
LEFT JOIN rent_doc d ON d.number_rent_doc = l.number_rent_doc
LEFT JOIN price_list pl ON pl.price_number = d.price_number
LEFT JOIN price_item i ON i.price_number = d.price_number AND i.article = l.article
WHERE l.price IS NULL
"""


def negative_stock_products(db: Db) -> DataFrame:
    """Products whose stock is negative or missing."""
    q = F.col("quantity")
    return db["product"].where(q.isNull() | (q < 0)).select(
        "article", "quantity", F.when(q.isNull(), F.lit("missing")).otherwise(F.lit("negative")).alias("problem"))


NEGATIVE_STOCK_PRODUCTS_SQL = """
SELECT article, quantity, CASE WHEN quantity IS NULL THEN 'missing' ELSE 'negative' END AS problem
FROM product WHERE quantity IS NULL OR quantity < 0
"""


def renters_without_documents(db: Db) -> DataFrame:
    """Renters that no document names."""
    return db["renter"].select("id", "cat_number", "adress", "phone") \
        .join(db["rent_doc"].select("id"), on="id", how="left_anti")


RENTERS_WITHOUT_DOCUMENTS_SQL = """
SELECT id, cat_number, adress, phone FROM renter r
WHERE NOT EXISTS (SELECT 1 FROM rent_doc d WHERE d.id = r.id)
"""


def products_never_rented(db: Db) -> DataFrame:
    """Products on no rental line."""
    return db["product"].select("article", "product_name", "manufacturer", "quantity") \
        .join(db["rent_line"].select("article"), on="article", how="left_anti")


PRODUCTS_NEVER_RENTED_SQL = """
SELECT article, product_name, manufacturer, quantity FROM product p
WHERE NOT EXISTS (SELECT 1 FROM rent_line l WHERE l.article = p.article)
"""


def document_state():
    """``not_issued``, ``out`` or ``returned`` from the issue and return times."""
    return (F.when(F.col("date_leave").isNull(), F.lit("not_issued"))
            .when(F.col("date_return").isNull(), F.lit("out"))
            .otherwise(F.lit("returned")))


def documents_without_lines(db: Db) -> DataFrame:
    """Documents that have no lines, with their state."""
    return db["rent_doc"].select(DOC, "id", "date_leave", "date_return") \
        .join(db["rent_line"].select(DOC), on=DOC, how="left_anti") \
        .select(DOC, "id", document_state().alias("state"))


DOCUMENTS_WITHOUT_LINES_SQL = """
SELECT number_rent_doc, id,
  CASE WHEN date_leave IS NULL THEN 'not_issued' WHEN date_return IS NULL THEN 'out' ELSE 'returned' END AS state
FROM rent_doc d WHERE NOT EXISTS (SELECT 1 FROM rent_line l WHERE l.number_rent_doc = d.number_rent_doc)
"""
