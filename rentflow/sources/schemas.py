"""Declared schemas of the rental tables, the two request feeds and their receipt times.

Tables are always read with these schemas, never with inference.  Integer keys
are 64-bit, quantities and days 32-bit, money ``decimal(19,4)`` and times carry
no time zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(19, 4)
MONEY_SUM = T.DecimalType(38, 4)
PENALTY = T.DecimalType(38, 2)

SCHEMAS: dict[str, T.StructType] = {
    "category": T.StructType([
        T.StructField("cat_number", T.LongType()),
        T.StructField("cat_name", T.StringType()),
    ]),
    "price_list": T.StructType([
        T.StructField("price_number", T.LongType()),
        T.StructField("cat_number", T.LongType()),
    ]),
    "price_item": T.StructType([
        T.StructField("price_number", T.LongType()),
        T.StructField("article", T.LongType()),
        T.StructField("cat_number", T.LongType()),
        T.StructField("price", MONEY),
    ]),
    "product": T.StructType([
        T.StructField("article", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("manufacturer", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
    ]),
    "renter": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("cat_number", T.LongType()),
        T.StructField("adress", T.StringType()),
        T.StructField("phone", T.StringType()),
    ]),
    "legal_person": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("firm_name", T.StringType()),
    ]),
    "private_person": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("fio", T.StringType()),
    ]),
    "rent_doc": T.StructType([
        T.StructField("number_rent_doc", T.LongType()),
        T.StructField("id", T.LongType()),
        T.StructField("cat_number", T.LongType()),
        T.StructField("price_number", T.LongType()),
        T.StructField("time_for_rent", T.IntegerType()),
        T.StructField("date_leave", T.TimestampNTZType()),
        T.StructField("date_return", T.TimestampNTZType()),
        T.StructField("date_paid", T.TimestampNTZType()),
    ]),
    "rent_line": T.StructType([
        T.StructField("number_rent_doc", T.LongType()),
        T.StructField("article", T.LongType()),
        T.StructField("rent_quantity", T.IntegerType()),
        T.StructField("price", MONEY),
    ]),
    "payment": T.StructType([
        T.StructField("number_rent_doc", T.LongType()),
        T.StructField("pay_type", T.IntegerType()),
        T.StructField("date_paid", T.TimestampNTZType()),
        T.StructField("paid_sum", MONEY),
    ]),
    "payment_request": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("number_rent_doc", T.LongType()),
        T.StructField("pay_type", T.IntegerType()),
        T.StructField("date_paid", T.TimestampNTZType()),
        T.StructField("paid_sum", MONEY),
    ]),
    "line_request": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("number_rent_doc", T.LongType()),
        T.StructField("article", T.LongType()),
        T.StructField("rent_quantity", T.IntegerType()),
        T.StructField("price", MONEY),
    ]),
    "request_receipt": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]),
}

# Key columns of each stored table; every key is unique and never NULL in clean data.
KEYS: dict[str, tuple[str, ...]] = {
    "category": ("cat_number",),
    "price_list": ("price_number",),
    "price_item": ("price_number", "article"),
    "product": ("article",),
    "renter": ("id",),
    "legal_person": ("id",),
    "private_person": ("id",),
    "rent_doc": ("number_rent_doc",),
    "rent_line": ("number_rent_doc", "article"),
    "payment": ("number_rent_doc",),
}

RENTAL_TABLES: tuple[str, ...] = tuple(KEYS)
REQUEST_FEEDS: tuple[str, ...] = ("payment_request", "line_request")
