"""The five rental reports worked out row by row in plain Python, to compare the Spark jobs with."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from math import trunc

import pyarrow.parquet as pq

from rentflow.sources.schemas import RENTAL_TABLES


def stored_rows(path: str) -> dict[str, list[dict]]:
    """Every rental table under ``path`` as a list of rows."""
    return {name: pq.read_table(os.path.join(path, f"{name}.parquet")).to_pylist() for name in RENTAL_TABLES}


def total(values):
    """Sum of what is known, or None if nothing is."""
    known = [v for v in values if v is not None]
    return sum(known) if known else None


class Model:
    def __init__(self, tables: dict[str, list[dict]], as_of: dt.datetime):
        self.tables, self.as_of = tables, as_of
        self.docs = {d["number_rent_doc"]: d for d in tables["rent_doc"]}
        self.by_doc, self.by_article, self.by_renter = defaultdict(list), defaultdict(list), defaultdict(list)
        for line in tables.get("rent_line", []):
            self.by_doc[line["number_rent_doc"]].append(line)
            self.by_article[line["article"]].append(line)
        for doc in self.docs.values():
            self.by_renter[doc["id"]].append(doc)
        self.paid = {p["number_rent_doc"]: p["paid_sum"] for p in tables.get("payment", [])}
        self.firms = {r["id"]: r["firm_name"] for r in tables.get("legal_person", [])}
        self.people = {r["id"]: r["fio"] for r in tables.get("private_person", [])}

    def days_late(self, doc: dict | None) -> int | None:
        """Calendar days from due to end if the document is overdue, else None."""
        if not doc or doc["date_leave"] is None or doc["time_for_rent"] is None:
            return None
        due, end = doc["date_leave"] + dt.timedelta(days=doc["time_for_rent"]), doc["date_return"] or self.as_of
        return (end.date() - due.date()).days if end > due else None

    def name(self, renter: int) -> str | None:
        firm = self.firms.get(renter)
        return self.people.get(renter) if firm is None else firm

    def product_rentals(self) -> list[tuple]:
        out = []
        for p in sorted(self.tables["product"], key=lambda p: p["article"]):
            number, lines = str(p["article"]), self.by_article[p["article"]]
            late = [0 if self.days_late(self.docs.get(x["number_rent_doc"])) is None else x["rent_quantity"] for x in lines]
            label = p["product_name"] and f"{p['product_name']} - art. {number if len(number) < 4 else '*'}"
            out.append((label, p["manufacturer"], p["quantity"], total(x["rent_quantity"] for x in lines),
                        total(late) if lines else 0))
        return out

    def joined(self, renter: int) -> list[tuple[dict, dict, Decimal | None]]:
        """(document, line, payment) of a renter; a document without lines has one empty one."""
        nothing = {"price": None, "rent_quantity": None}
        return [(doc, line, self.paid.get(doc["number_rent_doc"])) for doc in self.by_renter.get(renter, [])
                for line in self.by_doc.get(doc["number_rent_doc"]) or [nothing]]

    def penalty(self, doc: dict, line: dict) -> Decimal | None:
        days = self.days_late(doc)
        if days is None or line["price"] is None:
            return Decimal(0) if days is None else None
        return (line["price"] * days / 100).quantize(Decimal("0.01"), ROUND_HALF_UP)

    def renter_accounts(self) -> list[tuple]:
        out = []
        for r in self.tables["renter"]:
            rows = self.joined(r["id"])
            out.append((
                r["cat_number"], self.name(r["id"]), r["adress"], r["phone"], len(self.by_renter.get(r["id"], [])),
                total(line["price"] for _, line, _ in rows), total(paid for *_, paid in rows),
                sum(self.days_late(doc) is not None for doc, *_ in rows),
                total(self.penalty(doc, line) for doc, line, _ in rows) if rows else Decimal(0),
                int(any(d["date_leave"] and not d["date_return"] for d, *_ in rows))))
        return out

    def top_products(self) -> list[tuple]:
        renters, out = {r["id"] for r in self.tables["renter"]}, []
        for p in self.tables["product"]:
            pairs = [(x, doc) for x in self.by_article[p["article"]]
                     if (doc := self.docs.get(x["number_rent_doc"])) and doc["id"] in renters]
            days = [doc["time_for_rent"] for _, doc in pairs if doc["time_for_rent"] is not None]
            if days:
                out.append((
                    p["manufacturer"] and f"{p['manufacturer']} - art. {p['article']}", sum(days),
                    trunc(Fraction(sum(days), len(days))), len(pairs), len({doc["id"] for _, doc in pairs}),
                    total(x["price"] for x, _ in pairs), p["quantity"], total(x["rent_quantity"] for x, _ in pairs)))
        return [row for row in out if row[1] == max(r[1] for r in out)]

    def top_renters(self) -> list[tuple]:
        out = []
        for r in self.tables["renter"]:
            rows = self.joined(r["id"])
            paid = {p for *_, p in rows if p is not None}
            out.append((
                r["cat_number"], self.name(r["id"]), r["adress"], r["phone"], len(self.by_renter.get(r["id"], [])),
                total(line["price"] for _, line, _ in rows), sum(paid) if paid else None,
                total(line["rent_quantity"] for _, line, _ in rows),
                total(line["rent_quantity"] if d["date_leave"] and not d["date_return"] else 0 for d, line, _ in rows) if rows else 0,
                total(d["time_for_rent"] for d, *_ in rows)))
        most = max(row[4] for row in out)
        return [row for row in out if row[4] == most]

    def top_categories(self) -> list[tuple]:
        lists = {p["price_number"]: p["cat_number"] for p in self.tables["price_list"]}
        docs = Counter(d["cat_number"] for d in self.tables["rent_doc"])
        renters = Counter(r["cat_number"] for r in self.tables["renter"])
        by_name = defaultdict(list)
        for c in self.tables["category"]:
            number = c["cat_number"]
            articles = [i["article"] for i in self.tables["price_item"]
                        if i["cat_number"] == number == lists.get(i["price_number"])]
            if articles and docs[number] and renters[number]:
                by_name[c["cat_name"]].append((number, articles))
        out = []
        for name, found in by_name.items():
            numbers = {number for number, _ in found}
            weighted = [(sum(a) * docs[n] * renters[n], len(a) * docs[n] * renters[n]) for n, a in found]
            out.append((
                name, trunc(Fraction(sum(w[0] for w in weighted), sum(w[1] for w in weighted))),
                len({i["article"] for i in self.tables["price_item"]}), sum(docs[n] for n in numbers),
                sum(renters[n] for n in numbers),
                len({d["id"] for d in self.tables["rent_doc"] if d["cat_number"] in numbers and d["id"] is not None})))
        return [row for row in out if row[3] == max(r[3] for r in out)]
