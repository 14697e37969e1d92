"""A plain serial model of the posting rules, one request at a time, for checking the Spark jobs.

It reads the tables with pandas and applies each distinct request in seq order,
exactly as the rules are stated, keeping every table in Python dictionaries.
"""

from __future__ import annotations

import os
from decimal import Decimal

import pandas as pd


def _read(path: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(path, f"{name}.parquet"))


def _val(v):
    if v is None:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def serial_post(path: str, use_payments: bool = True, use_lines: bool = True):
    """Return (statuses by (kind, seq), final stock by article, final lines by (doc, article), paid docs)."""
    docs = {}
    for r in _read(path, "rent_doc").itertuples(index=False):
        docs[int(r.number_rent_doc)] = (_val(r.price_number), _val(r.time_for_rent))
    paid = set(int(d) for d in _read(path, "payment")["number_rent_doc"])
    stock = {}
    for r in _read(path, "product").itertuples(index=False):
        q = _val(r.quantity)
        stock[int(r.article)] = None if q is None else int(q)
    tariffs = {}
    for r in _read(path, "price_item").itertuples(index=False):
        tariffs[(int(r.price_number), int(r.article))] = _val(r.price)
    lines = {}
    for r in _read(path, "rent_line").itertuples(index=False):
        q = _val(r.rent_quantity)
        lines[(int(r.number_rent_doc), int(r.article))] = [None if q is None else int(q), _val(r.price)]
    extra_lines = []
    feed = []
    if use_payments:
        p = _read(path, "payment_request").drop_duplicates("seq")
        for r in p.itertuples(index=False):
            feed.append((int(r.seq), "payment", _val(r.number_rent_doc), None, None, _val(r.paid_sum)))
    if use_lines:
        ln = _read(path, "line_request").drop_duplicates("seq")
        for r in ln.itertuples(index=False):
            feed.append((int(r.seq), "line", _val(r.number_rent_doc), _val(r.article), _val(r.rent_quantity), None))
    feed.sort(key=lambda t: (t[0], t[1]))

    def due(doc):
        prices = [v[1] for (d, _a), v in lines.items() if d == doc and v[1] is not None]
        return sum(prices, Decimal(0)) if prices else None

    by_doc: dict[int, list] = {}
    for key in lines:
        by_doc.setdefault(key[0], []).append(key)

    def due_fast(doc):
        prices = [lines[k][1] for k in by_doc.get(doc, []) if lines[k][1] is not None]
        return sum(prices, Decimal(0)) if prices else None

    status = {}
    for seq, kind, doc, article, qty, paid_sum in feed:
        doc = None if doc is None else int(doc)
        if kind == "payment":
            if doc is not None and doc in paid:
                s = "ALREADY_PAID"
            elif doc is None or doc not in docs:
                s = "NO_DOCUMENT"
            else:
                d = due_fast(doc)
                if paid_sum is None or d is None or Decimal(paid_sum) != d:
                    s = "WRONG_AMOUNT"
                else:
                    s = "ACCEPTED"
                    paid.add(doc)
        else:
            article = None if article is None else int(article)
            if doc is not None and doc in paid:
                s = "ALREADY_PAID"
            else:
                st = stock.get(article)
                key = (doc, article)
                prev = 0
                if doc is not None and key in lines and lines[key][0] is not None:
                    prev = lines[key][0]
                if qty is None or st is None or not (int(qty) <= st + prev):
                    s = "OUT_OF_STOCK"
                else:
                    s = "ACCEPTED"
                    qty = int(qty)
                    stock[article] = st + prev - qty
                    price = None
                    if doc is not None and doc in docs:
                        pn, days = docs[doc]
                        t = tariffs.get((int(pn), article)) if pn is not None else None
                        if t is not None and days is not None:
                            price = Decimal(qty) * Decimal(t) * Decimal(int(days))
                    if doc is None:
                        extra_lines.append((article, qty, price))
                    else:
                        if key not in lines:
                            by_doc.setdefault(doc, []).append(key)
                        lines[key] = [qty, price]
        status[(kind, seq)] = s
    return status, stock, lines, paid, extra_lines
