"""Posting request feeds with the result of handling each request alone, in ``seq`` order.

Payments
    ALREADY_PAID if the document has a recorded payment or an earlier request for it
    was accepted; NO_DOCUMENT if no document has the number; WRONG_AMOUNT unless the
    amount equals the amount due exactly; else ACCEPTED.  Without line changes in the
    feed, the first valid request of a document is accepted and later ones are
    ALREADY_PAID, so one aggregation per document decides the whole feed.

Lines
    ALREADY_PAID if the document is paid; OUT_OF_STOCK unless the quantity fits in
    stock plus what the document already holds of the article; else ACCEPTED.
    Refused requests take nothing, so acceptance depends on order: requests are
    partitioned by article, sorted by (article, seq) and streamed through one pass
    that carries each article's stock and its documents' open holdings.

Mixed feed
    Lines set the amounts that payments must match, and payments freeze the lines of
    their documents.  The feed is solved by iterating: given the accepted payments,
    walk the lines; given the lines, find each document's first valid payment using
    the amount due at that request's ``seq`` (a running sum of line price changes).
    Every decision depends only on earlier ones, so the iteration reaches the serial
    result, and a fixed point is exactly it.  A round cap turns a non-converging run
    into an error.

What moves between tasks
    Requests first meet all that the tables say about their document, then all about
    their article, and are written with it.  From then on a round deals lines out once by
    article, and lines and payments that depend on each other once by document.  Requests
    carry what the next step needs, so their decisions are never joined back to them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructType

from rentflow.functions.rental import call_time
from rentflow.operators.lines import adjust_stock, line_total
from rentflow.operators.payments import append_payments, mark_docs_paid
from rentflow.operators.relational import first_per_key, running_totals, upsert_by_key
from rentflow.sources.schemas import MONEY, MONEY_SUM
from rentflow.sources.sinks import saved

Db = Mapping[str, DataFrame]

DOC = "number_rent_doc"

ACCEPTED = "ACCEPTED"
ALREADY_PAID = "ALREADY_PAID"
NO_DOCUMENT = "NO_DOCUMENT"
WRONG_AMOUNT = "WRONG_AMOUNT"
OUT_OF_STOCK = "OUT_OF_STOCK"

# Explanation written next to each refusal.
REASONS = {
    ALREADY_PAID: "document already has a payment",
    NO_DOCUMENT: "no document with this number",
    WRONG_AMOUNT: "amount differs from the amount due",
    OUT_OF_STOCK: "quantity exceeds stock plus units the document holds",
}

PAYMENT_FIELDS = ["seq", DOC, "pay_type", "paid_sum"]
LINE_FIELDS = ["seq", DOC, "article", "rent_quantity"]
LEDGER_FIELDS = ["seq", "kind", DOC, "article", "rent_quantity", "paid_sum", "status"]

DEFAULT_MAX_ROUNDS = 64

HOT_ARTICLE = 1_000_000  # requests of one article that a single task may walk

SMALL_FEED = 100_000  # requests up to which only the rows they reach are taken from the tables


@dataclass
class Posting:
    """Outcome of posting a feed: one status per request and every changed table."""

    outcomes: DataFrame
    tables: dict[str, DataFrame]
    rounds: int


def reason_column(status: Column | str = "status") -> Column:
    """Human-readable explanation of a refusal status."""
    col = F.col(status) if isinstance(status, str) else status
    expr = F.lit(None).cast("string")
    for code, text in REASONS.items():
        expr = F.when(col == code, F.lit(text)).otherwise(expr)
    return expr


def rejects(outcomes: DataFrame) -> DataFrame:
    """Refused requests with their reason."""
    return outcomes.where(F.col("status") != ACCEPTED).withColumn("reason", reason_column())


# ---------------------------------------------------------------------------
# Stock walk


def _walk_partition(batches):
    """Walk requests sorted by (article, seq), carrying stock and open holdings per article.

    Batches arrive in partition order, so an article's requests may span batches;
    the state is carried across them.  A holding is kept only until the last
    request of its (document, article), so memory follows the number of open
    pairs rather than the size of an article's feed.  All columns pass through.
    """
    current = None
    stock = 0
    held: dict[int, int] = {}
    for batch in batches:
        arts, docs, known, last, qty, prev0, stock0 = (
            batch.column(name).to_numpy(zero_copy_only=False).tolist()
            for name in ("article", "doc_key", "doc_known", "last_for_pair", "rent_quantity", "prev0", "stock0"))
        n = len(arts)
        accepted = [False] * n
        previous = [0] * n
        for i in range(n):
            a = arts[i]
            if a != current:
                current, stock, held = a, stock0[i], {}
            d = docs[i]
            k = known[i]
            p = held.get(d, prev0[i]) if k else 0
            previous[i] = p
            q = qty[i]
            ok = q <= stock + p
            if ok:
                accepted[i] = True
                stock += p - q
            if k:
                if last[i]:
                    held.pop(d, None)
                else:
                    held[d] = q if ok else p
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(accepted, pa.bool_()), pa.array(previous, pa.int64())],
            names=[*batch.schema.names, "accepted", "previous"])


def _without_refusals(cands: DataFrame) -> DataFrame:
    """``cands`` with ``early``: whether no request of the article up to this one can lack stock.

    As long as nothing is refused, stock is a running total of what requests give back and
    take, which ``running_totals`` spreads over many tasks.  Requests for more than an
    article can ever have at hand are refused at once and count as early.  ``stock0`` and
    ``prev0`` of the others become the state that their walk begins with.
    Totals per article are broadcast: hot articles are few, and each has too many requests for one task.
    """
    pair = Window.partitionBy("doc_key", "article", F.when(~F.col("doc_known"), F.col("seq"))).orderBy("seq")
    give = F.when(F.row_number().over(pair) == 1, F.greatest("prev0", F.lit(0))).otherwise(0) + F.greatest(-F.col("rent_quantity"), F.lit(0))
    most = cands.withColumn("_give", give).groupBy("article").agg((F.max("stock0") + F.sum("_give")).alias("_most"))
    known = cands.join(F.broadcast(most), on="article")
    hopeless = known.where(F.col("rent_quantity") > F.col("_most")).withColumn("early", F.lit(True)) \
        .withColumn("accepted", F.lit(False)).drop("_most")
    possible = known.where(F.col("rent_quantity") <= F.col("_most")).drop("_most").withColumn(
        "prev0", F.coalesce(F.lag("rent_quantity").over(pair).cast("long"), F.col("prev0")))
    totals = running_totals(possible.withColumn("_change", F.col("prev0") - F.col("rent_quantity")), "article", ["seq"], "_change", "_total")
    placed = totals.withColumn("_left", F.col("stock0") + F.col("_total"))
    shortage = placed.where("_left < 0").groupBy("article").agg(F.min("seq").alias("_short"))
    decided = placed.join(F.broadcast(shortage), on="article", how="left").select(
        *[name for name in cands.columns if name != "stock0"], (F.col("_left") - F.col("_change")).alias("stock0"),
        F.coalesce(F.col("seq") < F.col("_short"), F.lit(True)).alias("early"), F.lit(True).alias("accepted"))
    return decided.unionByName(hopeless)


def hot_articles(requests: DataFrame) -> DataFrame | None:
    """Articles with more than ``HOT_ARTICLE`` requests, or None.

    They are always broadcast: Spark expects as many of them as the feed has articles, and
    would deal out all requests again to find theirs.
    """
    hot = requests.groupBy("article").count().where((F.col("count") > HOT_ARTICLE) & F.col("article").isNotNull()).select("article")
    return None if hot.isEmpty() else F.broadcast(hot.checkpoint())


def walk_stock(cands: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    """``cands`` with ``accepted`` and ``previous``, decided in seq order per article.

    Of ``hot`` articles, requests before the first shortage are decided by many tasks;
    only the later ones are walked.
    """
    if hot is None:
        return _walked(cands)
    cands = cands.withColumns({"_stock0": F.col("stock0"), "_prev0": F.col("prev0")})
    split = saved(_without_refusals(cands.join(hot, on="article", how="left_semi")), "early_requests")
    early = split.where("early").drop("early").withColumn("previous", F.col("prev0"))
    late = split.where("not early").drop("early", "accepted")
    return _walked(cands.join(hot, on="article", how="left_anti").unionByName(late)).unionByName(early) \
        .withColumns({"stock0": F.col("_stock0"), "prev0": F.col("_prev0")}).drop("_stock0", "_prev0")


def _walked(cands: DataFrame) -> DataFrame:
    """Accept or refuse line requests one after another.

    ``cands`` holds requests that only the stock check can still refuse, with
    ``stock0`` (article stock before the feed), ``prev0`` (quantity the document held
    before the feed), ``doc_key``/``doc_known`` (a NULL document never matches).
    Requests are hash-partitioned by article and sorted by (article, seq) within each
    partition (an external sort that spills), then streamed through one pass; no
    article's requests are ever held in memory at once.  Adds ``accepted`` and
    ``previous``, the quantity the document held just before.
    """
    pair = Window.partitionBy("article", "doc_key").orderBy("seq")
    marked = cands.repartition("article").withColumn("last_for_pair", F.lead("seq").over(pair).isNull())
    schema = StructType([*marked.schema.fields]).add("accepted", BooleanType()).add("previous", LongType())
    return marked.sortWithinPartitions("article", "seq").mapInArrow(_walk_partition, schema).drop("last_for_pair")


# ---------------------------------------------------------------------------
# Inputs


def distinct_payments(requests: DataFrame) -> DataFrame:
    """One row per seq (repeated deliveries are identical copies)."""
    return first_per_key(requests, ["seq"]).select(*PAYMENT_FIELDS)


def distinct_lines(requests: DataFrame) -> DataFrame:
    """One row per seq (repeated deliveries are identical copies)."""
    return first_per_key(requests, ["seq"]).select(*LINE_FIELDS)


def _with_documents(db: Db, payments: DataFrame | None, lines: DataFrame | None) -> DataFrame:
    """All requests with what the tables say about their document, and about the line they would change.

    Tables and requests are dealt out by document together, once.  ``linked`` marks
    requests of documents that a payment in the feed may still settle.
    """
    held = db["rent_line"].where(F.col(DOC).isNotNull()).select(
        DOC, "article", "rent_quantity", F.col("price").cast(MONEY).alias("paid_sum"),
        F.lit(None).cast("long").alias("seq"), F.lit(None).cast("int").alias("pay_type"), F.lit(None).cast("boolean").alias("is_payment"))
    together = held
    if payments is not None:
        together = together.unionByName(
            payments.select(*PAYMENT_FIELDS, F.lit(True).alias("is_payment")), allowMissingColumns=True)
    if lines is not None:
        together = together.unionByName(
            lines.select(*LINE_FIELDS, F.lit(False).alias("is_payment")), allowMissingColumns=True)
    document, line = Window.partitionBy(DOC), Window.partitionBy(DOC, "article")
    stored = F.col("is_payment").isNull()
    price = F.when(stored, F.col("paid_sum"))
    # Lines are sorted by document and article first; what follows keeps that order and sorts them no more.
    known = together.repartition(DOC).withColumns({
        "prev0": F.coalesce(F.max(F.when(stored, F.col("rent_quantity"))).over(line), F.lit(0)).cast("long"),
        "old_price": F.max(price).over(line),
    }).join(db["rent_doc"].select(DOC, "price_number", "time_for_rent", F.lit(True).alias("_exists")), on=DOC, how="left") \
        .join(db["payment"].select(DOC, F.lit(True).alias("_paid")), on=DOC, how="left")
    return known.withColumns({
        "doc_exists": F.coalesce("_exists", F.lit(False)),
        "stored_paid": F.coalesce("_paid", F.lit(False)),
        "_payable": F.coalesce(F.max("is_payment").over(document), F.lit(False)),
        "base_due": F.coalesce(F.sum(price).over(document), F.lit(0)).cast(MONEY_SUM),
        "base_priced": F.count(price).over(document),
    }).withColumns({
        "linked": F.col("_payable") & F.col("doc_exists") & ~F.col("stored_paid"),
    }).where(~stored).drop("_exists", "_paid", "_payable")


def _with_articles(db: Db, lines: DataFrame) -> DataFrame:
    """Line requests with the stock of their article and its price per unit on their document."""
    tariffs = db["price_item"].groupBy("article").agg(F.collect_list(F.struct("price_number", "price")).alias("_tariffs"))
    stock = db["product"].select("article", F.col("quantity").cast("long").alias("stock0"))
    tariff = F.get(F.filter("_tariffs", lambda t: t["price_number"] == F.col("price_number")), F.lit(0))["price"]
    return lines.join(stock.join(tariffs, on="article", how="full"), on="article", how="left").select(
        *LINE_FIELDS, "stored_paid", "linked", "stock0", "prev0", "old_price",
        (tariff * F.col("time_for_rent")).alias("unit_price"),
        F.col(DOC).isNotNull().alias("doc_known"), F.coalesce(F.col(DOC), F.lit(0)).alias("doc_key"))


# ---------------------------------------------------------------------------
# Rounds


def _line_round(lines: DataFrame, hot: DataFrame | None) -> DataFrame:
    """Statuses of all line requests, given the payment ``pay_seq`` accepted for their document."""
    paid = F.col("stored_paid") | F.coalesce(F.col("seq") > F.col("pay_seq"), F.lit(False))
    x = lines.withColumn("status", F.when(paid, F.lit(ALREADY_PAID))
                         .when(F.col("rent_quantity").isNull() | F.col("stock0").isNull(), F.lit(OUT_OF_STOCK)))
    walked = walk_stock(x.where(F.col("status").isNull()), hot)
    return walked.withColumn("status", F.when(F.col("accepted"), F.lit(ACCEPTED)).otherwise(F.lit(OUT_OF_STOCK))) \
        .drop("accepted").unionByName(x.where(F.col("status").isNotNull()).withColumn(
            "previous", F.when(F.col("status") == OUT_OF_STOCK, F.col("prev0"))))


def _payment_round(lines: DataFrame, payments: DataFrame) -> DataFrame:
    """Line and payment requests with ``pay_seq``, the first valid payment of their document.

    ``moved`` marks lines that this payment freezes and the earlier ``pay_seq`` did not, or
    the other way round.  A payment is valid if it equals the amount due at its ``seq``: the
    stored one plus what the lines accepted before it have changed.
    """
    rows = payments.withColumn("is_payment", F.lit(True)).unionByName(
        lines.withColumn("is_payment", F.lit(False)), allowMissingColumns=True).repartition(DOC)
    accepted = ~F.col("is_payment") & (F.col("status") == ACCEPTED)
    earlier = Window.partitionBy(DOC, "article").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy(DOC).orderBy("seq", "is_payment").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    new, old = F.col("_new.price"), F.when(F.col("_last").isNotNull(), F.col("_last.price")).otherwise(F.col("old_price"))
    change = F.coalesce(new, F.lit(0)) - F.coalesce(old, F.lit(0))
    priced = new.isNotNull().cast("long") - old.isNotNull().cast("long")
    timeline = rows.withColumn("_new", F.when(accepted, F.struct(line_total().alias("price")))) \
        .withColumn("_last", F.last("_new", ignorenulls=True).over(earlier)) \
        .withColumn("_due", F.sum(F.when(accepted, change.cast(MONEY_SUM))).over(so_far)) \
        .withColumn("_priced", F.sum(F.when(accepted, priced)).over(so_far))
    due = F.when(F.col("base_priced") + F.coalesce("_priced", F.lit(0)) > 0,
                 (F.col("base_due") + F.coalesce("_due", F.lit(0))).cast(MONEY_SUM))
    valid = F.col("is_payment") & (F.col("paid_sum") == due)
    frozen, before = (F.coalesce(F.col("seq") > F.col(name), F.lit(False)) for name in ("_first", "pay_seq"))
    return timeline.withColumn("_first", F.min(F.when(valid, F.col("seq"))).over(Window.partitionBy(DOC))) \
        .withColumn("moved", ~F.col("is_payment") & (frozen != before)).withColumn("pay_seq", F.col("_first")) \
        .drop("_new", "_last", "_due", "_priced", "_first", "status", "previous")


def _payment_statuses(payments: DataFrame) -> DataFrame:
    """Statuses of payment requests, given the first valid one of their document."""
    return payments.withColumn("status", F.when(F.col("stored_paid"), F.lit(ALREADY_PAID))
                               .when(~F.col("doc_exists"), F.lit(NO_DOCUMENT))
                               .when(F.col("seq") == F.col("pay_seq"), F.lit(ACCEPTED))
                               .when(F.col("seq") > F.col("pay_seq"), F.lit(ALREADY_PAID))
                               .otherwise(F.lit(WRONG_AMOUNT)))


def _fixed_point(lines: DataFrame, payments: DataFrame, max_rounds: int) -> tuple[DataFrame, DataFrame, int]:
    """Alternate the line and payment rules until no line is frozen or freed by a payment.

    The first round walks every line assuming no payment in the feed.  Only requests of
    documents that have both kinds take part in the payment rule; each round writes them
    with the payment found, and the next one starts from there.
    """
    hot = hot_articles(lines)
    apart, open_payments = lines.where("not linked"), payments.where("linked")
    current = lines
    for rounds in range(1, max_rounds + 1):
        decided = saved(_payment_round(_line_round(current, hot).where("linked"), open_payments), "posting_round")
        paid = decided.where("is_payment").select(*payments.columns)
        if decided.where("moved").isEmpty():
            return saved(_line_round(current, hot), "posted_lines"), paid.unionByName(payments.where("not linked")), rounds
        current = apart.unionByName(decided.where("not is_payment").select(*lines.columns))
    raise RuntimeError(f"posting did not reach a fixed point within {max_rounds} rounds")


# ---------------------------------------------------------------------------
# Effects


def changed_tables(db: Db, pay_out: DataFrame | None, lines_out: DataFrame | None,
                   as_of: dt.datetime | None, order: tuple[str, ...] = ("seq",)) -> dict[str, DataFrame]:
    """Tables after applying accepted outcomes; the last change of a line wins by ``order``."""
    tables: dict[str, DataFrame] = {}
    if pay_out is not None:
        accepted = pay_out.where(F.col("status") == ACCEPTED)
        tables["payment"] = append_payments(db["payment"], accepted, as_of)
        tables["rent_doc"] = mark_docs_paid(db["rent_doc"], accepted.select(DOC), as_of)
    if lines_out is not None:
        accepted = lines_out.where(F.col("status") == ACCEPTED)
        tables["product"] = adjust_stock(
            db["product"], accepted.select("article", F.col("previous").alias("previous_quantity"),
                                           "rent_quantity")).withColumn("quantity", F.col("quantity").cast("int"))
        final = accepted.where(F.col(DOC).isNotNull()).groupBy(DOC, "article").agg(
            F.max_by(F.struct("rent_quantity", "unit_price"), F.struct(*order)).alias("_last"))
        known = final.select(DOC, "article", F.col("_last.rent_quantity").alias("rent_quantity"),
                             line_total("_last.rent_quantity", "_last.unit_price").cast(MONEY).alias("price"))
        unknown = accepted.where(F.col(DOC).isNull()).select(
            F.col(DOC), "article", "rent_quantity", line_total().cast(MONEY).alias("price"))
        lines = db["rent_line"].select(DOC, "article", "rent_quantity", "price")
        tables["rent_line"] = upsert_by_key(lines, known, [DOC, "article"]).unionByName(unknown)
    return tables


# ---------------------------------------------------------------------------
# Entry points


def _touched(db: Db, payments: DataFrame | None, lines: DataFrame | None,
             materialize: bool) -> Mapping[str, DataFrame]:
    """The rows of the stored tables that the feed's documents and articles can reach.

    Used for small feeds (micro-batches) against derived tables: semi-joins against
    the feed's distinct keys, which the planner broadcasts, filter the large tables
    where they are scanned, and the reached rows are written once so the rounds that
    follow do not recompute the tables.  A large feed against stored tables reaches
    most rows anyway and reads the tables directly.
    """
    feeds = [f for f in (payments, lines) if f is not None]
    if not materialize or sum(f.count() for f in feeds) > SMALL_FEED:
        return db
    docs = feeds[0].select(DOC)
    for f in feeds[1:]:
        docs = docs.unionByName(f.select(DOC))
    docs = docs.where(F.col(DOC).isNotNull()).distinct()
    touched = {
        "rent_doc": db["rent_doc"].join(docs, on=DOC, how="left_semi"),
        "payment": db["payment"].join(docs, on=DOC, how="left_semi"),
        "rent_line": db["rent_line"].join(docs, on=DOC, how="left_semi"),
    }
    if lines is not None:
        articles = lines.select("article").where(F.col("article").isNotNull()).distinct()
        touched["product"] = db["product"].join(articles, on="article", how="left_semi")
        touched["price_item"] = db["price_item"].join(articles, on="article", how="left_semi")
    return {name: df.checkpoint() for name, df in touched.items()}


def post(db: Db, payments: DataFrame | None, lines: DataFrame | None, as_of: dt.datetime | None = None,
         max_rounds: int = DEFAULT_MAX_ROUNDS, materialize_inputs: bool = False) -> Posting:
    """Post distinct payment and/or line requests (one row per seq) as one serial feed.

    ``materialize_inputs`` restricts the stored tables to the rows the feed reaches and
    writes them once before posting; worth it for small feeds against derived tables.
    """
    as_of = as_of or call_time(db["rent_doc"].sparkSession)
    touched = _touched(db, payments, lines, materialize_inputs)
    requests = saved(_with_documents(touched, payments, lines), "posting_requests").withColumn("pay_seq", F.lit(None).cast("long"))
    pay_out = lines_out = None
    rounds = 1
    if payments is not None:
        pay_in = requests.where("is_payment").select(
            *PAYMENT_FIELDS, "stored_paid", "doc_exists", "linked", "base_due", "base_priced", "pay_seq")
    if lines is not None:
        line_in = saved(_with_articles(touched, requests.where("not is_payment")), "posting_lines") \
            .withColumn("pay_seq", F.lit(None).cast("long"))
    if lines is None:
        due = F.when(F.col("base_priced") > 0, F.col("base_due"))
        valid = F.col("linked") & (F.col("paid_sum") == due)
        pay_out = pay_in.withColumn("pay_seq", F.min(F.when(valid, F.col("seq"))).over(Window.partitionBy(DOC)))
    elif payments is None:
        lines_out = saved(_line_round(line_in, hot_articles(line_in)), "posted_lines")
    else:
        lines_out, pay_out, rounds = _fixed_point(line_in, pay_in, max_rounds)
    if pay_out is not None:
        pay_out = saved(_payment_statuses(pay_out), "posted_payments")
    outcomes = _outcomes(pay_out, lines_out)
    return Posting(outcomes, changed_tables(db, pay_out, lines_out, as_of), rounds)


def _outcomes(pay_out: DataFrame | None, lines_out: DataFrame | None) -> DataFrame:
    parts = []
    if pay_out is not None:
        parts.append(pay_out.select(
            "seq", F.lit("payment").alias("kind"), DOC, F.lit(None).cast("long").alias("article"),
            F.lit(None).cast("int").alias("rent_quantity"), "paid_sum", "status", "pay_type",
            F.lit(None).cast("long").alias("previous"), F.lit(None).cast(MONEY_SUM).alias("unit_price")))
    if lines_out is not None:
        parts.append(lines_out.select(
            "seq", F.lit("line").alias("kind"), DOC, "article", "rent_quantity",
            F.lit(None).cast(MONEY).alias("paid_sum"), "status", F.lit(None).cast("int").alias("pay_type"),
            F.col("previous").cast("long").alias("previous"), F.col("unit_price").cast(MONEY_SUM).alias("unit_price")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def post_payments(db: Db, as_of: dt.datetime | None = None) -> Posting:
    """Post the payment feed: one status per distinct seq, plus the new payment and rent_doc tables."""
    posting = post(db, distinct_payments(db["payment_request"]), None, as_of)
    posting.outcomes = posting.outcomes.select("seq", DOC, "pay_type", "paid_sum", "status")
    return posting


def post_lines(db: Db) -> Posting:
    """Post the line feed: one status per distinct seq, plus the new product and rent_line tables."""
    posting = post(db, None, distinct_lines(db["line_request"]), None)
    posting.outcomes = posting.outcomes.select("seq", DOC, "article", "rent_quantity", "status")
    return posting


def post_ledger(db: Db, as_of: dt.datetime | None = None, max_rounds: int = DEFAULT_MAX_ROUNDS) -> Posting:
    """Post both feeds as one mixed feed ordered by seq."""
    posting = post(db, distinct_payments(db["payment_request"]), distinct_lines(db["line_request"]), as_of,
                   max_rounds=max_rounds)
    posting.outcomes = posting.outcomes.select(*LEDGER_FIELDS)
    return posting
