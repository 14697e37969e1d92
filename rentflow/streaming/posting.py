"""Posting request streams: the batch posting rules applied per micro-batch, with durable state.

Within a micro-batch requests apply in ``seq`` order; micro-batches apply in
arrival order, so a late request is judged against the state at its arrival.
The state (payments made, stock, lines) is the stored tables plus every accepted
outcome of the completed micro-batches; nothing expires, because a paid document
stays paid forever.  It is laid out by document and article, so that a micro-batch reads
only what its requests touch (:mod:`rentflow.streaming.keyed`).  A repeated delivery of a
``seq`` already posted is dropped.
Effects are exactly-once through :class:`~rentflow.streaming.batches.BatchStore`
and the stream's own checkpoint.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentflow.functions.rental import call_time
from rentflow.operators import posting
from rentflow.operators.relational import update_by_key
from rentflow.sources.schemas import MONEY
from rentflow.sources.sinks import write_table
from rentflow.sources.tables import Tables, load_tables
from rentflow.streaming.batches import BatchStore
from rentflow.streaming.keyed import KeyedTables, bucket_count
from rentflow.streaming.sources import stream_table

DOC = "number_rent_doc"

OUTCOME_SCHEMA = (
    "seq long, kind string, number_rent_doc long, article long, rent_quantity int, "
    "paid_sum decimal(19,4), status string, pay_type int, previous long, unit_price decimal(38,4)"
)

ACCEPTED_SCHEMA = OUTCOME_SCHEMA + ", posted_at timestamp_ntz"

PAYMENT_COLUMNS = ["seq", DOC, "pay_type", "paid_sum", "status"]
LINE_COLUMNS = ["seq", DOC, "article", "rent_quantity", "status"]

# Micro-batches after which the buckets that they changed are written anew.
REWRITE_EVERY = 50

# Tables that requests of a kind read, and those that they change.
READ_BY = {"payment": {"rent_doc", "payment", "rent_line"},
           "line": {"rent_doc", "payment", "rent_line", "product", "price_item"}}
CHANGED_BY = {"payment": {"rent_doc", "payment"}, "line": {"rent_line", "product"}}

# Hook called after a micro-batch is posted, to write derived views into the attempt folder.
AfterBatch = Callable[[Tables, DataFrame, str, int], None]


def current_tables(db: Tables, history: DataFrame) -> Tables:
    """The tables ``db`` with the accepted outcomes ``history`` of later micro-batches applied."""
    pays = history.where(F.col("kind") == "payment").select(
        DOC, "pay_type", F.col("posted_at").alias("date_paid"), "paid_sum")
    lines = history.where(F.col("kind") == "line")
    return db.replace(
        payment=db["payment"].select(*pays.columns).unionByName(pays),
        rent_doc=update_by_key(db["rent_doc"], pays.select(DOC, "date_paid"), [DOC], ["date_paid"]),
        **posting.changed_tables(db, None, lines, None, order=("batch_id", "seq")))


def _as_requests(stream: DataFrame, kind: str) -> DataFrame:
    if kind == "payment":
        return stream.select(
            "seq", F.lit("payment").alias("kind"), DOC, F.lit(None).cast("long").alias("article"),
            F.lit(None).cast("int").alias("rent_quantity"), "pay_type", "paid_sum")
    return stream.select(
        "seq", F.lit("line").alias("kind"), DOC, "article", "rent_quantity",
        F.lit(None).cast("int").alias("pay_type"), F.lit(None).cast(MONEY).alias("paid_sum"))


def write_changes(current: Tables, written: DataFrame, attempt: str, kinds: tuple[str, ...],
                  as_of: dt.datetime) -> None:
    """Write the rows a micro-batch changes: new payments, stamped documents, stock and lines."""
    accepted = written.where(F.col("status") == posting.ACCEPTED)
    stamp = F.lit(as_of).cast("timestamp_ntz")
    if "payment" in kinds:
        pays = accepted.where(F.col("kind") == "payment")
        pays.select(DOC, "pay_type", stamp.alias("date_paid"), "paid_sum") \
            .write.mode("errorifexists").parquet(f"{attempt}/payment_added")
        pays.select(DOC, stamp.alias("date_paid")).write.mode("errorifexists").parquet(f"{attempt}/rent_doc_paid")
    if "line" in kinds:
        lines = accepted.where(F.col("kind") == "line")
        delta = lines.groupBy("article").agg(F.sum(F.col("previous") - F.col("rent_quantity")).alias("_delta"))
        current["product"].select("article", "quantity").join(delta, on="article", how="inner").select(
            "article", (F.col("quantity") + F.col("_delta")).cast("int").alias("quantity")
        ).write.mode("errorifexists").parquet(f"{attempt}/product_stock")
        last = lines.where(F.col(DOC).isNotNull()).groupBy(DOC, "article").agg(
            F.max_by(F.struct("rent_quantity", "unit_price"), "seq").alias("_last")).select(
            DOC, "article", F.col("_last.rent_quantity").alias("rent_quantity"),
            (F.col("_last.rent_quantity") * F.col("_last.unit_price")).cast(MONEY).alias("price"))
        no_doc = lines.where(F.col(DOC).isNull()).select(
            DOC, "article", "rent_quantity", (F.col("rent_quantity") * F.col("unit_price")).cast(MONEY).alias("price"))
        last.unionByName(no_doc).write.mode("errorifexists").parquet(f"{attempt}/rent_line_upserts")


def request_feed_stream(spark: SparkSession, path: str, kinds: tuple[str, ...],
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """The feeds of ``kinds`` under ``path`` as one stream of requests with a ``kind`` column."""
    feeds = {"payment": "payment_request", "line": "line_request"}
    stream = None
    for kind in kinds:
        part = _as_requests(stream_table(spark, path, feeds[kind], max_files_per_trigger), kind)
        stream = part if stream is None else stream.unionByName(part)
    return stream


def post_stream(spark: SparkSession, path: str, kinds: tuple[str, ...], state_dir: str, checkpoint: str,
                as_of: dt.datetime | None = None, max_files_per_trigger: int | None = None,
                after_batch: AfterBatch | None = None, rewrite_every: int = REWRITE_EVERY) -> BatchStore:
    """Run the posting stream over the feeds of ``kinds`` under ``path`` until all available input is posted."""
    stream = request_feed_stream(spark, path, kinds, max_files_per_trigger)
    query = start_posting(load_tables(spark, path), stream, kinds, state_dir, checkpoint, as_of, after_batch,
                          available_now=True, rewrite_every=rewrite_every)
    query.awaitTermination()
    return BatchStore(spark, state_dir)


def _history(store: BatchStore, layout: KeyedTables | None) -> DataFrame:
    """Accepted outcomes of the micro-batches that ``layout`` does not hold yet."""
    return store.read("accepted", ACCEPTED_SCHEMA, after=None if layout is None else layout.through)


def _laid_out(store: BatchStore, db: Tables, layout: KeyedTables | None, since: DataFrame, kinds: tuple[str, ...],
              attempt: str, batch_id: int) -> KeyedTables:
    """The layout with the outcomes ``since`` in it: all tables the first time, then the buckets that changed."""
    if layout is None:
        names = set().union(*(READ_BY[kind] for kind in kinds))
        layout = KeyedTables(store, batch_id - 1, bucket_count(db["rent_line"]), {})
        tables = current_tables(db, since)
    else:
        names = set().union(*(CHANGED_BY[kind] for kind in kinds))
        changed = {}
        for kind in kinds:
            changed |= layout.touched(since.where(F.col("kind") == kind), CHANGED_BY[kind])
        tables = current_tables(db.replace(**layout.read(changed)), since)
    return layout.rewritten({name: tables[name] for name in sorted(names)}, attempt, batch_id)


def start_posting(db: Tables, stream: DataFrame, kinds: tuple[str, ...], state_dir: str, checkpoint: str,
                  as_of: dt.datetime | None = None, after_batch: AfterBatch | None = None,
                  available_now: bool = False, rewrite_every: int = REWRITE_EVERY):
    """Start posting ``stream`` (request columns plus ``kind``) against the tables ``db``.

    Works with any streaming source whose rows carry ``seq``, ``kind``,
    ``number_rent_doc``, ``article``, ``rent_quantity``, ``pay_type`` and
    ``paid_sum``.  Repeated deliveries are dropped by Spark's streaming
    deduplication on (kind, seq), whose state store keeps every seen request.
    The first micro-batch reads the stored tables.  The second lays them out by document
    and article; from then on a micro-batch opens only the buckets that its requests fall
    into, plus the accepted outcomes since the layout.  Every ``rewrite_every``
    micro-batches the buckets changed since are written anew.
    ``state_dir`` belongs to ``checkpoint``; with any other checkpoint the query fails.
    Returns the running ``StreamingQuery``.
    """
    spark = db.spark
    store = BatchStore(spark, state_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.claim(checkpoint)
        if store.is_done(batch_id):
            # Posted before a crash.  Reading it lets Spark save what its deduplication has seen.
            batch.write.format("noop").mode("overwrite").save()
            return
        posted_at = as_of or call_time(spark)
        attempt = store.new_attempt(batch_id)
        batch = write_table(batch, attempt, "requests")
        layout = KeyedTables.latest(store)
        waiting = sum(1 for done in store.completed() if layout is None or done > layout.through)
        since = _history(store, layout).checkpoint() if waiting else None
        if waiting >= (1 if layout is None else rewrite_every):
            layout = _laid_out(store, db, layout, since, kinds, attempt, batch_id)
            since = None
        here = db
        if layout is not None:
            here = db.replace(**layout.read(layout.touched(batch, set().union(*(READ_BY[kind] for kind in kinds)))))
        current = here if since is None else current_tables(here, since)
        pays = batch.where(F.col("kind") == "payment").select(*posting.PAYMENT_FIELDS) \
            if "payment" in kinds else None
        lines = batch.where(F.col("kind") == "line").select(*posting.LINE_FIELDS) if "line" in kinds else None
        result = posting.post(current, pays, lines, posted_at, materialize_inputs=True)
        written = write_table(result.outcomes, attempt, "outcomes")
        write_table(written.where(F.col("status") == posting.ACCEPTED)
                    .withColumn("posted_at", F.lit(posted_at).cast("timestamp_ntz")), attempt, "accepted")
        write_table(posting.rejects(written), attempt, "rejects")
        write_changes(current, written, attempt, kinds, posted_at)
        if after_batch is not None:
            after_batch(db, written, attempt, batch_id)
        store.finish(attempt, batch_id)

    deduped = stream.dropDuplicates(["kind", "seq"])
    writer = deduped.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def posted_outcomes(store: BatchStore) -> DataFrame:
    """All outcomes posted so far, one row per request."""
    return store.read("outcomes", OUTCOME_SCHEMA)


def final_tables(store: BatchStore, db: Tables) -> Tables:
    """The tables as the completed micro-batches have left them."""
    layout = KeyedTables.latest(store)
    return current_tables(db if layout is None else db.replace(**layout.read()), _history(store, layout))


def stream_post_payments(spark: SparkSession, path: str, state_dir: str, checkpoint: str,
                         as_of: dt.datetime | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    store = post_stream(spark, path, ("payment",), state_dir, checkpoint, as_of, max_files_per_trigger)
    return posted_outcomes(store).select(*PAYMENT_COLUMNS)


def stream_post_lines(spark: SparkSession, path: str, state_dir: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    store = post_stream(spark, path, ("line",), state_dir, checkpoint, None, max_files_per_trigger)
    return posted_outcomes(store).select(*LINE_COLUMNS)


def stream_post_ledger(spark: SparkSession, path: str, state_dir: str, checkpoint: str,
                       as_of: dt.datetime | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    store = post_stream(spark, path, ("payment", "line"), state_dir, checkpoint, as_of, max_files_per_trigger)
    return posted_outcomes(store).select(*posting.LEDGER_FIELDS)


def refusal_counts(outcomes: DataFrame) -> DataFrame:
    """Refused requests per (kind, status)."""
    return outcomes.where(F.col("status") != posting.ACCEPTED).groupBy("kind", "status") \
        .agg(F.count(F.lit(1)).cast("long").alias("requests"))


def stream_refusal_counts(spark: SparkSession, path: str, state_dir: str, checkpoint: str,
                          as_of: dt.datetime | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running refusal counts of the mixed posting stream, written after every micro-batch.

    Each micro-batch adds its own refusals to the counts the previous one wrote.
    """
    store = BatchStore(spark, state_dir)
    schema = "kind string, status string, requests long"

    def write_counts(_db: Tables, written: DataFrame, attempt: str, _batch_id: int) -> None:
        previous = store.latest_with("counts")
        counts = refusal_counts(written)
        if previous is not None:
            counts = counts.unionByName(spark.read.schema(schema).parquet(previous[1]))
        counts.groupBy("kind", "status").agg(F.sum("requests").cast("long").alias("requests")) \
            .write.mode("errorifexists").parquet(f"{attempt}/counts")

    post_stream(spark, path, ("payment", "line"), state_dir, checkpoint, as_of, max_files_per_trigger,
                after_batch=write_counts)
    latest = store.latest_with("counts")
    if latest is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(latest[1])


def availability(product: DataFrame, rent_line: DataFrame) -> DataFrame:
    """Per product article: stock and units held on lines."""
    held = rent_line.groupBy("article").agg(F.sum("rent_quantity").alias("_held"))
    return product.select("article", "quantity").join(held, on="article", how="left").select(
        "article", F.col("quantity").cast("int").alias("quantity"),
        F.coalesce(F.col("_held"), F.lit(0)).cast("long").alias("reserved"))


def stream_stock_levels(spark: SparkSession, path: str, state_dir: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Stock per article from the posted line stream, the availability table written per micro-batch.

    Each micro-batch moves, per article it touches, the units its accepted
    requests take from stock onto lines: ``quantity`` drops and ``reserved`` rises
    by the same amount.
    """
    store = BatchStore(spark, state_dir)
    schema = "article long, quantity int, reserved long"

    def write_levels(db: Tables, written: DataFrame, attempt: str, _batch_id: int) -> None:
        previous = store.latest_with("availability")
        levels = (spark.read.schema(schema).parquet(previous[1]) if previous is not None
                  else availability(db["product"], db["rent_line"]))
        moved = written.where((F.col("status") == posting.ACCEPTED) & (F.col("kind") == "line")) \
            .groupBy("article").agg(F.sum(F.col("rent_quantity") - F.col("previous")).alias("_moved"))
        levels.join(moved, on="article", how="left").select(
            "article",
            (F.col("quantity") - F.coalesce(F.col("_moved"), F.lit(0))).cast("int").alias("quantity"),
            (F.col("reserved") + F.coalesce(F.col("_moved"), F.lit(0))).cast("long").alias("reserved"),
        ).write.mode("errorifexists").parquet(f"{attempt}/availability")

    post_stream(spark, path, ("line",), state_dir, checkpoint, None, max_files_per_trigger,
                after_batch=write_levels)
    latest = store.latest_with("availability")
    if latest is None:
        return availability(load_tables(spark, path)["product"], load_tables(spark, path)["rent_line"])
    return spark.read.schema(schema).parquet(latest[1])


def request_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Both feeds as one stream with every request column (NULL where a feed lacks it)."""
    pay = stream_table(spark, path, "payment_request", max_files_per_trigger).select(
        F.lit("payment_request").alias("source"), "seq", DOC, F.lit(None).cast("long").alias("article"),
        F.lit(None).cast("int").alias("rent_quantity"), "pay_type", "paid_sum")
    line = stream_table(spark, path, "line_request", max_files_per_trigger).select(
        F.lit("line_request").alias("source"), "seq", DOC, "article", "rent_quantity",
        F.lit(None).cast("int").alias("pay_type"), F.lit(None).cast(MONEY).alias("paid_sum"))
    return pay.unionByName(line)


def stream_dedupe_requests(spark: SparkSession, path: str, out: str, checkpoint: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Each request once, first delivery wins; the seen-seq state is kept without a time limit.

    The deduplicated stream goes to a Parquet file sink, which with the checkpoint
    emits every row exactly once across restarts.
    """
    deduped = request_stream(spark, path, max_files_per_trigger).dropDuplicates(["source", "seq"])
    query = (deduped.writeStream.format("parquet").option("path", out)
             .option("checkpointLocation", checkpoint).outputMode("append")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(
        "source string, seq long, number_rent_doc long, article long, rent_quantity int, pay_type int, "
        "paid_sum decimal(19,4)").parquet(out)

