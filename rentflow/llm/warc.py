"""Web archives (WARC 1.1) written and read as tables of chunks.

A page's payload becomes rows of record id, chunk number and at most ``CHUNK`` bytes,
each with the digest of everything up to its end.  Spark cuts the payloads, so Python
never holds a whole one.  In the archive the chunks after the first are continuation records, as the format provides for long records, so
neither side ever builds a whole oversized record.  A payload that occurred before is
written as a revisit that refers to the page with the smallest id.

Spark's text source writes the records (gzip, one file per task) and splits them on
reading at ``MARK``; a chunk always ends before it would contain that mark.

Odd input: a NULL payload counts as empty; a NULL url is left out; rows that repeat a
page with the same payload are all responses or all revisits.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import UTC, datetime
from hashlib import sha256
from urllib.parse import quote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHUNK = 1 << 20
REVISIT_FROM = 100  # bytes from which an equal payload is not stored again

MARK = b"WARC/1.1\r\nWARC-Record-ID: <"
END = b"\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CHUNKS = "page_id long, url string, refers_to long, chunk int, last boolean, size long, digest string, data binary"
RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def cuts(part: bytes) -> Iterator[bytes]:
    """A part of a payload in pieces, none of which contains ``MARK``."""
    at = 0
    while (mark := part.find(MARK, at)) >= 0:
        yield part[at:mark + 1]
        at = mark + 1
    yield part[at:]


def in_parts(pages: DataFrame) -> DataFrame:
    """``with_revisits`` pages as rows of at most ``CHUNK`` payload bytes, in order; a revisit is one row without any."""
    parts = F.when(F.col("refers_to").isNull(), F.ceil(F.greatest("size", F.lit(1)) / CHUNK)).otherwise(1)
    return pages.withColumn("part", F.explode(F.sequence(F.lit(1).cast("long"), parts.cast("long")))).select(
        "page_id", "url", "refers_to", "size", "digest", "part", (F.col("part") == parts).alias("last"),
        F.when(F.col("refers_to").isNull(), F.substring("payload", (F.col("part") - 1).cast("int") * CHUNK + 1, F.lit(CHUNK))).alias("data"))


def chunk_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows of ``CHUNKS`` for the rows of ``in_parts``, a few megabytes at a time.

    ``size`` and ``digest`` cover the payload up to the end of the chunk; those of a
    revisit cover all of it.
    """
    rows, held, running, size, number = [], 0, sha256(), 0, 0
    for batch in batches:
        for part in batch.astype(object).where(batch.notna(), None).itertuples():
            if part.refers_to is not None:
                rows.append((part.page_id, part.url, part.refers_to, 0, True, part.size, part.digest, None))
                continue
            if part.part == 1:
                running, size, number = sha256(), 0, 0
            for data in cuts(bytes(part.data)):
                running.update(data)
                size += len(data)
                rows.append((part.page_id, part.url, None, number, size == part.size, size, running.hexdigest(), data))
                held, number = held + len(data), number + 1
                if held > 4 * CHUNK:
                    yield frame(rows)
                    rows, held = [], 0
    if rows:
        yield frame(rows)


def frame(rows: list[tuple]) -> pd.DataFrame:
    """Rows of ``CHUNKS`` with whole numbers that may be missing."""
    names = [column.split()[0] for column in CHUNKS.split(", ")]
    return pd.DataFrame(rows, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})


def records(batches: Iterator[pd.DataFrame], date: str) -> Iterator[pd.DataFrame]:
    """Each chunk row as the bytes of one archive record."""
    for batch in batches:
        out = []
        for c in batch.astype(object).where(batch.notna(), None).itertuples():
            page = "" if c.page_id is None else int(c.page_id)
            kind = "revisit" if c.refers_to is not None else "continuation" if c.chunk else "response"
            fields = [f"page:{page}{f'/{c.chunk + 1}' if c.chunk else ''}>", f"WARC-Type: {kind}", f"WARC-Date: {date}"]
            if c.url is not None:
                fields.append(f"WARC-Target-URI: {quote(c.url, safe='%/:=&?~#+!$,;@()*[]')}")
            if kind == "revisit":
                fields += [f"WARC-Refers-To: <page:{int(c.refers_to)}>", f"WARC-Profile: {PROFILE}"]
            if c.chunk or not c.last:
                fields.append(f"WARC-Segment-Number: {c.chunk + 1}")
            if c.chunk:
                fields.append(f"WARC-Segment-Origin-ID: <page:{page}>")
            if c.chunk and c.last:
                fields.append(f"WARC-Segment-Total-Length: {c.size}")
            data = c.data or b""
            fields += [f"Payload-Digest-So-Far: sha256:{c.digest}", f"Payload-Length-So-Far: {c.size}",
                       "Content-Type: text/html; charset=utf-8", f"Content-Length: {len(data)}"]
            out.append(MARK + "\r\n".join(fields).encode() + END + data)
        yield pd.DataFrame({"record": out})


def with_revisits(pages: DataFrame) -> DataFrame:
    """``pages`` (page_id, url, payload) with the payload's size and digest, and ``refers_to``: the smallest page with
    the same payload, if another.

    Only digests are grouped; payloads move once, by page, to meet what was found.
    """
    pages = pages.withColumn("payload", F.coalesce("payload", F.lit(b""))).withColumn("digest", F.sha2("payload", 256)) \
        .withColumn("size", F.octet_length("payload").cast("long"))
    prints = pages.where(F.col("size") >= REVISIT_FROM).select("page_id", "digest")
    firsts = prints.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1")
    repeats = prints.join(firsts, "digest").where("page_id > refers_to").select("page_id", "digest", "refers_to").distinct()
    return pages.join(repeats, ["page_id", "digest"], "left")


def write(pages: DataFrame, path: str) -> None:
    """Write ``pages`` (page_id, url, payload) as archives into the new folder ``path``."""
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    in_parts(with_revisits(pages.select("page_id", "url", "payload"))).mapInPandas(chunk_rows, CHUNKS) \
        .mapInPandas(lambda batches: records(batches, date), "record binary") \
        .select(F.col("record").cast("string")) \
        .write.option("lineSep", END.decode()).option("compression", "gzip").text(path)


def parsed(record: bytes) -> tuple[str, dict[str, str], bytes]:
    """Record id, fields and content of what follows a ``MARK``."""
    head, _, content = record.partition(END)
    name, *lines = head.decode("utf-8").split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    return name.removesuffix(">"), fields, content[:int(fields["Content-Length"])]


def page_number(name: str) -> int | None:
    """The page of a record id, or None if it had none."""
    number = name.removeprefix("page:").split("/")[0]
    return int(number) if number else None


def read_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows of ``RECORDS``, each payload's digest taken anew chunk by chunk.

    The records of one file come in order, so a continuation follows what it continues.
    """
    running, size, number, kind, refers_to = sha256(), 0, None, "", None
    for batch in batches:
        out = []
        for record in batch["record"]:
            name, fields, data = parsed(record)
            if fields["WARC-Type"] != "continuation":
                running, size, number, kind = sha256(), 0, page_number(name), fields["WARC-Type"]
                refers_to = page_number(fields["WARC-Refers-To"].strip("<>")) if kind == "revisit" else None
            running.update(data)
            size += len(data)
            expected, length = fields["Payload-Digest-So-Far"].removeprefix("sha256:"), int(fields["Payload-Length-So-Far"])
            if kind != "revisit" and (running.hexdigest() != expected or size != length):
                raise ValueError(f"archive record {name} is damaged")
            if "WARC-Segment-Number" not in fields or "WARC-Segment-Total-Length" in fields:
                out.append((number, length, expected, kind, refers_to))
        names = [column.split()[0] for column in RECORDS.split(", ")]
        yield pd.DataFrame(out, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})


def read(spark: SparkSession, path: str) -> DataFrame:
    """One row per archived page: ``RECORDS``.

    A revisit has the digest and length of the payload it refers to.
    """
    return spark.read.text(path, lineSep=MARK.decode()).where(F.length("value") > 0) \
        .select(F.col("value").cast("binary").alias("record")).mapInPandas(read_rows, RECORDS)
