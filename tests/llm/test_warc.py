"""Pages survive the way into archives and back, however long or odd they are."""

from __future__ import annotations

import gzip
from hashlib import sha256
from pathlib import Path

import pandas as pd
from pyspark.sql import functions as F

from rentflow.llm import jobs, warc

LONG = "<p>ü漢🙂 a long page</p>" * 150_000
PAGES = [
    (1, "http://a.example/ü?q=1 2", "<html>" + "x" * 200),
    (5, None, "<html>" + "x" * 200),
    (4, "http://a.example/4", "<html>" + "x" * 200),
    (3, "u", None), (9, "u", ""), (6, "u", "short"), (7, "u", "short"),
    (10, "u", LONG), (2, "u", LONG), (2, "u", LONG),
    (8, "u", "\r\n\r\n" + warc.MARK.decode() * 3 + "\r\n\r\n\x00" + "WARC/1.1" * 20),
    (11, "u", "é" * 50), (12, "u", "é" * 50), (13, "u", "é" * 49), (14, "u", "é" * 49), (None, "u", None),
]


def expected() -> list[tuple]:
    out = []
    for page, _, html in PAGES:
        data = (html or "").encode()
        first = min((p for p, _, h in PAGES if p is not None and (h or "").encode() == data), default=None)
        again = len(data) >= 100 and page != first
        out.append((page, len(data), sha256(data).hexdigest(), "revisit" if again else "response", first if again else None))
    return out


def test_pages_come_back(spark, folder):
    path = folder("pages", PAGES, "page_id long, url string, html string")
    found = [tuple(r) for r in jobs.page_archives(spark, path).collect()]
    assert sorted(found, key=repr) == sorted(expected(), key=repr)


def test_no_pages(spark, folder):
    assert jobs.page_archives(spark, folder("pages", [], "page_id long, url string, html string")).collect() == []


def test_archive_format(spark, tmp_path):
    """Each record states its length, payloads are stored once, and long ones in parts."""
    pages = spark.createDataFrame(PAGES[-7:], "page_id long, url string, html string").coalesce(1)
    warc.write(pages.select("page_id", "url", F.encode("html", "UTF-8").alias("payload")), f"{tmp_path}/out")
    data = b"".join(gzip.decompress(f.read_bytes()) for f in Path(tmp_path, "out").glob("*.gz"))
    at, kinds = 0, []
    while at < len(data):
        head, _, rest = data[at:].partition(b"\r\n\r\n")
        fields = dict(line.split(b": ", 1) for line in head.split(b"\r\n")[1:])
        size = int(fields[b"Content-Length"])
        assert rest[size:size + 4] == b"\r\n\r\n"
        at += len(head) + 4 + size + 4
        kinds.append(fields[b"WARC-Type"])
    assert kinds.count(b"revisit") == 1 and kinds.count(b"response") == 6


def test_chunks_are_small_and_carry_digests(spark):
    """No row that reaches Python holds more than a chunk, and the digests grow with the payload."""
    payload = (LONG + warc.MARK.decode() * 2 + "end").encode()
    pages = spark.createDataFrame([(1, "u", payload), (2, "v", b"short"), (3, "w", payload)], "page_id long, url string, payload binary")
    parts = warc.in_parts(warc.with_revisits(pages).coalesce(1)).toPandas()
    assert parts["data"].dropna().map(len).max() == warc.CHUNK
    rows = pd.concat(warc.chunk_rows([parts[i:i + 1] for i in range(len(parts))]))
    assert [(r.page_id, r.refers_to, r.data, r.size) for r in rows[rows["page_id"] == 3].itertuples()] == [(3, 1, None, len(payload))]
    first, joined = rows[rows["page_id"] == 1], b""
    assert list(first["chunk"]) == list(range(len(first))) and len(first) > 3
    assert list(first["last"]) == [False] * (len(first) - 1) + [True]
    for r in first.itertuples():
        joined += r.data
        assert warc.MARK not in r.data and (r.size, r.digest) == (len(joined), sha256(joined).hexdigest())
    assert joined == payload
