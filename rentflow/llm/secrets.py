"""Credential scan: plain patterns, and encoded keys and tokens confirmed by their structure.

Patterns find assignments (``password = ...``), access key ids and long hex runs.
Anything that merely looks encoded is decoded first and reported only if it parses:
a private key's nested lengths must add up, and a signed token must open with a JSON
header that names its algorithm.  So random base64, public keys and certificates
are left alone.

Odd input: a NULL or empty text has no spans.  Spans are code points, end exclusive,
and a text is scanned whole however long it is.
"""

from __future__ import annotations

import json
import re
from base64 import b64decode, urlsafe_b64decode
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "private_key", "ssh_key", "signed_token")

ASSIGN = re.compile(r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

# Line ends within an encoded key may be escaped, as in JSON and environment files, and the
# lines indented or quoted.
LINE_END = r"(?:[ \t]*(?:\r?\n|(?:\\+r)?\\+n)[ \t>#]*)"
LINE_ENDS = re.compile(LINE_END)
LINE_PARTS = re.compile(rf"{LINE_END}|[A-Za-z0-9+/]+")

# An encoded key starts with a DER sequence: "M" in base64, "30" in hex.
KEY_START = re.compile(r"M[A-I][A-Za-z0-9+/]{18,}")
SSH_START = re.compile(r"b3BlbnNzaC1rZXktdjEA[A-Za-z0-9+/]*")
KEY_BASE64, SSH_BASE64 = (re.compile(rf"{start.pattern}(?:{LINE_END}[A-Za-z0-9+/]+)*={{0,2}}") for start in (KEY_START, SSH_START))
KEY_HEX = re.compile(r"30[0-9A-Fa-f]{38,}")
# The look-behind tries each run once, so that a long one takes time in proportion to its length.
TOKEN = re.compile(r"(?<![A-Za-z0-9_-])([A-Za-z0-9_-]{10,})\.[A-Za-z0-9_-]{2,}\.[A-Za-z0-9_-]*")
OBJECT = re.compile(r'\{\s*"[^"]{1,40}"\s*:')

INTEGER, BITS, OCTETS, OID, SEQUENCE = 0x02, 0x03, 0x04, 0x06, 0x30

JSON = json.JSONDecoder()

SPANS = ArrayType(StructType([
    StructField("kind", StringType()), StructField("start", IntegerType()), StructField("end", IntegerType())]))


def der_item(data: bytes, at: int) -> tuple[int, int, int] | None:
    """(tag, start, end) of the value at ``at``, or None if its length is cut off or malformed."""
    if at + 2 > len(data):
        return None
    size, start = data[at + 1], at + 2
    if size >= 0x80:
        width = size & 0x7F
        if not 1 <= width <= 4 or start + width > len(data):
            return None
        size, start = int.from_bytes(data[start:start + width]), start + width
    return (data[at], start, start + size) if start + size <= len(data) else None


def der_tags(data: bytes, start: int, end: int) -> list[int] | None:
    """Tags of the values that fill ``start`` to ``end`` exactly, else None."""
    tags = []
    while start < end:
        item = der_item(data, start)
        if item is None or item[2] > end:
            return None
        tags.append(item[0])
        start = item[2]
    return tags


def private_key_size(data: bytes, at: int = 0) -> int:
    """Bytes of the private key that starts at ``at``, or 0.

    Accepts RSA and elliptic-curve keys and the plain and encrypted general forms.
    """
    outer = der_item(data, at)
    if outer is None or outer[0] != SEQUENCE:
        return 0
    _, start, end = outer
    tags = der_tags(data, start, end)
    if not tags:
        return 0
    first = der_item(data, start)
    rsa = tags[:9] == [INTEGER] * 9
    curve = tags[:2] == [INTEGER, OCTETS] and data[first[1]:first[2]] == b"\x01"
    general = tags[:3] == [INTEGER, SEQUENCE, OCTETS]
    encrypted = tags == [SEQUENCE, OCTETS] and (der_tags(data, first[1], first[2]) or [0])[0] == OID
    return end - at if rsa or curve or general or encrypted else 0


def ssh_key_size(data: bytes, at: int = 0) -> int:
    """Bytes of the SSH private key that starts at ``at``, or 0.

    After the magic come cipher, key derivation and its options, the number of keys,
    the public keys and the private part, each with its length before it.
    """
    first, at = at, at + len(b"openssh-key-v1\0")

    def skip(at: int) -> int:
        end = at + 4 + int.from_bytes(data[at:at + 4])
        return end if at + 4 <= len(data) and end <= len(data) else -1

    for _ in range(3):
        at = skip(at)
        if at < 0:
            return 0
    keys, at = int.from_bytes(data[at:at + 4]), at + 4
    if not 1 <= keys <= 16:
        return 0
    for _ in range(keys + 1):
        at = skip(at)
        if at < 0:
            return 0
    return at - first


def encoded_end(text: str, start: int, chars: int) -> int:
    """Position after ``chars`` characters from ``start``, line ends and padding not counted."""
    for part in LINE_PARTS.finditer(text, start):
        if not LINE_ENDS.match(part[0]):
            start = part.start() + min(chars, len(part[0]))
            chars -= start - part.start()
            if not chars:
                break
    while text[start:start + 1] == "=":
        start += 1
    return start


def decoded(plain: str) -> bytes:
    """Base64 without line ends or padding, cut to whole groups of characters."""
    plain = plain[:len(plain) - (len(plain) % 4 == 1)]
    return b64decode(plain + "=" * (-len(plain) % 4))


def encoded_keys(text: str, start: int, end: int, first: re.Pattern[str], size: Callable[[bytes, int], int]) -> Iterator[tuple[int, int]]:
    """Spans of the keys in the base64 lines from ``start`` to ``end``; a key may begin on any line.

    Lines are decoded together, once for each of the four ways to group their characters.
    """
    plain = LINE_ENDS.sub("", text[start:end]).rstrip("=")
    data: dict[int, bytes] = {}
    at, free = 0, start  # characters before ``start``, and the end of the last key
    for line in first.finditer(text, start, end):
        at, start = at + len(LINE_ENDS.sub("", text[start:line.start()])), line.start()
        if start < free:
            continue
        group = at % 4
        if group not in data:
            data[group] = decoded(plain[group:])
        if n := size(data[group], at // 4 * 3):
            free = encoded_end(text, start, -(-n * 4 // 3))
            yield start, free


def header_start(part: str) -> int | None:
    """Where in a token's first part its header begins: a JSON object that names a signing algorithm.

    Letters before it may belong to an escape or a name, so each of the four ways to group
    the characters is decoded.
    """
    starts = []
    for shift in range(4):
        plain = part[shift:]
        text = urlsafe_b64decode(plain + "=" * (-len(plain) % 4)).decode("latin-1") if len(plain) % 4 != 1 else ""
        for m in OBJECT.finditer(text) if text.rstrip().endswith("}") else ():
            try:
                found, end = JSON.raw_decode(text, m.start())
            except (ValueError, RecursionError):
                continue
            if m.start() % 3 == 0 and not text[end:].strip() and isinstance(found.get("alg"), str):
                starts.append(shift + m.start() // 3 * 4)
                break
    return min(starts, default=None)


def confirmed(text: str) -> list[tuple[str, int, int]]:
    """Spans of encoded keys and tokens whose structure parses."""
    found = [("signed_token", m.start() + at, m.end()) for m in TOKEN.finditer(text)
             if "ey" in m[1] and (at := header_start(m[1])) is not None]
    for kind, pattern, first, size in (("private_key", KEY_BASE64, KEY_START, private_key_size), ("ssh_key", SSH_BASE64, SSH_START, ssh_key_size)):
        for m in pattern.finditer(text):
            found += [(kind, *span) for span in encoded_keys(text, *m.span(), first, size)]
    for m in KEY_HEX.finditer(text):
        if n := private_key_size(bytes.fromhex(m[0][:len(m[0]) // 2 * 2])):
            found.append(("private_key", m.start(), m.start() + 2 * n))
    return found


def spans(text: str | None) -> list[tuple[str, int, int]]:
    """Every secret of a text as (kind, start, end), by start and then in the order of ``KINDS``."""
    if not text:
        return []
    found = []
    if "=" in text or ":" in text:
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    found += confirmed(text)
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


@F.pandas_udf(SPANS)
def secret_spans(texts: pd.Series) -> pd.Series:
    """``spans`` of each text."""
    return pd.Series([spans(t) for t in texts], dtype=object)


@F.pandas_udf(StringType())
def without_secrets(texts: pd.Series) -> pd.Series:
    """Each text with its secrets replaced by ``[kind]``; overlapping ones count as the first."""

    def masked(text: str | None) -> str | None:
        out, at = [], 0
        for kind, start, end in spans(text):
            if start >= at:
                out += [text[at:start], f"[{kind}]"]
            at = max(at, end)
        return "".join([*out, text[at:]]) if out else text

    return pd.Series([masked(t) for t in texts], dtype=object)


def of_kinds(found: str, *kinds: str) -> Column:
    """The spans of the given kinds."""
    return F.filter(found, lambda s: s["kind"].isin(*kinds))


def listed(found: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def masked(documents: DataFrame) -> DataFrame:
    """``documents`` with secrets masked in ``text`` and ``n_chars`` brought up to date; no row goes."""
    return documents.withColumn("text", without_secrets("text")).withColumn(
        "n_chars", F.coalesce(F.length("text").cast(documents.schema["n_chars"].dataType), F.col("n_chars")))
