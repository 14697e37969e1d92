"""Patterns against their plain statement, and structural confirmation on keys made up for the tests."""

from __future__ import annotations

import json
import re
from base64 import b64encode, urlsafe_b64encode
from hashlib import sha256

import pytest

from rentflow.llm import jobs, secrets
from tests.llm.conftest import documents


def der(tag: int, *parts: bytes) -> bytes:
    """One value with its length, in the encoding of keys and certificates."""
    body = b"".join(parts)
    size = len(body).to_bytes((len(body).bit_length() + 7) // 8 or 1)
    return bytes([tag]) + (size if len(body) < 0x80 else bytes([0x80 | len(size)]) + size) + body


def number(size: int) -> bytes:
    return der(0x02, b"\x01" * size)


# Keys of the right shape whose numbers are made up; none opens anything.
OID = der(0x06, b"\x2a\x86\x48")
RSA = der(0x30, der(0x02, b"\0"), *[number(n) for n in (64, 3, 64, 32, 32, 32, 32, 32)])
GENERAL = der(0x30, der(0x02, b"\0"), der(0x30, OID), der(0x04, RSA))
CURVE = der(0x30, der(0x02, b"\x01"), der(0x04, b"k" * 32), der(0xA0, OID))
ENCRYPTED = der(0x30, der(0x30, OID, der(0x30, number(8))), der(0x04, b"e" * 120))
PUBLIC = der(0x30, der(0x30, OID), der(0x03, b"\0" + b"p" * 90))


def framed(part: bytes) -> bytes:
    return len(part).to_bytes(4) + part


SSH = b"openssh-key-v1\0" + framed(b"none") * 2 + framed(b"") + (1).to_bytes(4) + framed(b"p" * 50) + framed(b"s" * 90)
TOKEN = ".".join(urlsafe_b64encode(p).decode().rstrip("=") for p in (
    json.dumps({"alg": "HS256", "typ": "JWT"}).encode(), b'{"sub":"made up"}', b"s" * 32))


def kinds(text: str) -> list[str]:
    return [k for k, _, _ in secrets.confirmed(text)]


@pytest.mark.parametrize("key", [RSA, GENERAL, CURVE, ENCRYPTED])
def test_private_keys(key):
    encoded = b64encode(key).decode()
    wrapped = "\n".join(encoded[i:i + 64] for i in range(0, len(encoded), 64))
    for text in (encoded, wrapped, key.hex()):
        around = f"see below\n{text}\n-----END"
        ((kind, start, end),) = secrets.confirmed(around)
        assert kind == "private_key" and around[start:end] == text


@pytest.mark.parametrize("key", [RSA, GENERAL, CURVE, ENCRYPTED, SSH])
@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\\n", "\\r\\n", "\\\\n"])
def test_keys_with_escaped_line_ends(key, line_end):
    encoded = b64encode(key).decode()
    wrapped = line_end.join(encoded[i:i + 64] for i in range(0, len(encoded), 64))
    text = f'{{"key": "-----BEGIN KEY-----{line_end}{wrapped}{line_end}-----END KEY-----{line_end}"}}'
    ((_, start, end),) = secrets.confirmed(text)
    assert text[start:end] == wrapped


@pytest.mark.parametrize("size", [87, 88, 89, 90, 91, 92])
def test_keys_after_other_values(size):
    """A key is found on the line after a public key, a word or another key, with or without padding."""
    public = b64encode(der(0x30, der(0x30, OID), der(0x03, b"\0" + b"p" * size))).decode().rstrip("=")
    keys = [b64encode(k).decode() for k in (GENERAL, CURVE, RSA)]
    text = "\n".join([public, keys[0], "MAINTENANCEMANUALSANDMORE", keys[1].rstrip("="), keys[2]])
    assert [text[start:end] for _, start, end in secrets.confirmed(text)] == [keys[0], keys[1].rstrip("="), keys[2]]


def test_other_encoded_data_is_left_alone():
    assert kinds(b64encode(PUBLIC).decode()) == []
    assert kinds(b64encode(RSA[:-20]).decode()) == []  # a length points past the end
    assert kinds(b64encode(b"0" + sha256(b"x").digest() * 9).decode()) == []
    assert kinds("eyJub25lIjoxfQ.eyJhIjoxfQ.c2ln") == []  # a header without algorithm
    assert kinds("eyes.of.the.beholder and eyJhbGciOi.nothing.else") == []


def test_tokens_and_ssh_keys():
    assert kinds(f"Bearer {TOKEN}, {b64encode(SSH).decode()}") == ["signed_token", "ssh_key"]
    assert kinds(b64encode(SSH[:-30]).decode()) == []


@pytest.mark.parametrize("before", ["%20", "\\n", "jwt_", "x-", "\n", "key=", "eyes_"])
def test_tokens_after_other_letters(before):
    text = f"see {before}{TOKEN} here"
    assert [text[start:end] for _, start, end in secrets.confirmed(text)] == [TOKEN]


@pytest.mark.parametrize("line_end", ["\n    ", "\n> ", " \n", "\n\t", " \r\n  > ", "\n# "])
def test_indented_and_quoted_keys(line_end):
    encoded = b64encode(RSA).decode()
    wrapped = line_end.join(encoded[i:i + 64] for i in range(0, len(encoded), 64))
    text = f"key: |{line_end}-----BEGIN KEY-----{line_end}{wrapped}{line_end}-----END KEY-----"
    assert [text[start:end] for _, start, end in secrets.confirmed(text)] == [wrapped]


def test_long_runs_stay_fast():
    lines = ("MIMBAAAC" + "A" * 56 + "\n") * 40_000
    for run in ("ey" * 1_000_000, "MAMB" * 500_000, "30" * 1_000_000, "token" * 400_000, "_eyJ" * 300_000 + ".aa.b", "eyJ7" * 300_000 + ".aa.b", " " * 1_000_000, lines, lines.replace("\n", "\\n")):
        secrets.spans(run)


TEXTS = [
    None, "", "Password: hunter22 and api-key=short", 'API_KEY = "abcDEF123+/=" secret:x', "🙂 token=" + "a1" * 20,
    "AKIA" + "Z9" * 8 + " AKIA" + "Z9" * 7, "0123456789abcdef" * 2 + " ABCDEF0123456789ABCDEF01", f"passwd='{TOKEN}'",
    "ſecret=longenough PASSWD=longenough", "password=password=password",
]


def test_base_patterns(spark, folder):
    """Counts and digest follow from the three patterns alone; all spans hold the base ones."""
    plain = {
        "assign": (r"""((?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]"""
                   r"""|[Aa][Pp][Ii]_?[Kk][Ee][Yy]))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 6),
        "access": ("AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
        "hex": ("[0-9a-f]+", lambda m: len(m[0]) >= 24),
    }
    for row in jobs.secret_scan(spark, folder("documents", documents(TEXTS))).collect():
        text = TEXTS[row["doc_id"] - 1] or ""
        want = sorted((m.start(), i, f"{kind}:{m.start()}:{m.end()}") for i, (kind, (pattern, keep)) in enumerate(plain.items())
                      for m in re.finditer(pattern, text) if keep(m))
        listed = [w[2] for w in want]
        assert row["base_sha256"] == sha256(",".join(listed).encode()).hexdigest()
        assert [row["n_assign"], row["n_access"], row["n_hex"]] == [sum(w[1] == i for w in want) for i in range(3)]
        assert set(listed) <= set(row["spans"].split(",")) | {""}


def test_masking(spark):
    docs = spark.createDataFrame(documents([f"key {TOKEN} end", "clean", None]), "doc_id long, text string, lang string, source string, n_chars int")
    rows = [tuple(r) for r in secrets.masked(docs).select("text", "n_chars").collect()]
    assert rows == [("key [signed_token] end", 22), ("clean", 5), (None, None)]
