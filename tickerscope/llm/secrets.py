"""Credentials in texts: plain patterns, and encodings that decode to a key or signed token.

Patterns report assignments to password-like names, cloud access keys and long hex
numbers. Other long base64 or hex strings are reported only if their bytes have the
structure of a secret: a private key whose nested lengths add up, or a signed token
whose header names an algorithm.
"""

from __future__ import annotations

import base64
import json
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerscope.llm.corpus import read_corpus

ASSIGN = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*"""
                    r"""["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
# Whole runs only: a match can't start inside a run of the same characters.
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
ANY_HEX = re.compile(r"(?<![0-9A-Fa-f])(?:[0-9A-Fa-f]{2}){32,}(?![0-9A-Fa-f])")
SIGNED_TOKEN = re.compile(r"(?<![\w.-])(eyJ[\w-]+)\.([\w-]+)\.([\w-]*)", re.ASCII)
# Lines of one wrapped value belong together, indented ones and those with written-out line
# breaks (as in JSON) too; other words may come before and after it.
_BREAK = r"(?:\r?\n|(?:\\r)?\\n)[\x20\t]*"
BREAK = re.compile(_BREAK)
BASE64 = re.compile(r"(?:(?<![A-Za-z0-9+/=\\])|(?<=\\n))[A-Za-z0-9+/]{40,}"
                    rf"(?:{_BREAK}[A-Za-z0-9+/]+)*={{0,2}}")

PEM = re.compile(rb"-----BEGIN [A-Z ]*PRIVATE KEY-----([A-Za-z0-9+/=\s]+)-----END [A-Z ]*PRIVATE KEY-----")
PEM_START = base64.b64encode(b"-----BEGIN ").decode()[:14]
OPENSSH = b"openssh-key-v1\0"
OPENSSH_START = base64.b64encode(OPENSSH).decode()

# Order in which kinds are listed when spans start at one place.
KINDS = ["assign", "access", "hex", "signed_token", "private_key"]
SPAN_TYPE = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()),
                                      T.StructField("start", T.IntegerType()),
                                      T.StructField("end", T.IntegerType())]))


def _der_items(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tag and content of consecutive DER items, or None if their lengths don't add up."""
    items, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, length, at = data[at], data[at + 1], at + 2
        if length & 0x80:
            size = length & 0x7F
            if not 1 <= size <= 4 or at + size > len(data):
                return None
            length, at = int.from_bytes(data[at:at + size], "big"), at + size
        if at + length > len(data):
            return None
        items.append((tag, data[at:at + length]))
        at += length
    return items


def is_private_key(data: bytes) -> bool:
    """Whether bytes are an RSA, EC, PKCS#8 or OpenSSH private key, judged by structure, or the
    text of a PEM file with one."""
    if data.startswith(b"-----BEGIN "):
        pem = PEM.match(data)
        return pem is not None and is_private_key(_decoded(b"".join(pem[1].split()).decode().rstrip("=")))
    if data.startswith(OPENSSH):
        at = len(OPENSSH)
        for _ in range(3):                         # cipher, key derivation and its options
            at += 4 + int.from_bytes(data[at:at + 4], "big")
        return at + 4 <= len(data)
    outer = _der_items(data)
    if outer is None or len(outer) != 1 or outer[0][0] != 0x30:
        return False
    inner = _der_items(outer[0][1])
    if not inner or inner[0][0] != 0x02 or len(inner[0][1]) != 1:
        return False                               # a key starts with its version
    tags = [tag for tag, _ in inner]
    rsa = len(tags) >= 9 and set(tags[:9]) == {0x02}
    return rsa or tags[1:3] == [0x30, 0x04] or tags[1:2] == [0x04]


def is_signed_token(header: str, body: str) -> bool:
    """Whether both parts are base64url JSON objects and the header names an algorithm."""
    try:
        parts = [json.loads(base64.urlsafe_b64decode(p + "=" * (-len(p) % 4)))
                 for p in (header, body)]
    except (ValueError, RecursionError):
        return False
    return all(isinstance(p, dict) for p in parts) and isinstance(parts[0].get("alg"), str)


def _decoded(value: str) -> bytes:
    """Bytes of base64 text without padding; a single character left over adds none."""
    value = value[:len(value) - (len(value) % 4 == 1)]
    return base64.b64decode(value + "=" * (-len(value) % 4))


def _stated_length(value: str, start: int) -> int:
    """Base64 characters of the key at ``start`` by the key's own lengths; 0 if none is there."""
    if value.startswith(OPENSSH_START, start):
        data, at = _decoded(value[start:]), len(OPENSSH)
        for _ in range(3):                         # cipher, key derivation and its options
            at += 4 + int.from_bytes(data[at:at + 4], "big")
        parts, at = int.from_bytes(data[at:at + 4], "big") + 1, at + 4
        while parts and at < len(data):            # public keys, then the private part
            parts, at = parts - 1, at + 4 + int.from_bytes(data[at:at + 4], "big")
        size = min(at, len(data))                  # a key that is cut off is still one
    elif value.startswith(PEM_START, start):
        pem = PEM.match(_decoded(value[start:]))
        size = pem.end() if pem else 0
    else:
        head = _decoded(value[start:start + 8])
        if head[0] != 0x30:
            return 0
        more = head[1] & 0x7F if head[1] & 0x80 else 0
        size = 2 + more + (int.from_bytes(head[2:2 + more], "big") if more else head[1])
    return -(-size * 4 // 3)


def _base64_keys(text: str, start: int, end: int) -> Iterator[tuple[int, int]]:
    """Spans of the private keys in a block of base64 lines.

    A key starts with a long line and ends with the line that its own lengths lead to, so
    words and other values in the lines before and after it don't hide it.
    """
    stop = start + len(text[start:end].rstrip("="))
    breaks = [m.span() for m in BREAK.finditer(text, start, stop)]
    lines = list(zip([start, *(b for _, b in breaks)], [*(a for a, _ in breaks), stop]))
    value = "".join(text[a:b] for a, b in lines)
    upto = list(accumulate(b - a for a, b in lines))
    at = 0
    while at < len(lines):
        size = lines[at][1] - lines[at][0]
        before = upto[at] - size
        length = _stated_length(value, before) if size >= 40 else 0
        last = bisect_left(upto, before + length)
        if length and last < len(lines) and is_private_key(_decoded(value[before:upto[last]])):
            yield lines[at][0], end if last == len(lines) - 1 else lines[last][1]
            at = last
        at += 1


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret in a text, by start, then in the order of KINDS."""
    text = text or ""
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    found += [("signed_token", *m.span()) for m in SIGNED_TOKEN.finditer(text)
              if is_signed_token(m[1], m[2])]
    found += [("private_key", *m.span()) for m in ANY_HEX.finditer(text)
              if is_private_key(bytes.fromhex(m[0]))]
    found += [("private_key", *span) for m in BASE64.finditer(text)
              for span in _base64_keys(text, *m.span())]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


@F.pandas_udf(SPAN_TYPE)
def secret_spans(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Spans of a text column, in code points with the end exclusive; null texts have none."""
    for batch in texts:
        yield batch.map(lambda text: [dict(zip(("kind", "start", "end"), s))
                                      for s in find_secrets(text)])


@F.pandas_udf(T.StringType())
def _masked(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in texts:
        yield batch.map(mask_secrets)


def mask_secrets(text: str | None, mask: str = "[SECRET]") -> str | None:
    """The text with each stretch of overlapping secrets replaced by ``mask``."""
    if not text:
        return text
    parts, at = [], 0
    for _, start, end in find_secrets(text):
        if start >= at:
            parts += [text[at:start], mask]
        at = max(at, end)
    return "".join(parts) + text[at:] if parts else text


def scan_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` (array of kind, start, end) of every row.

    Other columns are ignored. Null and empty texts give an empty array; repeated rows
    and rows without an id are each returned.
    """
    return docs.select("doc_id", secret_spans(F.col("text").cast("string")).alias("spans"))


def redact_secrets(docs: DataFrame) -> DataFrame:
    """All rows and columns, with secrets in ``text`` masked."""
    return docs.withColumn("text", _masked(F.col("text")))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))),
        ",")


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: secrets by kind, a digest of those found by pattern, and all spans."""
    found = scan_secrets(read_corpus(spark, data_dir, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long")
    plain = F.filter("spans", lambda s: s.kind.isin("assign", "access", "hex"))
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
        count("hex").alias("n_hex"), F.sha2(_listed(plain), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"))
