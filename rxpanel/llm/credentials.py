"""Secrets in texts, and weaker parts of credentials that only count together.

Assignments of passwords and keys, access key ids and long hexadecimal strings
are reported wherever they stand. A login name, a bare random-looking string or
an endpoint says little alone. Names and strings are linked when they stand in
one scope (lines up to a blank one), however long it is, and so are the endpoints
of a scope that holds a linked pair.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxpanel.llm.batches import map_texts, read_corpus_table

KINDS = ["assign", "access", "hex", "identifier", "secret", "endpoint"]
# Formats of secrets that count on their own.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
# Weak parts of a credential.
IDENTIFIER = re.compile(r"""\b(?:user(?:name)?|login|client_?id|account)["']?\x20*[:=]\x20*["']?[\w.@+-]{3,}""", re.I | re.A)
STRING = re.compile(r"(?<![A-Za-z0-9+/=_-])(?=[A-Za-z+/_-]*[0-9])(?=[^A-Z\s]*[A-Z])[A-Za-z0-9+/_-]{20,}={0,2}(?![A-Za-z0-9+/=_-])", re.A)
ENDPOINT = re.compile(r"\b(?:[a-z][a-z0-9+]{1,9}://[^\s\"'<>]+|\d{1,3}(?:\.\d{1,3}){3}:\d{2,5}\b)", re.I | re.A)
SCOPE_END = re.compile(r"\n[ \t\r]*\n")

_KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_NAMES = ("user", "login", "clientid", "client_id", "account")
_HEX_BYTES = bytes(1 if chr(b) in "0123456789abcdef" else 0 for b in range(256))

Span = tuple[str, int, int]


def base_secrets(text: str) -> list[Span]:
    """Secrets that count on their own; the cheap tests only skip texts that can't match."""
    low, found = text.lower(), []
    if any(k in low for k in _KEYWORDS):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    if b"\1" * 24 in text.encode("utf-8", "replace").translate(_HEX_BYTES):
        found += [("hex", *m.span()) for m in HEX.finditer(text)]
    return found


def linked_parts(text: str, base: list[Span]) -> list[Span]:
    """Names, strings and endpoints that form a credential together."""
    keys = [s for s in base if s[0] == "access"]
    low = text.lower()
    names = [("identifier", *m.span()) for m in IDENTIFIER.finditer(text)] if any(n in low for n in _NAMES) else []
    if not keys and not names:
        return []
    taken = sorted((s[1], s[2]) for s in base)

    def free(span: Span) -> bool:
        i = bisect_left(taken, (span[2], 0))
        return not any(end > span[1] for _, end in taken[max(0, i - 3):i])

    strings = [s for s in (("secret", *m.span()) for m in STRING.finditer(text)) if free(s)]
    known = [s for s in base if s[0] != "access"]
    ends = [m.end() for m in SCOPE_END.finditer(text)]
    scopes: dict[int, dict[str, list[Span]]] = {}
    groups = {"keys": keys, "names": names, "strings": strings, "known": known}
    for group, spans in groups.items():
        for span in spans:
            scopes.setdefault(bisect_left(ends, span[1] + 1), {g: [] for g in groups})[group].append(span)
    found, linked = [], set()
    for scope, s in scopes.items():
        if (s["keys"] or s["names"]) and (s["strings"] or s["known"]):
            found += s["strings"] + s["names"]
            linked.add(scope)
    if linked:
        for span in (("endpoint", *m.span()) for m in ENDPOINT.finditer(text)):
            if bisect_left(ends, span[1] + 1) in linked and free(span):
                found.append(span)
    return found


def secrets_in(text: str) -> list[Span]:
    """All spans (kind, start, end) by start, then kind; positions count code points."""
    base = base_secrets(text)
    return sorted(base + linked_parts(text, base), key=lambda s: (s[1], KINDS.index(s[0])))


def redacted(text: str, spans: list[Span]) -> str:
    """The text with every span, overlapping ones together, replaced by ``<secret>``."""
    parts, at = [], 0
    for _, start, end in spans:
        if start >= at:
            parts += [text[at:start], "<secret>"]
        at = max(at, end)
    return "".join(parts) + text[at:]


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``secrets``, an array of (kind, start, end), to each row; null texts count as empty."""
    def make() -> Callable[[list[str]], dict[str, list]]:
        return lambda texts: {"secrets": [
            [{"kind": k, "start": a, "end": b} for k, a, b in secrets_in(t)] for t in texts]}

    return map_texts(docs, text, "secrets array<struct<kind: string, start: bigint, end: bigint>>", make)


def redact_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace secrets in the text column; rows and other columns stay, null texts stay null."""
    def make() -> Callable[[list[str]], dict[str, list]]:
        return lambda texts: {"_clean": [redacted(t, secrets_in(t)) for t in texts]}

    clean = map_texts(docs, text, "_clean string", make)
    return clean.withColumn(text, F.when(F.col(text).isNotNull(), F.col("_clean"))).select(*docs.columns)


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Count and digest of the secrets in every document, and all spans as text."""
    found = find_secrets(read_corpus_table(spark, base, "documents").select("doc_id", "text"))

    def joined(spans: F.Column) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str) -> F.Column:
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    return found.select(
        "doc_id", *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in KINDS[:3]],
        F.sha2(joined(of(*KINDS[:3])), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))
