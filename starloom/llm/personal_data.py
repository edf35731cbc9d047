"""Finds personal data in texts, also where it is disguised.

Plain addresses and numbers are found by their patterns.  For disguised ones a
text is rewritten by small transducers - look-alike letters, spelled digits,
"at" and "dot" written out - that keep, for each character they write, the place
it came from.  The same patterns run over the rewritten text, and what they
find is mapped back to the source characters.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from starloom.llm.spans import Span, digest, joined, overlaps, replaced

KINDS = ("email", "ip", "card", "phone")

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A later start inside the same run of digits fails where the first one did.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Letters of other scripts that look like Latin ones, and the Latin ones.
_LOOKALIKES = str.maketrans("АВЕКМНОРСТУХаеорсухіјѕԁԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧοαν", "ABEKMHOPCTYXaeopcyxijsdqwABEZHIKMNOPTYXoav")
_DIGITS = {w: str(i) for i, w in enumerate(("zero", "one", "two", "three", "four", "five", "six", "seven", "eight", "nine"))} | {"oh": "0"}
_NUMBER = "|".join(_DIGITS)
_SPELLED = rf"\b(?:{_NUMBER})(?:[\s-]+(?:{_NUMBER}))+\b"
_DOT = r"\s*[\[({<]\s*dot\s*[\])}>]\s*|\s+dot\s+"
# A bare "at" counts only before a name that a "dot" follows.
_AT = rf"\s*[\[({{<]\s*at\s*[\])}}>]\s*|(?<=[a-z0-9])\s+at\s+(?=(?:[a-z0-9-]+\.)*[a-z0-9-]+(?:{_DOT})[a-z0-9])"
# Before a name with real dots it counts if that ends like a site's and the word before may be a person's.
_SITE = r"(?:[a-z0-9-]+\.)+(?:com|org|net|edu|gov|info|io|de|fr|es|uk|eu)\b(?!\.?[a-z0-9-])"
_NO_NAME = {"are", "available", "found", "is", "it", "live", "look", "me", "meet", "met", "more", "now", "online", "page", "see", "site", "them", "up", "us", "visit", "was", "were"}
_PLUS = rf"\bplus\s+(?=[0-9]|(?:{_NUMBER})\b)"
_DISGUISE = re.compile(f"(?P<digits>{_SPELLED})|(?P<at>{_AT})|(?P<near>(?<=[a-z0-9])\\s+at\\s+(?={_SITE}))|(?P<dot>{_DOT})|(?P<plus>{_PLUS})", re.IGNORECASE | re.ASCII)
_WORD = re.compile(r"[A-Za-z]+")


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def find_plain(text: str) -> list[Span]:
    """E-mail and IP addresses, payment cards and phone numbers as they are usually written."""
    spans, done = [], 0
    for m in _DOMAIN.finditer(text):
        before = text[done : m.start()]
        local = len(before) - len(before.rstrip(_LOCAL))
        if local:
            spans.append(("email", m.start() - local, m.end()))
            done = m.end()
    spans += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12:
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and _luhn(digits):
                spans.append(("card", *m.span()))
    spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return spans


def _same_length(text: str) -> str:
    """Look-alike letters, full-width forms and other scripts' digits as ASCII, one for one."""
    out = []
    for c in text.translate(_LOOKALIKES):
        if "！" <= c <= "～":
            c = chr(ord(c) - 0xFEE0)
        elif c > "\xff" and (d := unicodedata.decimal(c, None)) is not None:
            c = str(d)
        out.append(c)
    return "".join(out)


def find_disguised(text: str, plain: list[Span]) -> list[Span]:
    """Personal data that shows only once disguises are undone and overlaps nothing in ``plain``."""
    seen = text if text.isascii() or max(text) <= "\xff" else _same_length(text)
    rewritten, source, at = [], [], 0  # source: the characters that each written one stands for
    changed = [i for i, (a, b) in enumerate(zip(text, seen, strict=True)) if a != b] if seen is not text else []
    first = next(_DISGUISE.finditer(seen), None)
    if first is None and not changed:
        return []
    for m in _DISGUISE.finditer(seen):
        if m["near"] and re.split(r"\s", seen[max(0, m.start() - 12) : m.start()])[-1].lower() in _NO_NAME:
            continue
        rewritten.append(seen[at : m.start()])
        source += [(i, i + 1) for i in range(at, m.start())]
        if m["digits"]:
            words = list(_WORD.finditer(m[0]))
            rewritten += [_DIGITS[w[0].lower()] for w in words]
            source += [(m.start() + w.start(), m.start() + w.end()) for w in words]
        else:
            rewritten.append("@" if m["at"] or m["near"] else "." if m["dot"] else "+")
            source.append(m.span())
        changed.append(m.start())
        at = m.end()
    rewritten.append(seen[at:])
    source += [(i, i + 1) for i in range(at, len(seen))]
    changed.sort()
    found = []
    for kind, a, b in find_plain("".join(rewritten)):
        start, end = source[a][0], source[b - 1][1]
        if any(start <= c < end for c in changed) and not overlaps(start, end, plain):
            found.append((kind, start, end))
    return found


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Personal data of every whole text of ``documents`` (``doc_id``, ``text``).

    The result has a row per input row: ``doc_id``; ``n_email``, ``n_ip``,
    ``n_card`` and ``n_phone``, counting plainly written ones; ``base_sha256``,
    the digest of their spans; ``spans``, all spans with disguised ones, as
    ``kind:start:end`` in code points.  NULL and empty texts have none.  Repeated
    rows are handled one by one.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                text = text.as_py() or ""
                plain = find_plain(text)
                spans = plain + find_disguised(text, plain)
                counts = [sum(k == kind for k, *_ in plain) for kind in KINDS]
                out.append((doc_id, *counts, digest(plain, KINDS), joined(spans, KINDS)))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)], names)

    names = ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"]
    types = [pa.int64()] * 5 + [pa.string()] * 2
    schema = ", ".join(f"{n} {'long' if t == pa.int64() else 'string'}" for n, t in zip(names, types, strict=True))
    return documents.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(scan, schema)


def without_personal_data(documents: DataFrame) -> DataFrame:
    """``documents`` with each piece of personal data in ``text`` replaced by its kind, as in ``<EMAIL>``.

    All rows and other columns stay as they are, and so do NULL and empty texts.
    """

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text in batch.column("text").to_pylist():
                plain = find_plain(text or "")
                spans = plain + find_disguised(text or "", plain)
                texts.append(replaced(text, spans) if spans else text)
            columns = [pa.array(texts, pa.string()) if c == "text" else batch.column(c) for c in batch.schema.names]
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return documents.mapInArrow(clean, documents.schema)
