"""Finds credentials in texts: known forms by pattern, others by a conditional random field."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.secret_samples import KINDS as KINDS_MADE_UP
from starloom.llm.secret_samples import with_secrets
from starloom.llm.secret_tagger import SecretTagger
from starloom.llm.spans import Span, digest, joined, overlaps

KINDS = ("assign", "access", "hex", "tagged")

_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}")
_PHRASE = re.compile(r"""(?:password|passwd|passphrase|secret|token|api_?key)["']?\x20*[:=]\x20*(["'])([^"'\s]+(?:\x20+[^"'\s]+)+)\1""", re.IGNORECASE)
_KEY_BLOCK = re.compile(r"-----BEGIN ([A-Z ]{0,40}PRIVATE KEY(?: BLOCK)?)-----\s.*?-----END \1-----", re.DOTALL)


def find_known(text: str) -> list[Span]:
    """Values assigned to telling names, access key ids and long hexadecimal strings."""
    spans = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 12]
    spans += [("access", *m.span()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 18]
    return spans + [("hex", *m.span()) for m in _HEX.finditer(text)]


def find_long(text: str) -> list[Span]:
    """Secrets of several words: quoted values of telling names, and blocks of private keys."""
    return [("phrase", *m.span(2)) for m in _PHRASE.finditer(text)] + [("block", *m.span()) for m in _KEY_BLOCK.finditer(text)]


def fit_tagger(documents: DataFrame, sample: int = 4000, longest: int = 20_000, kinds: Iterable[str] = tuple(KINDS_MADE_UP)) -> SecretTagger:
    """Train the tagger on texts with their known secrets, and with made-up ones of many ``kinds`` in between.

    The sample has up to ``sample`` different texts of up to ``longest`` characters,
    half of them with a telling word or a long number in them, and is the same
    for the same documents.  Every second one gets a made-up secret.
    """
    short = documents.where(F.length("text").between(1, longest)).select("text", F.xxhash64("text").alias("place"))
    telling = F.col("text").rlike(r"(?i)passw|passphrase|secret|token|api_?key|private key|AKIA|[0-9a-f]{16}")
    texts = []
    for part in (short.where(telling), short.where(~telling)):
        # The places come first, so that no task sends a text which the sample does not take.
        places = [r["place"] for r in part.select("place").distinct().orderBy("place").limit(sample // 2).collect()]
        if places:
            chosen = part.where(F.col("place") <= places[-1]).groupBy("place").agg(F.min("text").alias("text"))
            texts += [r["text"] for r in sorted(chosen.collect())]
    made_up = with_secrets(texts[::2], kinds)
    texts[::2] = [text for text, _ in made_up]
    # Long numbers match as hexadecimal, but most of them are no secrets.
    known = [[(k, a, b) for k, a, b in find_known(t) if not t[a:b].isdigit()] + find_long(t) for t in texts]
    for i, (_, spans) in enumerate(made_up):
        inside = [s for s in known[2 * i] if overlaps(*s[1:], spans)]
        known[2 * i] = [s for s in known[2 * i] if s not in inside] + spans
    return SecretTagger.fit(texts, known)


def _adds(text: str, start: int, end: int, known: list[Span]) -> bool:
    """Whether a tagged span is news: away from all known ones, or with more words than those it meets."""
    if not overlaps(start, end, known):
        return True
    return len(text[start:end].split()) > 1 and not any(a <= start and end <= b for _, a, b in known)


def find_secrets(documents: DataFrame, tagger: SecretTagger | None = None) -> DataFrame:
    """Secrets of every whole text of ``documents`` (``doc_id``, ``text``).

    The result has a row per input row: ``doc_id``; ``n_assign``, ``n_access`` and
    ``n_hex``, counting known forms; ``base_sha256``, the digest of their spans;
    and ``spans``, all spans with those that only the tagger finds or finds whole (``tagged``),
    as ``kind:start:end`` in code points.  NULL and empty texts have none.  Without a
    ``tagger``, one is trained on a sample of the documents.
    """
    model = tagger or fit_tagger(documents)
    names = ["doc_id", *(f"n_{k}" for k in KINDS[:3]), "base_sha256", "spans"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                text = text.as_py() or ""
                known = find_known(text)
                more = [("tagged", a, b) for a, b in model.find(text) if _adds(text, a, b, known)]
                counts = [sum(k == kind for k, *_ in known) for kind in KINDS[:3]]
                out.append((doc_id, *counts, digest(known, KINDS), joined(known + more, KINDS)))
            if out:
                types = [pa.int64()] * 4 + [pa.string()] * 2
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)], names)

    schema = ", ".join(f"{n} {'long' if i < 4 else 'string'}" for i, n in enumerate(names))
    return documents.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(scan, schema)
