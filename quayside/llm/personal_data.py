"""Personal data in texts: patterns propose spans, checks confirm them, context scores them.

E-mail addresses, IPv4 addresses, payment cards and phone numbers are reported whenever
their pattern and check hold.  Bank accounts (IBAN, mod 97), social security numbers and
secrets such as access tokens (long runs of mixed characters) are weaker evidence: they are
reported only when check and nearby words add up to ``least`` points of certainty.

Null and empty texts hold nothing.  Offsets count code points, ends are exclusive.  Rows
are searched one by one, so repeated rows give equal results; an empty table gives an
empty result.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import log2
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from ..session import workers_can_import
from .tables import lean

KINDS = ("email", "ip", "card", "phone", "iban", "ssn", "secret")


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
# A match can only begin where a run of digits begins, so long runs are read once.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])([A-Z]{2})[0-9]{2}(?= ?[A-Z0-9])")
# How many characters the IBAN of each country has.
_IBAN_LENGTHS = {code[:2]: int(code[2:]) for code in (
    "AD24 AE23 AL28 AT20 AZ28 BA20 BE16 BG22 BH22 BR29 BY28 CH21 CR22 CY28 CZ24 DE22 DK18 DO28 EE20 EG29 ES24 FI18 FO18 "
    "FR27 GB22 GE22 GI23 GL18 GR27 GT28 HR21 HU28 IE22 IL23 IQ23 IS26 IT27 JO30 KW30 KZ20 LB28 LC32 LI21 LT20 LU20 LV21 "
    "LY25 MC27 MD24 ME22 MK19 MR27 MT31 MU30 NL18 NO15 PK24 PL28 PS29 PT25 QA29 RO24 RS22 SA24 SC31 SE24 SI19 SK24 SM27 "
    "ST25 SV28 TL23 TN24 TR26 UA29 VA22 VG24 XK20").split()}
_IBAN_OF = {n: re.compile(rf"[A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]){{{n - 4}}}(?![A-Za-z0-9])") for n in set(_IBAN_LENGTHS.values())}
_SECRET = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+")
_SSN = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")
_NOT_DIGIT = re.compile(r"[^0-9]+")
#: Words that make a kind likelier when they stand within ``_NEAR`` characters.
_CONTEXT = {
    "email": re.compile(r"(?i)\b(?:e-?mail|contact|write|correo|courriel)\b"),
    "ip": re.compile(r"(?i)\b(?:ip|address|host|server|login)\b"),
    "card": re.compile(r"(?i)\b(?:card|visa|mastercard|amex|credit|debit|karte|carte|tarjeta)\b"),
    "phone": re.compile(r"(?i)\b(?:phone|tel|call|mobile|fax|telefon|téléphone|teléfono)\b"),
    "iban": re.compile(r"(?i)\b(?:iban|bank|account|konto|compte|cuenta|transfer)\b"),
    "ssn": re.compile(r"(?i)\b(?:ssn|social|security|taxpayer)\b"),
    "secret": re.compile(r"(?i)(?:token|secret|passw|credential|bearer|auth|api.?key|private.?key|access.?key)"),
}
_NEAR = 40
#: Certainty from pattern and check alone; a context word adds ``_BONUS``.
_ALONE = {"email": 0.8, "ip": 0.6, "card": 0.7, "phone": 0.6, "iban": 0.7, "ssn": 0.3, "secret": 0.3}
_BONUS = 0.25


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit of the others."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + doubled) % 10 == 0


def mod97(account: str) -> bool:
    """Whether an IBAN's check digits hold."""
    moved = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def looks_random(run: str) -> bool:
    """Whether a run of characters mixes letters and digits as evenly as a drawn key does.

    Words joined by dashes have few digits, and numbers few different characters.
    """
    digits = sum(c.isdigit() for c in run)
    bits = -sum(n / len(run) * log2(n / len(run)) for n in Counter(run).values())
    return 0.1 * len(run) <= digits < len(run) and bits >= 3


def _emails(text: str) -> Iterator[tuple[int, int]]:
    last = 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            last = m.end()
            yield start, last


def _confirmed(text: str) -> Iterator[tuple[str, int, int]]:
    if "@" in text:
        for span in _emails(text):
            yield "email", *span
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split(".")):
            yield "ip", *m.span()
    for m in _CARD.finditer(text):
        if m.end() - m.start() > 12 and 13 <= len(digits := _NOT_DIGIT.sub("", m[0])) <= 19 and luhn(digits):
            yield "card", *m.span()
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
                yield "phone", *m.span()
    for m in _IBAN.finditer(text):
        length = _IBAN_LENGTHS.get(m[1])
        if length and (whole := _IBAN_OF[length].match(text, m.start())) and mod97(whole[0].replace(" ", "")):
            yield "iban", *whole.span()
    for m in _SSN.finditer(text):
        yield "ssn", *m.span()
    for m in _SECRET.finditer(text):
        if looks_random(m[0]):
            yield "secret", *m.span()


def find_personal_data(text: str | None, least: float = 0.5) -> list[Span]:
    """All spans of a text, by kind as in ``KINDS``, then by start."""
    found = []
    for kind, start, end in _confirmed(text or ""):
        near = f"{text[max(0, start - _NEAR):start]} {text[end:end + _NEAR]}"
        score = _ALONE[kind] + _BONUS * bool(_CONTEXT[kind].search(near))
        if kind in KINDS[:4] or score >= least:
            found.append(Span(kind, start, end, round(score, 2)))
    return found


def personal_data(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """``doc_id`` and ``spans``, a list of kind, start, end and score, for every row."""
    workers_can_import(docs.sparkSession)
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                                ("score", pa.float64())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[s._asdict() for s in find_personal_data(x.as_py(), least)] for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, spans)], ["doc_id", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        lean(find), f"doc_id {kind}, spans array<struct<kind string, start bigint, end bigint, score double>>")


def mask(text: str | None, least: float = 0.5) -> str | None:
    """The text with ``<KIND>`` in place of each span; of overlapping spans, the first to start counts."""
    if not text or not (spans := find_personal_data(text, least)):
        return text
    parts, at = [], 0
    for span in sorted(spans, key=lambda s: (s.start, -s.end)):
        if span.start >= at:
            parts += [text[at:span.start], f"<{span.kind.upper()}>"]
        at = max(at, span.end)
    return "".join([*parts, text[at:]])


def masked(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """``docs`` with personal data masked in ``text``; ``n_chars``, if there, is counted anew."""
    workers_can_import(docs.sparkSession)
    text, names = docs.columns.index("text"), docs.columns

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = dict(zip(names, batch.columns))
            columns["text"] = pa.array([mask(x.as_py(), least) for x in batch.column(text)], batch.column(text).type)
            if "n_chars" in columns:
                columns["n_chars"] = pa.compute.utf8_length(columns["text"]).cast(columns["n_chars"].type)
            yield pa.RecordBatch.from_arrays(list(columns.values()), names)

    return docs.mapInArrow(lean(replace), docs.schema)
