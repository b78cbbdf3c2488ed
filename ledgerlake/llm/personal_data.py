"""Personal data in texts: patterns propose spans, checks confirm them, and words
nearby adjust how sure a span is.

Kinds, in order: ``email``; ``ip`` with parts of at most 255; ``card`` with 13 to 19
digits that pass the Luhn check; ``phone`` with 9 to 15 digits after a plus sign;
``iban`` as long as its country has them, whose digits leave 1 when divided by 97."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ledgerlake.llm.texts import add_text_columns, unused

KINDS = ("email", "ip", "card", "phone", "iban")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?=(?: ?[A-Z0-9]){11})")
#: What follows country and check digits in an account number of so many characters.
_IBAN_REST = {n: re.compile(r"(?: ?[A-Z0-9]){%d}(?![A-Za-z0-9])" % (n - 4)) for n in range(34, 14, -1)}
#: Characters of an international bank account number by country.
IBAN_LENGTHS = {country: n for n, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}.items() for country in countries.split()}
_NOT_DIGIT = re.compile(r"[^0-9]+")

#: Score of a confirmed span, and what a fitting word in the text before it adds.
BASE_SCORE = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.9}
NEARBY = {
    "email": re.compile(r"mail|contact|write", re.I),
    "ip": re.compile(r"\bip\b|address|host|server|login", re.I),
    "card": re.compile(r"card|visa|master|credit|debit|pay", re.I),
    "phone": re.compile(r"phone|\btel|call|mobile|fax|whatsapp", re.I),
    "iban": re.compile(r"iban|bank|account|transfer", re.I),
}
NEARBY_CHARS = 40
NEARBY_BONUS = 0.1


def _emails(text: str):
    """Each @ with a domain after it and a name before it. Looking around every @
    keeps the search linear on long runs of letters."""
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(done, at + 1))


def luhn(digits: str) -> bool:
    """Whether the digits pass the check of payment card numbers."""
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def mod97(account: str) -> bool:
    """Whether an international bank account number passes its check."""
    moved = account.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in moved[4:] + moved[:4])) % 97 == 1


def _ibans(text: str):
    """Account numbers of their country's length, whatever words or numbers follow
    them. Of a country without a known length, the longest that passes the check."""
    done = 0
    for m in _IBAN.finditer(text):
        if m.start() < done:
            continue
        known = IBAN_LENGTHS.get(m[0][:2])
        for n in [known] if known else _IBAN_REST:
            rest = _IBAN_REST[n].match(text, m.end())
            if rest and mod97(m[0] + rest[0]):
                done = rest.end()
                yield m.start(), done
                break


def find_spans(text: str) -> list[tuple[str, int, int, float]]:
    """(kind, start, end, score) of all personal data, by kind and then position."""
    found = [("email", *span) for span in _emails(text)]
    for m in _IP.finditer(text):
        if all(int(part[-4:]) <= 255 and (len(part) < 4 or not part[:-3].strip("0")) for part in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", m[0])
        if 13 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
            found.append(("phone", *m.span()))
    found += [("iban", *span) for span in _ibans(text)]
    return [(kind, a, b, BASE_SCORE[kind] + NEARBY_BONUS * bool(NEARBY[kind].search(text, max(0, a - NEARBY_CHARS), a))) for kind, a, b in found]


def masked(text: str, spans) -> str:
    """The text with every span, or run of overlapping spans, replaced by its kind in angle brackets."""
    out, done = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            out += [text[done:start], f"<{kind.upper()}>"]
        done = max(done, end)
    return "".join(out) + text[done:]


SPAN = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
                     T.StructField("end", T.IntegerType()), T.StructField("score", T.DoubleType())])


def find_personal_data(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``spans``, the personal data of each whole text: kind, start and end in
    characters (end exclusive) and a score from 0 to 1. A null or empty text has none.
    An input column named ``spans`` is replaced."""

    def start():
        def find(column):
            found = [find_spans(text) if text else [] for text in column.to_pylist()]
            ends = np.append(0, np.cumsum([len(x) for x in found]))
            columns = list(zip(*[span for spans in found for span in spans])) or [(), (), (), ()]
            kinds = [pa.string(), pa.int32(), pa.int32(), pa.float64()]
            spans = pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=SPAN.names)
            return [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), spans)]

        return find

    return add_text_columns(df, text_col, [T.StructField("spans", T.ArrayType(SPAN))], start)


def mask_personal_data(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace the personal data in ``text_col`` by the names of their kinds. A null text stays null."""

    def start():
        return lambda column: [pa.array([text and masked(text, find_spans(text)) for text in column.to_pylist()], pa.string())]

    whole = unused(df, "whole")
    masked_df = add_text_columns(df.withColumn(whole, df[text_col]), whole, [T.StructField(text_col, T.StringType())], start)
    return masked_df.select(*df.columns)
