"""Find personal data in texts: patterns propose spans, checks confirm them, and words nearby adjust their score.

Spans count code points; the end is exclusive. Patterns never try a start
twice, so the time grows with a text's length whatever it holds.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import accumulate
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}")
SOCIAL_SECURITY = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")
LOCAL_PHONE = re.compile(r"(?<![0-9+(-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9-])")
#: Characters of an account number by its country.
IBAN_LENGTHS = {
    "AT": 20, "BE": 16, "BG": 22, "CH": 21, "CY": 28, "CZ": 24, "DE": 22, "DK": 18, "EE": 20, "ES": 24, "FI": 18, "FR": 27, "GB": 22, "GR": 27, "HR": 21,
    "HU": 28, "IE": 22, "IT": 27, "LT": 20, "LU": 20, "LV": 21, "MT": 31, "NL": 18, "NO": 15, "PL": 28, "PT": 25, "RO": 24, "SE": 24, "SI": 19, "SK": 24,
}
#: Words count as near a span if they start within so many code points before it.
NEAR = 40
#: A span is reported from this score on. A word nearby adds SUPPORT.
REPORTED, SUPPORT = 0.5, 0.3


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of a card number."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def mod_97(account: str) -> bool:
    """Whether an account number's two check digits fit its other characters."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Every address, found from its ``@``: the characters before it that may stand in an address, and a domain with a dot."""
    free = 0
    while (at := text.find("@", free)) >= 0:
        start = free + len(text[free:at].rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1


def _matches(pattern: re.Pattern, valid: Callable[[str], bool]) -> Callable[[str], Iterator[tuple[int, int]]]:
    return lambda text: (match.span() for match in pattern.finditer(text) if valid(match[0]))


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _small_parts(address: str) -> bool:
    parts = [part.lstrip("0") or "0" for part in address.split(".")]
    return all(len(part) <= 3 and int(part) <= 255 for part in parts)


def _card_number(number: str) -> bool:
    digits = _digits(number)
    return 13 <= len(digits) <= 19 and luhn(digits)


def accounts(text: str) -> Iterator[tuple[int, int]]:
    """Bank account numbers of a known country, with or without blanks, whose check digits fit."""
    for match in IBAN.finditer(text):
        length = IBAN_LENGTHS.get(match[0][:2])
        places = [i for i, c in enumerate(match[0]) if c != " "]
        if not length or len(places) < length:
            continue
        end = match.start() + places[length - 1] + 1
        if not text[end : end + 1].isalnum() and mod_97(text[match.start() : end].replace(" ", "")):
            yield match.start(), end


class Kind(NamedTuple):
    """A kind of personal data: what finds its valid spans, their score without support, and the words that support them."""

    name: str
    find: Callable[[str], Iterator[tuple[int, int]]]
    score: float
    words: re.Pattern


def _words(*starts: str) -> re.Pattern:
    return re.compile(rf"\b(?:{'|'.join(starts)})", re.IGNORECASE)


_CALLS = ("phone", "call", "mobile", "cell", "fax", "tel", "handy", "rufnummer", "télé", "portable", "móvil", "llam")
#: Kinds found by their form and check alone come first; the last two need a word nearby.
KINDS = (
    Kind("email", emails, 0.7, _words("mail", "e-mail", "contact", "kontakt", "correo", "courriel")),
    Kind("ip", _matches(IP, _small_parts), 0.6, _words("ip", "address", "host", "server", "login")),
    Kind("card", _matches(CARD, _card_number), 0.6, _words("card", "visa", "master", "amex", "credit", "karte", "carte", "tarjeta")),
    Kind("phone", _matches(PHONE, lambda number: 9 <= len(_digits(number)) <= 15), 0.7, _words(*_CALLS)),
    Kind("iban", accounts, 0.7, _words("iban", "account", "bank", "konto", "compte", "cuenta")),
    Kind("social_security", _matches(SOCIAL_SECURITY, bool), 0.3, _words("ssn", "social security", "tax", "taxpayer")),
    Kind("local_phone", _matches(LOCAL_PHONE, bool), 0.3, _words(*_CALLS)),
)


def personal_spans(text: str) -> list[tuple[str, int, int, float]]:
    """Kind, start, end and score of each span, by kind as in KINDS, then start.

    Spans of one kind do not overlap. A span that needs a word nearby is left
    out where it overlaps one that does not.
    """
    found: list[tuple[str, int, int, float]] = []
    for kind in KINDS:
        others = sorted((start, end) for _, start, end, _ in found) if kind.score < REPORTED else []
        starts, reach = [start for start, _ in others], list(accumulate((end for _, end in others), max))
        for start, end in kind.find(text):
            near = kind.words.search(text, max(0, start - NEAR), start)
            score = round(kind.score + SUPPORT * bool(near), 2)
            before = bisect_left(starts, end)
            if score >= REPORTED and not (before and reach[before - 1] > start):
                found.append((kind.name, start, end, score))
    return found


def personal_data(text: Column) -> Column:
    """The personal data in each text, as an array of (kind, start, end, score); none in a null or empty text.

    Texts are searched whole, each row on its own: equal rows get equal
    results, and rows are neither moved nor dropped.
    """

    @F.pandas_udf("array<struct<kind: string, start: long, end: long, score: double>>")
    def find(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("kind", "start", "end", "score"), span)) for span in personal_spans(text or "")] for text in texts], dtype=object)

    return find(text)


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")
