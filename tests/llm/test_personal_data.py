"""Personal data in invented texts: plain patterns agree, checks and nearby words decide."""

import random
import re
import time

from pyspark.sql import functions as F

from shiftledger.llm.personal_data import listed, luhn, personal_data, personal_spans

#: Made up: pieces that addresses and numbers consist of.
PIECES = ["a", "b.c", "@", "x.y", "-", "_", ".", "1", "22", "255", "256", "4111", "1111", " ", "+", "(", ")", "0", "é", "\n", "+49 30 1234567", "10.0.0.1"]
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    found = []
    for kind, pattern in PLAIN.items():
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            valid = {
                "email": True,
                "ip": all(int(part) <= 255 for part in match[0].split(".")) if kind == "ip" else False,
                "card": 13 <= len(digits) <= 19 and luhn(digits),
                "phone": 9 <= len(digits) <= 15,
            }
            if valid[kind]:
                found.append((kind, *match.span()))
    return found


def test_common_kinds_equal_their_plain_patterns():
    chance = random.Random(3)
    for _ in range(20_000):
        text = "".join(chance.choices(PIECES, k=chance.randint(0, 25)))
        assert [span[:3] for span in personal_spans(text) if span[0] in PLAIN] == plain_spans(text), repr(text)


def test_checks_and_words_nearby_decide():
    # All numbers are made up or published examples.
    kinds = lambda text: [(kind, text[a:b]) for kind, a, b, _ in personal_spans(text)]
    assert kinds("pay to GB82 WEST 1234 5698 7654 32, thanks") == [("iban", "GB82 WEST 1234 5698 7654 32")]
    assert kinds("pay to GB82 WEST 1234 5698 7654 33, thanks") == []
    assert kinds("card 4111 1111 1111 1111") == [("card", "4111 1111 1111 1111")]
    assert kinds("card 4111 1111 1111 1112") == []
    assert kinds("part no. 123-45-6789") == []
    assert kinds("her SSN is 123-45-6789") == [("social_security", "123-45-6789")]
    assert kinds("batch 555-123-4567") == []
    assert kinds("call 555-123-4567") == [("local_phone", "555-123-4567")]
    assert kinds("call +1 (555) 123-4567") == [("phone", "+1 (555) 123-4567")]
    plain, supported = personal_spans("a@b.de")[0], personal_spans("mail a@b.de")[0]
    assert supported[3] > plain[3]


def test_time_grows_with_very_long_texts_whatever_they_hold():
    started = time.monotonic()
    for piece in ("a", "1", "@", "a@", "1.", "+1 ", "1 ", "DE12", "a@b.de ", "call 555-123-4567 ", "0" * 5000 + ".1.1.1 "):
        personal_spans(piece * (600_000 // len(piece)))
    assert time.monotonic() - started < 60


def test_rows_without_text_have_no_spans(spark):
    rows = [(None, "x"), ("", "x"), ("a@b.de", "x"), ("a@b.de", "x")]
    frame = spark.createDataFrame(rows, "text string, spans string").select("*", listed(personal_data(F.col("text"))).alias("found"))
    assert sorted(row.found for row in frame.collect()) == ["", "", "email:0:6", "email:0:6"]
    assert frame.where("false").count() == 0
