"""Column helpers of the operators that use only built-in functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Regular expression for the characters that separate words.
BLANK = r"[ \t-\r]"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of a text, unchanged; a null text has none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), f"{BLANK}+"), lambda word: word != "")


def without(text: Column, characters: str) -> Column:
    """The text without any of the characters."""
    return F.translate(text, characters, "")
