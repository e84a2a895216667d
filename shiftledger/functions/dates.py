"""Column functions for the date and time layouts found in timekeeping exports."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from .._util import as_col
from .text import squish

# Layouts of the first 11 characters of a work date once its white space is
# squished: the shape of the whole text, the parts that matter, their format.
# What follows a date that fills the 11 characters does not count.
WORK_DATE_LAYOUTS = (
    (r"(?Us)^\s*([A-Za-z]{3})\s+(?:([0-9]{2})\s+([0-9]{4}).*|([0-9])\s+([0-9]{4})(?:\s.*)?)$", "$1 $2$4 $3$5", "MMM d yyyy"),
    (r"(?Us)^\s*(?:([0-9]{2}/[0-9]{2}/[0-9]{4})(?:\s.*)?|([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})\s*)$", "$1$2", "M/d/yyyy"),
)
# Layouts of the shift and detail clock times, each with the shape of text it
# applies to: a cheap test that keeps the parser from failing on other text.
CLOCK_TIME_FORMATS = (
    ("MMM d yyyy h:mma", r"^[A-Za-z]{3} [0-9]{1,2} [0-9]{4} [0-9]{1,2}:[0-9]{2}[AaPp][Mm]$"),
    ("M/d/yyyy H:mm", r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}$"),
)
# The layouts that exports write as a rule. Their parts stand at fixed places or between
# single marks, so plain text functions take them apart, at a fraction of a parser's cost.
PADDED_DATE = r"^[A-Za-z]{3} [ 0-9][0-9] [0-9]{4}"
PADDED_TIME = r"^[A-Za-z]{3} [ 0-9][0-9] [0-9]{4} (?: [1-9]|0[1-9]|1[0-2]):[0-9]{2}[AaPp][Mm]$"
# Layouts of the month column of a budget file.
MONTH_DATE_FORMATS = (
    ("M/d/yyyy", r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"),
)


def _first_parse(s: Column, layouts, parse) -> Column:
    expr = None
    for fmt, shape in layouts:
        expr = (F.when(s.rlike(shape), parse(s, fmt)) if expr is None
                else expr.when(s.rlike(shape), parse(s, fmt)))
    return expr


def _padded_day(text: Column) -> Column:
    """The start of a text such as ``Jan  2 2025`` as ``2025-1-2``; null where it names no month."""
    months = F.create_map(*(F.lit(part) for i, name in enumerate(MONTH_ABBREVIATIONS, start=1) for part in (name, f"-{i}-")))
    return F.concat(F.substring(text, 8, 4), F.try_element_at(months, F.lower(F.substring(text, 1, 3))), F.ltrim(F.substring(text, 5, 2)))


def common_clock_time(c) -> Column:
    """A wall-clock time in the usual layouts, ``Jan  2 2025  6:00AM`` and ``1/2/2025 14:30``; null for other text."""
    text = as_col(c)
    hour = F.substring(text, 13, 2).try_cast("int") % 12 + F.when(F.upper(F.substring(text, 18, 1)) == "P", 12).otherwise(0)
    padded = F.concat(_padded_day(text), F.lit(" "), hour.cast("string"), F.substring(text, 15, 3))
    year_and_time = F.substring_index(text, "/", -1)
    slashed = F.concat(F.substring(year_and_time, 1, 4), F.lit("-"), F.translate(F.substring_index(text, "/", 2), "/", "-"), F.substring(year_and_time, 5, 6))
    return F.when(text.rlike(PADDED_TIME), padded).when(text.rlike(CLOCK_TIME_FORMATS[1][1]), slashed).try_cast("timestamp_ntz")


def parse_work_date(c) -> Column:
    """Work date from text such as ``Jan  2 2025 12:00AM`` or ``12/28/2024 0:00``.

    The text is squished, cut to its first 11 characters and squished again,
    then read month first; anything else, including a leftover time
    fragment such as ``1/5/2024 0:``, gives null.

    Filters and joins on the date are evaluated where the text is read, with
    this whole expression in place of the date.  So it names the text only twice
    a layout, instead of building on steps that each name the one before.
    """
    text = as_col(c)
    padded = F.when(text.rlike(PADDED_DATE), _padded_day(text).try_cast("date"))
    return F.coalesce(padded, *(F.when(text.rlike(shape), F.try_to_date(F.regexp_replace(text, shape, parts), fmt))
                        for shape, parts, fmt in WORK_DATE_LAYOUTS))


def parse_clock_time(c) -> Column:
    """Wall-clock time without zone from ``Jan  2 2025  6:00AM`` or ``1/2/2025 14:30``.

    Parsed in the session time zone and cast to ``timestamp_ntz``; the
    package pins the session zone to UTC so no daylight-saving gap applies.
    """
    return parse_clock_time_text(squish(c))


def parse_clock_time_text(s: Column) -> Column:
    """A wall-clock time from already squished text (see ``parse_clock_time``)."""
    parsed = _first_parse(s, CLOCK_TIME_FORMATS, lambda v, f: F.try_to_timestamp(v, F.lit(f)))
    return parsed.cast("timestamp_ntz")


def parse_month_date(c) -> Column:
    """Date of a month column written month first (``1/1/2024`` or ``01/01/2024``)."""
    s = squish(c)
    return _first_parse(s, MONTH_DATE_FORMATS, F.try_to_date)


def month_key(c) -> Column:
    """The ``yyyy-MM`` month of a date."""
    return F.date_format(as_col(c), "yyyy-MM")


def days_in_month(c) -> Column:
    """Number of days in the month of a date."""
    return F.dayofmonth(F.last_day(as_col(c)))


def parse_month_header(c) -> Column:
    """First day of the month named by a wide-table header.

    Accepts ``jan_25`` and ``Jan-25`` (two-digit year after the month),
    ``jan_2024`` (four-digit year), and ``y24_jan`` or ``24-Jan`` (year
    first); month names in any case.  Two-digit years are 20yy.
    """
    h = F.lower(F.trim(as_col(c)))
    mon_first = F.regexp_extract(h, r"^([a-z]{3})[_-]([0-9]{2}|[0-9]{4})$", 1)
    yr_first_mon = F.regexp_extract(h, r"^y?([0-9]{2})[_-]([a-z]{3})$", 2)
    mon = F.when(mon_first != "", mon_first).when(yr_first_mon != "", yr_first_mon)
    yr_a = F.regexp_extract(h, r"^[a-z]{3}[_-]([0-9]{2}|[0-9]{4})$", 1)
    yr_b = F.regexp_extract(h, r"^y?([0-9]{2})[_-][a-z]{3}$", 1)
    yr = F.when(yr_a != "", yr_a).when(yr_b != "", yr_b)
    yr4 = F.when(F.length(yr) == 2, F.concat(F.lit("20"), yr)).otherwise(yr)
    return F.try_to_date(F.concat_ws(" ", F.lit("1"), mon, yr4), "d MMM yyyy")


# English month abbreviations, January first, as month headers spell them.
MONTH_ABBREVIATIONS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")


def month_of_header(name: str) -> dt.date | None:
    """First day of the month a header names, by the rules of ``parse_month_header``.

    For column names, which are schema metadata: parsing them once while
    building the plan keeps per-row work down to a constant lookup.
    """
    h = name.strip(" ").lower()
    m = re.fullmatch(r"([a-z]{3})[_-]([0-9]{2}|[0-9]{4})", h) or re.fullmatch(r"y?([0-9]{2})[_-]([a-z]{3})", h)
    if m is None:
        return None
    mon, yr = (m.group(1), m.group(2)) if m.group(1).isalpha() else (m.group(2), m.group(1))
    if mon not in MONTH_ABBREVIATIONS:
        return None
    year = int("20" + yr if len(yr) == 2 else yr)
    return dt.date(year, MONTH_ABBREVIATIONS.index(mon) + 1, 1) if year >= 1 else None


def trailing_months_bounds(as_of: dt.date, months: int = 12) -> tuple[dt.date, dt.date]:
    """First and last day of the window of ``months`` calendar months ending with ``as_of``'s month."""
    first = as_of.replace(day=1)
    y, m = first.year, first.month - (months - 1)
    while m <= 0:
        m += 12
        y -= 1
    start = dt.date(y, m, 1)
    nxt = dt.date(as_of.year + (as_of.month // 12), as_of.month % 12 + 1, 1)
    return start, nxt - dt.timedelta(days=1)


def year_bounds(as_of: dt.date) -> tuple[dt.date, dt.date]:
    """First and last day of ``as_of``'s calendar year."""
    return dt.date(as_of.year, 1, 1), dt.date(as_of.year, 12, 31)


def to_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))
