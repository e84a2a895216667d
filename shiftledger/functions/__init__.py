"""Scalar column functions: text cleaning, number and date parsing."""

from .dates import (
    days_in_month,
    month_key,
    parse_clock_time,
    parse_month_date,
    parse_month_header,
    parse_work_date,
    trailing_months_bounds,
    year_bounds,
)
from .text import (
    clean_text,
    parse_count,
    parse_number,
    sorted_join,
    squish,
    trim_ws,
    whole_non_negative,
)

__all__ = [
    "clean_text", "days_in_month", "month_key", "parse_clock_time",
    "parse_count", "parse_month_date", "parse_month_header", "parse_number",
    "parse_work_date", "sorted_join", "squish", "trailing_months_bounds", "trim_ws",
    "whole_non_negative", "year_bounds",
]
