"""shiftledger: labour-hours analytics on Spark.

Merges daily timekeeping extracts into a history, maps pay codes to hour
categories, turns monthly forecasts and budgets into daily targets, and
reports actual against forecast hours per day, station, department and
category with the day's departures alongside.
"""

from .session import build_session, configure

__all__ = ["build_session", "configure"]
