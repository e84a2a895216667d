"""Flight legs and daily departures from the crew-assignment history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.joins import join_on
from ..sources.tables import LEG_KEY

CAPTAIN = "CA"
DEPARTURES_AFTER = dt.date(2022, 12, 31)


def captain_rows(flights: DataFrame, after: dt.date = DEPARTURES_AFTER) -> DataFrame:
    """Rows after the cut-off date with a captain; both filters reach the scan."""
    return flights.where((F.col("flight_date") > F.lit(after)) & (F.col("position") == CAPTAIN))


def unique_flight_legs(flights: DataFrame) -> DataFrame:
    """One row per distinct leg with its crew rows and captain rows."""
    return flights.groupBy(*LEG_KEY).agg(
        F.count(F.lit(1)).alias("crew_rows"),
        F.count(F.when(F.col("position") == CAPTAIN, F.lit(1))).alias("captain_rows"))


def daily_departures(flights: DataFrame, stations: DataFrame,
                     after: dt.date = DEPARTURES_AFTER) -> DataFrame:
    """Distinct captain-flown legs per day and departing station.

    Legs are deduplicated with a map-side partial aggregation, so crew rows
    of one leg collapse before the shuffle; the count per day and station
    then shuffles one row per leg.
    """
    legs = captain_rows(flights, after).select(*LEG_KEY).distinct()
    counted = legs.groupBy("flight_date", "departing_city").agg(F.count(F.lit(1)).alias("dep_flights_per_day"))
    reported = stations.select(F.col("station").alias("__st")).distinct()
    kept = join_on(counted, reported, [("departing_city", "__st")], "left_semi", null_safe=False)
    return kept.select(F.col("flight_date").alias("work_summary_work_date"),
                       F.col("departing_city").alias("station"), "dep_flights_per_day")
