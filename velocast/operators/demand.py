"""Station demand per 15-minute weekly slot, built from stored trips."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velocast.functions.time import slot_columns

SLOT_KEYS = ["station_id", "day_of_week", "hour_of_day", "quarter_hour"]
PROFILE_COLUMNS = SLOT_KEYS + ["avg_arrivals_15m", "avg_departures_15m", "avg_net_flow_15m"]


def movements(trips: DataFrame, *keep: str) -> DataFrame:
    """One row per trip end: (station_id, at, is_arrival) and the columns to ``keep``.

    A departure needs a start station and start time, an arrival an end
    station and end time; each side is kept or dropped on its own. The trip
    table is scanned once and both sides come from an ``explode``.
    """
    sides = F.array(
        F.struct(
            F.col("start_station_id").alias("station_id"),
            F.col("started_at").alias("at"),
            F.lit(False).alias("is_arrival"),
        ),
        F.struct(
            F.col("end_station_id").alias("station_id"),
            F.col("ended_at").alias("at"),
            F.lit(True).alias("is_arrival"),
        ),
    )
    return (
        trips.select(*keep, F.explode(sides).alias("m"))
        .select(*keep, "m.*")
        .where(F.col("station_id").isNotNull() & F.col("at").isNotNull())
    )


def slot_counts(trips: DataFrame, *by: str) -> DataFrame:
    """Arrivals A and departures D per station and slot (day 0 = Sunday), and per further columns ``by``."""
    m = movements(trips, *by).select(*by, "station_id", *slot_columns("at"), "is_arrival")
    return m.groupBy(*by, *SLOT_KEYS).agg(
        F.count_if(F.col("is_arrival")).alias("arrivals"),
        F.count_if(~F.col("is_arrival")).alias("departures"),
    )


def profile_of(counts: DataFrame) -> DataFrame:
    """Each station's weekly 15-minute profile of per-side averages, from its slot counts.

    With A arrivals, D departures and k the number of non-zero sides, the
    averages are A/k, D/k and (A-D)/k. This is not a per-week mean; see
    :func:`weekly_profile_of` for that.
    """
    k = (F.col("arrivals") > 0).cast("int") + (F.col("departures") > 0).cast("int")
    return counts.select(*SLOT_KEYS, *_averages(k))


def _averages(k: Column) -> list[Column]:
    return [
        (F.col("arrivals") / k).alias("avg_arrivals_15m"),
        (F.col("departures") / k).alias("avg_departures_15m"),
        ((F.col("arrivals") - F.col("departures")) / k).alias("avg_net_flow_15m"),
    ]


def demand_profile(trips: DataFrame) -> DataFrame:
    """The profile of :func:`profile_of`, counted from trips."""
    return profile_of(slot_counts(trips))


def weekly_profile_of(counts: DataFrame, first_day: dt.date | None, last_day: dt.date | None) -> DataFrame:
    """Typical-week profile: counts divided by how often the weekday occurs.

    The span runs from the earliest to the latest calendar date among all
    trip times. W(d) counts the dates of weekday d in it, computed from the
    span's two ends only, so no calendar table is built.
    """
    if first_day is None or last_day is None:
        return counts.select(*SLOT_KEYS, *[F.lit(None).cast("double").alias(x) for x in PROFILE_COLUMNS[4:]])
    days = (last_day - first_day).days + 1
    # Days from the span's start to the first date of the slot's weekday.
    offset = F.pmod(F.col("day_of_week") - (first_day.isoweekday() % 7), F.lit(7))
    weeks = F.when(offset < days, F.floor((F.lit(days - 1) - offset) / 7) + 1).otherwise(F.lit(0))
    return counts.select(*SLOT_KEYS, *_averages(weeks))


def day_span(trips: DataFrame, *by: str) -> DataFrame:
    """The earliest and latest date among all trip times, per group of ``by``."""
    return trips.groupBy(*by).agg(
        F.least(F.min(F.to_date("started_at")), F.min(F.to_date("ended_at"))).alias("first_day"),
        F.greatest(F.max(F.to_date("started_at")), F.max(F.to_date("ended_at"))).alias("last_day"),
    )


def demand_profile_per_week(trips: DataFrame) -> DataFrame:
    """The profile of :func:`weekly_profile_of`, counted from trips."""
    span = day_span(trips).first()
    return weekly_profile_of(slot_counts(trips), span["first_day"], span["last_day"])


def demand_upsert(old: DataFrame, new: DataFrame) -> DataFrame:
    """Replace slots present in ``new``; slots only in ``old`` stay."""
    kept = old.select(*PROFILE_COLUMNS).join(new.select(*SLOT_KEYS), SLOT_KEYS, "left_anti")
    return kept.unionByName(new.select(*PROFILE_COLUMNS))
