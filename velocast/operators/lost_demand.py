"""Pickups and returns lost while stations stood empty or full."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velocast.functions.time import epoch_micros
from velocast.operators.demand import SLOT_KEYS

QUARTER_US = 15 * 60 * 1_000_000
SLOTS_A_DAY, SLOTS_A_WEEK = 96, 672
# 1970-01-01 was a Thursday, day 4 of a week that starts on Sunday.
FIRST_SLOT = 4 * SLOTS_A_DAY


def report_intervals(status: DataFrame) -> DataFrame:
    """How long each report holds: (station_id, quarter, bikes, docks, start, end), times in epoch microseconds.

    A report holds until the station's next one, but for 15 minutes at most. The
    next one is therefore in the same quarter hour or the one after it, so a
    station's reports are ordered a quarter hour at a time, never all in one task.
    Of reports at one time the greatest id counts.
    """
    at = epoch_micros("last_reported")
    reports = status.groupBy("station_id", "last_reported").agg(
        F.max_by(F.struct(F.col("num_bikes_available").alias("bikes"), F.col("num_docks_available").alias("docks")), "id").alias("r")
    ).select("station_id", "r.*", at.alias("start"), F.floor(at / QUARTER_US).alias("quarter"))
    following = reports.groupBy("station_id", F.expr("quarter - 1").alias("quarter")).agg(F.min("start").alias("later"))
    soon = F.lead("start").over(Window.partitionBy("station_id", "quarter").orderBy("start"))
    held = reports.withColumn("soon", soon).join(following, ["station_id", "quarter"], "left")
    end = F.least(F.coalesce("soon", "later"), F.col("start") + QUARTER_US)
    return held.select("station_id", "quarter", "bikes", "docks", "start", end.alias("end"))


def slot_time(intervals: DataFrame) -> DataFrame:
    """Observed, empty and full microseconds per station and slot of the week.

    An interval is cut where a quarter hour ends; it never spans more than two.
    """
    border = (F.col("quarter") + 1) * QUARTER_US
    pieces = F.array(
        F.struct("quarter", (F.least("end", border) - F.col("start")).alias("us")),
        F.struct((F.col("quarter") + 1).alias("quarter"), F.greatest(F.col("end") - border, F.lit(0)).alias("us")),
    )
    x = intervals.select("station_id", "bikes", "docks", F.explode(pieces).alias("p")).where("p.us > 0")
    slot = F.pmod(F.col("p.quarter") + FIRST_SLOT, F.lit(SLOTS_A_WEEK))
    us = F.col("p.us")
    return x.groupBy("station_id", slot.cast("int").alias("slot")).agg(
        F.sum(us).alias("observed"),
        F.sum(F.when(F.col("bikes") <= 0, us).otherwise(0)).alias("empty"),
        F.sum(F.when(F.col("docks") == 0, us).otherwise(0)).alias("full"),
    )


def unmet_demand(status: DataFrame, profile: DataFrame) -> DataFrame:
    """Per station, how long it was empty or full and the usual demand that fell into that time.

    ``profile`` holds usual pickups and returns per 15 minutes of a typical week; a
    slot without a row has none.
    """
    slot = F.col("slot")
    time = slot_time(report_intervals(status)).select(
        "station_id", "observed", "empty", "full", F.floor(slot / SLOTS_A_DAY).cast("int").alias("day_of_week"),
        F.floor(slot % SLOTS_A_DAY / 4).cast("int").alias("hour_of_day"), (slot % 4).alias("quarter_hour"),
    )
    x = time.join(profile, SLOT_KEYS, "left")

    def minutes(c: str) -> F.Column:
        return (F.sum(c) / 60_000_000).alias(f"{c}_minutes")

    def lost(c: str, usual: str) -> F.Column:
        return F.sum(F.col(c) / QUARTER_US * F.coalesce(usual, F.lit(0.0)))

    return x.groupBy("station_id").agg(
        minutes("observed"), minutes("empty"), minutes("full"),
        lost("empty", "avg_departures_15m").alias("lost_pickups"), lost("full", "avg_arrivals_15m").alias("lost_returns"),
    )
