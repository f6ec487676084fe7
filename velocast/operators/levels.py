"""How many bikes a station should start the day with."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def running_extremes(flows: Column) -> Column:
    """Least and greatest running total of an array of numbers, the starting 0 included."""

    def add(state: Column, flow: Column) -> Column:
        total = state["total"] + flow
        return F.struct(
            total.alias("total"), F.least(state["lowest"], total).alias("lowest"), F.greatest(state["highest"], total).alias("highest")
        )

    zero = F.lit(0.0)
    return F.aggregate(flows, F.struct(zero.alias("total"), zero.alias("lowest"), zero.alias("highest")), add)


def start_of_day_levels(station: DataFrame, profile: DataFrame) -> DataFrame:
    """Per station with docks and weekday: the day's net flow extremes and the best level at midnight.

    The level leaves as many spare bikes at the day's lowest point as spare docks at
    its highest. A slot missing from the profile has no flow and so can't be an
    extreme; a station's day is at most 96 slots, added up in time order.
    """
    day = F.sort_array(F.collect_list(F.struct("hour_of_day", "quarter_hour", "avg_net_flow_15m")))
    days = profile.groupBy("station_id", "day_of_week").agg(day.alias("day"))
    flows = F.coalesce(F.col("day.avg_net_flow_15m"), F.array().cast("array<double>"))
    every = station.where("capacity > 0").select("station_id", "capacity", F.explode(F.sequence(F.lit(0), F.lit(6))).alias("day_of_week"))
    x = every.join(days, ["station_id", "day_of_week"], "left").withColumn("e", running_extremes(flows))
    level = (F.col("capacity") - F.col("e.lowest") - F.col("e.highest")) / 2
    start = F.greatest(F.lit(0.0), F.least(F.col("capacity").cast("double"), level))
    return x.select(
        "station_id", "day_of_week", F.round("e.lowest", 4).alias("lowest"), F.round("e.highest", 4).alias("highest"),
        F.round(start, 4).alias("start_bikes"),
    )
