"""Hourly station flows and their rolling means.

Both trip ends come from one ``explode`` of the trip table and one grouped
count, so there is a single shuffle instead of two aggregates and an outer
join. Rolling windows are partitioned by station; a station holds at most
one row per hour of the look-back, so no partition grows with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velocast.functions.numeric import round_half_up
from velocast.functions.time import hour_floor, ts_lit
from velocast.operators.demand import movements


def _cutoff(as_of, days: int):
    return ts_lit(as_of) - F.make_dt_interval(F.lit(days))


def station_flows_hourly(trips: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Hourly outflow, inflow and net per station; a missing side is 0."""
    m = movements(trips).where(F.col("at") >= _cutoff(as_of, days))
    g = m.groupBy("station_id", hour_floor("at").alias("time_bin")).agg(
        F.count_if(~F.col("is_arrival")).alias("outflow_count"),
        F.count_if(F.col("is_arrival")).alias("inflow_count"),
    )
    return g.select(
        "station_id", "time_bin", "outflow_count", "inflow_count",
        (F.col("inflow_count") - F.col("outflow_count")).alias("net_flow"),
    )


def rolling_outflow(trips: DataFrame, station: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Hourly departures, mean stored minutes and a 3-row moving mean."""
    t = trips.where(F.col("started_at") >= _cutoff(as_of, days)).join(
        station.select(F.col("station_id").alias("start_station_id")), "start_station_id", "left_semi"
    )
    g = t.groupBy(F.col("start_station_id").alias("station_id"), hour_floor("started_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("outflow_count"), F.avg("duration").alias("_d")
    )
    w = Window.partitionBy("station_id").orderBy("hour").rowsBetween(-2, 0)
    return g.join(station.select("station_id", "station_name"), "station_id").select(
        "station_id", "station_name", "hour", "outflow_count",
        round_half_up(F.col("_d") / 60.0, 2).alias("avg_duration_mins"),
        F.avg("outflow_count").over(w).alias("rolling_avg_3hr"),
    )


def _with_rolling(flows: DataFrame, station: DataFrame) -> DataFrame:
    w = Window.partitionBy("station_id").orderBy("hour").rowsBetween(-3, 0)
    return flows.join(station.select("station_id", "station_name"), "station_id").select(
        "station_id", "station_name", "hour", "departures", "arrivals",
        (F.col("arrivals") - F.col("departures")).alias("net_flow"),
        F.avg("departures").over(w).alias("rolling_avg_outflow_4hr"),
    )


def rolling_flow(trips: DataFrame, station: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Hours with a departure: departures, arrivals, net and a 4-row moving mean."""
    h = station_flows_hourly(trips, as_of, days)
    kept = h.where(F.col("outflow_count") > 0).select(
        "station_id", F.col("time_bin").alias("hour"),
        F.col("outflow_count").alias("departures"), F.col("inflow_count").alias("arrivals"),
    )
    return _with_rolling(kept, station)


def rolling_flow_full(flows: DataFrame, station: DataFrame, as_of, days: int = 7) -> DataFrame:
    """The same over stored hourly flows, so arrival-only hours count too."""
    kept = flows.where(F.col("time_bin") >= _cutoff(as_of, days)).select(
        "station_id", F.col("time_bin").alias("hour"),
        F.col("outflow_count").alias("departures"), F.col("inflow_count").alias("arrivals"),
    )
    return _with_rolling(kept, station)


def movement_by_hour(trips: DataFrame) -> DataFrame:
    """System-wide pickups and returns per hour of day, all 24 hours listed."""
    m = trips.select(
        F.explode(
            F.array(
                F.struct(F.hour("started_at").alias("h"), F.lit(False).alias("is_return")),
                F.struct(F.hour("ended_at").alias("h"), F.lit(True).alias("is_return")),
            )
        ).alias("m")
    ).select("m.*").where(F.col("h").isNotNull())
    g = m.groupBy("h").agg(
        F.count_if(~F.col("is_return")).alias("pickups"), F.count_if(F.col("is_return")).alias("returns")
    )
    hours = trips.sparkSession.range(24).select(F.col("id").cast("int").alias("hour_of_day"))
    return hours.join(F.broadcast(g), hours.hour_of_day == g.h, "left").select(
        "hour_of_day",
        F.coalesce("pickups", F.lit(0)).cast("long").alias("pickups"),
        F.coalesce("returns", F.lit(0)).cast("long").alias("returns"),
    )
