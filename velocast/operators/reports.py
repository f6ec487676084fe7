"""Listings and summaries over forecasts, jobs, inventory, trips and demand.

Top-k listings end every sort with a unique key so results do not depend on
partitioning, and Spark plans them as a partial top-k per partition
(``TakeOrderedAndProject``) rather than a full sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velocast.functions.geo import haversine_m, planar_deg
from velocast.functions.numeric import pct, round_half_up
from velocast.functions.time import day_name, seconds_between, ts_lit
from velocast.operators.forecast import RISK_ORDER

TRIP_COLUMNS = [
    "ride_id", "start_station_id", "end_station_id", "started_at", "ended_at",
    "rideable_type", "member_casual", "duration", "bike_id",
]


def _rank_of(col: str, order: list[str]):
    c = F.col(col)
    expr = F.when(c == order[0], F.lit(0))
    for i, v in enumerate(order[1:], start=1):
        expr = expr.when(c == v, F.lit(i))
    return expr.otherwise(F.lit(len(order)))


def forecast_change_report(forecasts: DataFrame, station: DataFrame, inventory: DataFrame, n: int = 10) -> DataFrame:
    """Newest forecasts with current bikes, prediction, their difference and risk."""
    x = forecasts.join(station.select("station_id", "station_name"), "station_id").join(
        inventory.select("station_id", "current_bikes"), "station_id"
    )
    return x.select(
        "station_id", "station_name", "current_bikes", "predicted_bikes_15m",
        (F.col("predicted_bikes_15m") - F.col("current_bikes")).cast("int").alias("change"),
        "risk_status", "forecast_ts",
    ).orderBy(F.col("forecast_ts").desc_nulls_last(), F.col("station_id").asc()).limit(n)


def jobs_report(jobs: DataFrame, station: DataFrame, n: int = 10) -> DataFrame:
    """Most urgent jobs with both station names and the distance in whole metres."""
    names = station.select("station_id", "station_name")
    x = jobs.join(
        names.select(F.col("station_id").alias("from_station_id"), F.col("station_name").alias("from_station_name")),
        "from_station_id", "left",
    ).join(
        names.select(F.col("station_id").alias("to_station_id"), F.col("station_name").alias("to_station_name")),
        "to_station_id", "left",
    )
    first = x.orderBy(F.col("priority").asc_nulls_last(), F.col("distance_m").asc_nulls_last(), F.col("job_id")).limit(n)
    return first.select(
        "job_id", "from_station_name", "to_station_name", "bikes_to_move",
        round_half_up("distance_m").alias("distance_m"), "priority",
    )


def risk_summary(forecasts: DataFrame, inventory: DataFrame) -> DataFrame:
    """Per risk at the latest forecast time: stations, mean capacity, mean prediction."""
    latest = forecasts.agg(F.max("forecast_ts").alias("t"))
    snap = forecasts.join(F.broadcast(latest), F.col("forecast_ts") == F.col("t")).drop("t")
    x = snap.join(inventory.select("station_id", "capacity"), "station_id")
    out = x.groupBy("risk_status").agg(
        F.count(F.lit(1)).alias("stations"),
        F.avg(F.col("capacity").cast("decimal(20,0)")).alias("cap"),
        F.avg(F.col("predicted_bikes_15m").cast("decimal(20,0)")).alias("pred"),
    )
    return out.select(
        "risk_status", "stations",
        F.round("cap", 0).cast("double").alias("avg_capacity"),
        F.round("pred", 1).cast("double").alias("avg_predicted"),
    ).orderBy(_rank_of("risk_status", RISK_ORDER), "risk_status")


def risk_counts(forecasts: DataFrame) -> DataFrame:
    """Forecast rows per risk over all forecast history."""
    return forecasts.groupBy("risk_status").agg(F.count(F.lit(1)).alias("forecasts"))


def fullest_stations(inventory: DataFrame, station: DataFrame, n: int = 5) -> DataFrame:
    """Stations with the highest fill percentage (1 dp) in current inventory."""
    x = inventory.join(station.select("station_id", "station_name"), "station_id")
    x = x.withColumn("fill_percentage", pct("current_bikes", "capacity", 1))
    return x.where(F.col("fill_percentage").isNotNull()).select(
        "station_id", "station_name", "current_bikes", "capacity", "fill_percentage", "last_reported"
    ).orderBy(F.col("fill_percentage").desc(), F.col("station_id")).limit(n)


def station_coordinates(station: DataFrame) -> DataFrame:
    """Located stations with longitude and latitude."""
    return station.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
        "station_id", "station_name", F.col("lon").alias("longitude"), F.col("lat").alias("latitude")
    )


def nearest_stations(station: DataFrame, lon: float = -79.99, lat: float = 40.44, k: int = 5) -> DataFrame:
    """The k stations nearest a point by planar degrees, reported in metres."""
    x = station.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return x.select(
        "station_id", "station_name",
        planar_deg(F.lit(lat), F.lit(lon), F.col("lat"), F.col("lon")).alias("_d"),
        haversine_m(F.lit(lat), F.lit(lon), F.col("lat"), F.col("lon")).alias("distance_meters"),
    ).orderBy("_d", "station_id").limit(k).drop("_d")


def recent_trips(trips: DataFrame, n: int = 5) -> DataFrame:
    """Newest trips having both times, with fractional minutes."""
    x = trips.where(F.col("started_at").isNotNull() & F.col("ended_at").isNotNull())
    return x.select(
        "ride_id", "start_station_id", "end_station_id", "started_at", "ended_at",
        (seconds_between("started_at", "ended_at") / 60.0).alias("duration_minutes"),
        "rideable_type", "member_casual",
    ).orderBy(F.col("started_at").desc(), F.col("ride_id")).limit(n)


def _micros_to_minutes(c: str, scale: int):
    """Microseconds to minutes in exact decimal, rounded half away from zero."""
    exact = F.col(c).cast("decimal(38,6)") / F.lit(60_000_000).cast("decimal(20,0)")
    return F.round(exact, scale).cast("double")


def duration_by_rideable(trips: DataFrame) -> DataFrame:
    """Count and mean, min, max minutes (1 dp) per bike type, positive durations only."""
    x = trips.where(
        F.col("started_at").isNotNull() & F.col("ended_at").isNotNull() & (F.col("ended_at") > F.col("started_at"))
    ).select("rideable_type", F.timestamp_diff("MICROSECOND", F.col("started_at"), F.col("ended_at")).alias("us"))
    out = x.groupBy("rideable_type").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.avg(F.col("us").cast("decimal(20,0)")).alias("avg_us"),
        F.min("us").alias("min_us"),
        F.max("us").alias("max_us"),
    )
    return out.select(
        "rideable_type", "trip_count",
        _micros_to_minutes("avg_us", 1).alias("avg_duration_minutes"),
        _micros_to_minutes("min_us", 1).alias("min_duration_minutes"),
        _micros_to_minutes("max_us", 1).alias("max_duration_minutes"),
    ).orderBy(F.col("trip_count").desc(), F.col("rideable_type").asc_nulls_last())


def busiest_stations(trips: DataFrame, station: DataFrame, n: int = 5) -> DataFrame:
    """Stations with the most starts plus ends; a round trip counts twice.

    Counts are aggregated per id before the join to names, with partial
    aggregation absorbing a hub station's volume on the map side.
    """
    ends = trips.select(F.explode(F.array("start_station_id", "end_station_id")).alias("station_id"))
    counts = ends.where(F.col("station_id").isNotNull()).groupBy("station_id").agg(
        F.count(F.lit(1)).alias("total_trips")
    )
    return counts.join(station.select("station_id", "station_name"), "station_id").select(
        "station_id", "station_name", "total_trips"
    ).orderBy(F.col("total_trips").desc(), "station_id").limit(n)


def peak_demand_report(profile: DataFrame, hours: tuple[int, int] = (7, 9)) -> DataFrame:
    """Rush-hour slots with day name, unpadded slot label and 2 dp averages."""
    x = profile.where(F.col("hour_of_day").between(hours[0], hours[1]))
    return x.select(
        "station_id", "day_of_week", day_name("day_of_week").alias("day_name"),
        F.concat(F.col("hour_of_day").cast("string"), F.lit(":"), (F.col("quarter_hour") * 15).cast("string")).alias("time_slot"),
        round_half_up("avg_arrivals_15m", 2).alias("avg_arrivals"),
        round_half_up("avg_departures_15m", 2).alias("avg_departures"),
        round_half_up("avg_net_flow_15m", 2).alias("avg_net_flow"),
    )


def weekday_demand_by_station(profile: DataFrame, station: DataFrame, dow: int = 1) -> DataFrame:
    """Slot count and mean net flow for one weekday, grouped by station name."""
    x = profile.where(F.col("day_of_week") == dow).join(station.select("station_id", "station_name"), "station_id")
    return x.groupBy("station_name").agg(
        F.count(F.lit(1)).alias("pattern_count"), F.avg("avg_net_flow_15m").alias("avg_net_flow")
    )


def trips_by_station(trips: DataFrame, station_id: str) -> DataFrame:
    return trips.where(F.col("start_station_id") == F.lit(station_id)).select(*TRIP_COLUMNS)


def trips_in_range(trips: DataFrame, start, end) -> DataFrame:
    return trips.where(F.col("started_at").between(ts_lit(start), ts_lit(end))).select(*TRIP_COLUMNS)


def trip_by_id(trips: DataFrame, ride_id: str) -> DataFrame:
    return trips.where(F.col("ride_id") == F.lit(ride_id)).select(*TRIP_COLUMNS)


def trips_in_id_set(trips: DataFrame, ids: DataFrame) -> DataFrame:
    """Trips whose ride id is in ``ids`` (a semi join: each trip at most once)."""
    return trips.join(ids.select(F.col("ride_id")), "ride_id", "left_semi").select(*TRIP_COLUMNS)
