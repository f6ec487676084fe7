"""Report, status, flow and quality jobs over the stored tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocast.functions.text import strip_ws
from velocast.functions.time import AS_OF
from velocast.operators import demand, flows, forecast, quality, reports, status
from velocast.plans import profile as profiles
from velocast.plans import views
from velocast.plans.common import job_store, open_tables
from velocast.sources.store import TableStore, reuse

# ---- trips -----------------------------------------------------------------


def recent_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.recent_trips(open_tables(spark, tables_dir).trip_history)


def duration_by_rideable(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.duration_by_rideable(open_tables(spark, tables_dir).trip_history)


def busiest_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return reports.busiest_stations(t.trip_history, t.station)


def trips_by_station(spark: SparkSession, tables_dir: str, station_id: str | None = None) -> DataFrame:
    """Trips leaving one station; by default the smallest station id."""
    t = open_tables(spark, tables_dir)
    if station_id is None:
        station_id = t.station.agg(F.min("station_id").alias("m")).first()["m"]
    return reports.trips_by_station(t.trip_history, station_id)


def trips_in_range(spark: SparkSession, tables_dir: str, as_of=AS_OF, days: int = 30) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return reports.trips_in_range(t.trip_history, as_of - dt.timedelta(days=days), as_of)


def trip_by_id(spark: SparkSession, tables_dir: str, ride_id: str | None = None) -> DataFrame:
    t = open_tables(spark, tables_dir)
    if ride_id is None:
        ride_id = t.trip_history.agg(F.min("ride_id").alias("m")).first()["m"]
    return reports.trip_by_id(t.trip_history, ride_id)


def trips_in_id_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored trips whose ride ids appear again in landed trip rows."""
    t = open_tables(spark, tables_dir)
    raw = t["trip_csv"].select("ride_id")
    ids = raw.select(strip_ws("ride_id").alias("ride_id")).where(F.col("ride_id") != "")
    return reports.trips_in_id_set(t.trip_history, ids)


def station_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.station_coordinates(open_tables(spark, tables_dir).station)


def nearest_stations(spark: SparkSession, tables_dir: str, lon: float = -79.99, lat: float = 40.44, k: int = 5) -> DataFrame:
    return reports.nearest_stations(open_tables(spark, tables_dir).station, lon, lat, k)


def fullest_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return reports.fullest_stations(t.station_inventory, t.station)


# ---- demand ----------------------------------------------------------------


def build_station_flow_15min(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Build the demand profile and upsert it by slot into the stored profile."""
    t = open_tables(spark, tables_dir)
    profile = reuse(profiles.demand_profile(t))
    store = store or job_store(spark, tables_dir, "build_station_flow_15min")
    old = store.read("station_15min_demand", profile.where(F.lit(False)))
    store.write("station_15min_demand", demand.demand_upsert(old, profile))
    return profile


def demand_profile_per_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.demand_profile_per_week(open_tables(spark, tables_dir))


def peak_demand_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return reports.peak_demand_report(profiles.demand_profile(t))


def weekday_demand_by_station(spark: SparkSession, tables_dir: str, dow: int = 1) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return reports.weekday_demand_by_station(profiles.demand_profile(t), t.station, dow)


# ---- flows -----------------------------------------------------------------


def station_flows_hourly(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Hourly flows of the last 30 days, stored as a refreshable derived table."""
    t = open_tables(spark, tables_dir)
    out = flows.station_flows_hourly(t.trip_history, AS_OF)
    store = store or job_store(spark, tables_dir, "station_flows_hourly")
    store.write("station_flows", out)
    return out


def rolling_outflow(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return flows.rolling_outflow(t.trip_history, t.station, AS_OF)


def rolling_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return flows.rolling_flow(t.trip_history, t.station, AS_OF)


def rolling_flow_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return flows.rolling_flow_full(views.stored_view(t, "station_flows"), t.station, AS_OF)


def movement_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flows.movement_by_hour(open_tables(spark, tables_dir).trip_history)


# ---- status ----------------------------------------------------------------


def latest_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return status.latest_status(open_tables(spark, tables_dir).station_status)


def station_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return status.station_cards(t.station, t.station_status)


def dashboard_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return status.dashboard_counts(status.station_cards(t.station, t.station_status), t.tasks)


def latest_status_with_ties(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return status.latest_status_with_ties(t.station, t.station_status)


def latest_utilization(spark: SparkSession, tables_dir: str, renting_only: bool = False) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return status.latest_utilization(t.station, t.station_status, renting_only)


def imbalance_scores(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Urgency per station, stored as a refreshable derived table."""
    t = open_tables(spark, tables_dir)
    out = reuse(status.imbalance_scores(t.station, t.station_status))
    store = store or job_store(spark, tables_dir, "imbalance_scores")
    store.write("imbalance_scores", out)
    return out


def urgent_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return status.urgent_stations(views.stored_view(t, "imbalance_scores"))


def status_history(spark: SparkSession, tables_dir: str, station_id: str = "NV-A1") -> DataFrame:
    return status.status_history(open_tables(spark, tables_dir).station_status, station_id, AS_OF)


def recent_status(spark: SparkSession, tables_dir: str, station_id: str | None = None) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return status.recent_status(t.station, t.station_status, station_id=station_id)


def recent_status_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return status.recent_status_count(t.station, t.station_status, AS_OF)


def stations_needing_attention(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return status.stations_needing_attention(t.station, t.station_status, t.tasks)


def stockout_rate_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return status.stockout_rate_hourly(open_tables(spark, tables_dir).station_status)


# ---- quality ---------------------------------------------------------------


def quality_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    profile = reuse(profiles.demand_profile(t))
    fc = forecast.run_forecast(t.station_inventory, t.station, profile)
    return quality.quality_checks(t.station, t.trip_history, t.station_inventory, fc, profile)


def check_trip_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_trip_duration(open_tables(spark, tables_dir).trip_history)


def constraint_violations(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Rule violations of the stored tables; violating rows are quarantined per table."""
    t = open_tables(spark, tables_dir)
    v = quality.constraint_violations(
        t.station, t.station_inventory, t.station_status, t.trip_history, t.suggestions, t.tasks
    )
    store = store or job_store(spark, tables_dir, "constraint_violations")
    v = store.write("constraint_violations", v)
    keys = {
        "station": ("station", "station_id"), "station_inventory": ("station_inventory", "station_id"),
        "station_status": ("station_status", "id"), "trip_history": ("trip_history", "ride_id"),
        "suggestions": ("suggestions", "id"), "tasks": ("tasks", "id"),
    }
    for table, (name, key) in keys.items():
        bad = v.where(F.col("table_name") == table).groupBy("row_key").agg(
            F.sort_array(F.collect_set("rule")).alias("rules")
        )
        rows = t[name].withColumn("row_key", F.col(key).cast("string")).join(bad, "row_key").drop("row_key")
        store.write(f"quarantine_{table}", rows)
    return v


def table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return quality.table_profile([
        ("station", t.station, "created_at"),
        ("station_inventory", t.station_inventory, "last_reported"),
        ("station_status", t.station_status, "last_reported"),
        ("trip_history", t.trip_history, "started_at"),
        ("suggestions", t.suggestions, "created_at"),
        ("tasks", t.tasks, "created_at"),
    ])
