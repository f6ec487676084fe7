"""Forecast and rebalancing jobs.

The chain: trips -> demand profile -> forecasts -> snapshot -> sources and
sinks -> jobs. Station-sized tables are small next to trips; Spark's adaptive
execution broadcasts them when their measured size allows and falls back to
shuffle joins when it does not.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocast.functions.time import AS_OF, ts_lit
from velocast.operators import forecast, matching, reports
from velocast.plans import profile as profiles
from velocast.plans.common import current_tables, job_store, log, open_tables
from velocast.sources.store import TableStore, cut_lineage, reuse


# A station is about to run empty at this many predicted bikes, and full within this many of its docks.
EMPTY_THRESHOLD, FULL_MARGIN = 2, 3


def _forecasts(t, empty_threshold: int = EMPTY_THRESHOLD, full_margin: int = FULL_MARGIN) -> DataFrame:
    profile = profiles.demand_profile(t)
    return forecast.run_forecast(t.station_inventory, t.station, profile, empty_threshold, full_margin)


def jobs_from_forecasts(
    forecasts: DataFrame, station: DataFrame, inventory: DataFrame, as_of=AS_OF, max_distance: float | None = None
) -> DataFrame:
    """One-sink matcher: one best sink per source, numbered by (from, to)."""
    snap = matching.forecast_snapshot(forecasts, station, inventory)
    ts = snap.agg(F.max("forecast_ts").alias("t")).first()["t"]
    sources, sinks = matching.split_roles(snap)
    moves = matching.nearest_sink_jobs(sources, sinks, max_distance)
    return matching.number_jobs(moves, ts, as_of)


def jobs_summary(jobs: DataFrame, as_of=AS_OF) -> DataFrame:
    """Count and total bikes of jobs created at ``as_of``; total NULL if none."""
    return jobs.where(F.col("created_at") >= ts_lit(as_of) - F.expr("INTERVAL 1 MINUTE")).agg(
        F.count(F.lit(1)).alias("jobs"), F.sum("bikes_to_move").alias("bikes")
    )


def _log_summary(jobs: DataFrame, as_of=AS_OF) -> None:
    row = jobs_summary(jobs, as_of).first()
    log.info("jobs created: %s, bikes to move: %s", row["jobs"], row["bikes"])


def run_forecast(
    spark: SparkSession, tables_dir: str, store: TableStore | None = None, *,
    empty_threshold: int = EMPTY_THRESHOLD, full_margin: int = FULL_MARGIN,
) -> DataFrame:
    """Forecast every station 15 minutes ahead and upsert the forecast history."""
    t = current_tables(spark, tables_dir, store)
    f = reuse(_forecasts(t, empty_threshold, full_margin))
    store = store or job_store(spark, tables_dir, "run_forecast")
    old = store.read("forecast_station_status", f.where(F.lit(False)))
    store.write("forecast_station_status", forecast.forecast_upsert(old, f))
    return f


def build_suggestions(
    spark: SparkSession, tables_dir: str, store: TableStore | None = None, *,
    empty_threshold: int = EMPTY_THRESHOLD, full_margin: int = FULL_MARGIN, max_distance: float | None = None,
) -> DataFrame:
    """Turn the latest forecasts into jobs and replace the stored jobs.

    ``max_distance`` limits how far apart, in degrees, two stations may be.
    """
    t = current_tables(spark, tables_dir, store)
    f = _forecasts(t, empty_threshold, full_margin)
    jobs = jobs_from_forecasts(f, t.station, t.station_inventory, max_distance=max_distance)
    store = store or job_store(spark, tables_dir, "build_suggestions")
    written = store.write("rebalancing_jobs", jobs)
    _log_summary(written)
    return written


def rebalance_next_15min(
    spark: SparkSession, tables_dir: str, store: TableStore | None = None, *,
    empty_threshold: int = EMPTY_THRESHOLD, full_margin: int = FULL_MARGIN, max_distance: float | None = None,
) -> DataFrame:
    """Forecast, store the forecasts, then build jobs from the stored history."""
    t = current_tables(spark, tables_dir, store)
    store = store or job_store(spark, tables_dir, "rebalance_next_15min")
    f = _forecasts(t, empty_threshold, full_margin)
    old = store.read("forecast_station_status", f.where(F.lit(False)))
    history = store.write("forecast_station_status", forecast.forecast_upsert(old, f))
    jobs = jobs_from_forecasts(history, t.station, t.station_inventory, max_distance=max_distance)
    written = store.write("rebalancing_jobs", jobs)
    _log_summary(written)
    return written


def latest_forecast_per_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return matching.latest_forecast_per_station(_forecasts(t), t.station, t.station_inventory)


def forecast_change_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return reports.forecast_change_report(_forecasts(t), t.station, t.station_inventory)


def jobs_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    jobs = jobs_from_forecasts(_forecasts(t), t.station, t.station_inventory)
    return reports.jobs_report(jobs, t.station)


def risk_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return reports.risk_summary(_forecasts(t), t.station_inventory)


def risk_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return reports.risk_counts(_forecasts(t))


def time_to_stockout(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    profile = profiles.demand_profile(t)
    return forecast.time_to_stockout(t.station_inventory, t.station, profile)


def _roles(t):
    snap = matching.forecast_snapshot(_forecasts(t), t.station, t.station_inventory)
    return snap, *matching.split_roles(snap)


def radius_pairs_m(spark: SparkSession, tables_dir: str, max_distance_m: float = 5000.0) -> DataFrame:
    t = open_tables(spark, tables_dir)
    _, sources, sinks = _roles(t)
    return matching.radius_pairs(sources, sinks, max_distance_m).drop("sink_capacity", "sink_predicted")


def greedy_allocation(spark: SparkSession, tables_dir: str, max_distance_m: float = 5000.0) -> DataFrame:
    t = open_tables(spark, tables_dir)
    _, sources, sinks = _roles(t)
    return matching.allocate_within(sources, sinks, max_distance_m).select(
        "from_station_id", "to_station_id", "bikes_to_move", "distance_m"
    )


def rebalance_plan_metres(
    spark: SparkSession, tables_dir: str, store: TableStore | None = None, max_distance_m: float = 5000.0
) -> DataFrame:
    """Forecast, allocate within a radius with budgets, store numbered jobs."""
    t = open_tables(spark, tables_dir)
    store = store or job_store(spark, tables_dir, "rebalance_plan_metres")
    f = _forecasts(t)
    old = store.read("forecast_station_status", f.where(F.lit(False)))
    history = store.write("forecast_station_status", forecast.forecast_upsert(old, f))
    snap = matching.forecast_snapshot(history, t.station, t.station_inventory)
    ts = snap.agg(F.max("forecast_ts").alias("t")).first()["t"]
    sources, sinks = matching.split_roles(snap)
    moves = matching.allocate_within(sources, sinks, max_distance_m)
    jobs = matching.number_jobs(moves, ts, AS_OF)
    return store.write("rebalancing_jobs", jobs)


def rebalance_settings_comparison(
    spark: SparkSession, tables_dir: str, empty_thresholds: Sequence[int] = (1, 2, 4), full_margins: Sequence[int] = (1, 3, 6),
    max_distances_m: Sequence[int] = (1000, 2500, 5000),
) -> DataFrame:
    """What rebalancing would move and leave unserved under each combination of settings.

    Stations are forecast once. All combinations are then labelled, paired and
    allocated together, each apart from the others.
    """
    t = open_tables(spark, tables_dir)
    labels, settings = ["empty_threshold", "full_margin"], ["empty_threshold", "full_margin", "max_distance_m"]

    def each(name: str, values: Sequence[int]) -> F.Column:
        return F.explode(F.array(*[F.lit(v) for v in values])).alias(name)

    points = forecast.expected_flow(forecast.forecast_inputs(t.station_inventory, t.station), profiles.demand_profile(t))
    predicted = forecast.predict(points).select("*", each("empty_threshold", empty_thresholds)).select("*", each("full_margin", full_margins))
    risk = forecast.risk_status(F.col("raw"), F.col("capacity"), F.col("empty_threshold"), F.col("full_margin"))
    forecasts = reuse(predicted.select(
        *labels, "station_id", F.col("last_reported").alias("forecast_ts"), "predicted_bikes_15m", risk.alias("risk_status")
    ))
    sources, sinks = matching.split_roles(matching.forecast_snapshot(forecasts, t.station, t.station_inventory), by=labels)
    offering, needing = (side.select("*", each("max_distance_m", max_distances_m)) for side in (sources, sinks))
    moves = cut_lineage(matching.allocate_within(offering, needing, float(max(max_distances_m)), by=settings))
    totals = moves.groupBy(*settings).agg(
        F.count("*").alias("moves"), F.sum("bikes_to_move").alias("bikes"),
        F.sum(F.col("bikes_to_move") * F.col("distance_m") / 1000).alias("bike_km"),
    )
    urgent = sinks.where("risk_status = 'empty_soon'").select(*labels, "station_id", each("max_distance_m", max_distances_m))
    served = moves.withColumnRenamed("to_station_id", "station_id")
    unserved = urgent.join(served, [*settings, "station_id"], "left_anti").groupBy(*settings).agg(F.count("*").alias("unserved"))
    combinations = spark.createDataFrame(list(product(empty_thresholds, full_margins, max_distances_m)), ", ".join(f"{s} int" for s in settings))
    x = combinations.join(forecast.count_risks(forecasts, labels), labels, "left").join(totals, settings, "left").join(unserved, settings, "left")
    return x.na.fill(0).select(*settings, "empty_soon", "full_soon", "moves", "bikes", "bike_km", "unserved")


def nearest_source_suggestions(spark: SparkSession, tables_dir: str, max_distance_m: float = 5000.0) -> DataFrame:
    t = open_tables(spark, tables_dir)
    _, sources, sinks = _roles(t)
    pairs = matching.radius_pairs(sources, sinks, max_distance_m)
    return matching.nearest_source_suggestions(pairs, sinks)


def jobs_summary_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and total bikes of the jobs a rebalancing run creates at ``AS_OF``."""
    t = open_tables(spark, tables_dir)
    return jobs_summary(jobs_from_forecasts(_forecasts(t), t.station, t.station_inventory))
