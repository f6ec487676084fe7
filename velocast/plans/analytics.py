"""Approximate statistics, learned models and backtests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocast.functions.time import slot_columns
from velocast.operators import approx, backtests, demand, forecast, levels, lost_demand, models, relocations
from velocast.plans import profile as profiles
from velocast.plans.common import open_tables
from velocast.sources.tables import Tables

# Examples observed before this moment train the models; later ones are held out.
HOLDOUT_START = dt.datetime(2025, 7, 13, 0, 0)


def trip_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.trip_duration_quantiles(open_tables(spark, tables_dir).trip_history)


def distinct_bikes_per_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.distinct_bikes_per_station(open_tables(spark, tables_dir).trip_history)


def top_routes_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.top_routes(open_tables(spark, tables_dir).trip_history)


def stockout_risk_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return models.stockout_risk_model(t.station_status, t.station, HOLDOUT_START)


def _backtest(t: Tables) -> DataFrame:
    """Past forecasts beside what came: every status observation of a known station acts as inventory.

    Its prediction follows the production forecast; the actual is the same
    station's first observation 15 to 30 minutes later.
    """
    profile = profiles.demand_profile(t)
    obs = t.station_status.where(F.col("num_bikes_available").isNotNull() & F.col("last_reported").isNotNull())
    obs = obs.join(t.station.select("station_id", "capacity"), "station_id")
    pts = obs.select(
        "id", "station_id", F.col("num_bikes_available").alias("current_bikes"), "capacity", "last_reported"
    )
    pred = forecast.predict(forecast.expected_flow(pts, profile))
    nxt = models.next_observation(obs.select(
        "id", "station_id", "last_reported", "num_bikes_available", "num_docks_available"
    ))
    return pred.join(nxt, pred.id == nxt.o_id)


def forecast_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean absolute error and bias of past forecasts per station."""
    x = _backtest(open_tables(spark, tables_dir))
    err = F.col("predicted_bikes_15m") - F.col("next_bikes")
    return x.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("pairs"), F.avg(F.abs(err)).alias("mae"), F.avg(err).alias("bias")
    )


def risk_threshold_backtest(spark: SparkSession, tables_dir: str, thresholds: int = 10) -> DataFrame:
    """How well each empty and full threshold up to ``thresholds`` warned of past stockouts."""
    return backtests.threshold_scores(_backtest(open_tables(spark, tables_dir)), thresholds)


def forecast_trend_blend(spark: SparkSession, tables_dir: str, weight: float = 0.5) -> DataFrame:
    """Forecast from a blend of the profile flow and the last observed trend.

    The trend uses the two newest distinct report times at or before the
    inventory's time (highest id per report time).
    """
    t = open_tables(spark, tables_dir)
    profile = profiles.demand_profile(t)
    pts = forecast.expected_flow(forecast.forecast_inputs(t.station_inventory, t.station), profile)
    inv_t = pts.select("station_id", F.col("last_reported").alias("_inv_at"))
    s = t.station_status.join(inv_t, "station_id").where(F.col("last_reported") <= F.col("_inv_at"))
    per_time = s.groupBy("station_id", "last_reported").agg(
        F.max_by("num_bikes_available", "id").alias("bikes")
    )
    top2 = per_time.groupBy("station_id").agg(
        F.max_by(F.struct("last_reported", "bikes"), "last_reported").alias("b1"),
        F.count(F.lit(1)).alias("n"),
    )
    prev = per_time.join(top2.select("station_id", F.col("b1.last_reported").alias("_t1")), "station_id").where(
        F.col("last_reported") < F.col("_t1")
    ).groupBy("station_id").agg(F.max_by(F.struct("last_reported", "bikes"), "last_reported").alias("b0"))
    tr = top2.join(prev, "station_id").select(
        "station_id",
        F.col("b1.bikes").alias("bikes1"), F.col("b0.bikes").alias("bikes0"),
        (F.timestamp_diff("MICROSECOND", F.col("b0.last_reported"), F.col("b1.last_reported")) / 6e7).alias("mins"),
    ).select(
        "station_id",
        F.when(F.col("mins") > 0, (F.col("bikes1") - F.col("bikes0")) / F.col("mins") * 15).alias("trend_flow"),
    )
    x = pts.join(tr, "station_id", "left")
    flow = F.when(
        F.col("trend_flow").isNotNull(),
        F.lit(weight) * F.col("expected_net_flow") + F.lit(1 - weight) * F.col("trend_flow"),
    ).otherwise(F.col("expected_net_flow"))
    y = forecast.predict(x.withColumn("_flow", flow), flow_col="_flow")
    return y.select(
        "station_id", F.col("last_reported").alias("forecast_ts"),
        F.col("expected_net_flow").alias("historical_flow"), "trend_flow", "predicted_bikes_15m", "risk_status",
    )


def unmet_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickups and returns each station lost while it stood empty or full."""
    t = open_tables(spark, tables_dir)
    return lost_demand.unmet_demand(t.station_status, profiles.demand_profile_per_week(t))


def start_of_day_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bikes each station should hold at midnight of each weekday to last the day."""
    t = open_tables(spark, tables_dir)
    return levels.start_of_day_levels(t.station, profiles.demand_profile_per_week(t))


def bike_relocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station pairs between which bikes were moved without a ride."""
    return relocations.bike_relocations(open_tables(spark, tables_dir).trip_history)


def learned_flow_errors(spark: SparkSession, tables_dir: str) -> dict[str, float]:
    """Squared error per window after ``HOLDOUT_START`` of a model that learnt from the time before it.

    Beside it stand the errors of the demand profile of that time and of a forecast of no change.
    """
    t = open_tables(spark, tables_dir)
    span, split = profiles.slot_totals(t), HOLDOUT_START.date()
    if span.first_day is None or not span.first_day < split <= span.last_day:
        return {}
    earlier = t.trip_history.where(F.greatest("started_at", "ended_at") < F.lit(split))
    later = models.flow_cells(t.trip_history, t.station, split, span.last_day)
    model = models.FlowModel(models.flow_cells(earlier, t.station, span.first_day, split))
    usual = demand.demand_profile(earlier).groupBy(*models.CELL).agg((F.sum("avg_net_flow_15m") / 4).alias("profile_flow"))
    both = model.with_flow(later).join(usual, models.CELL, "left").na.fill(0.0, ["profile_flow"]).withColumn("no_change", F.lit(0.0))
    return models.flow_errors(both, ["learned_flow", "profile_flow", "no_change"])


def learned_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast with learnt departure and arrival rates instead of the demand profile.

    :func:`learned_flow_errors` tells how such a model does on time it has not seen.
    """
    t = open_tables(spark, tables_dir)
    span = profiles.slot_totals(t)
    points = forecast.expected_flow(forecast.forecast_inputs(t.station_inventory, t.station), demand.profile_of(span.counts))
    points = points.withColumnRenamed("expected_net_flow", "profile_flow").select("*", *slot_columns("last_reported"))
    if span.first_day is None:
        x = points.withColumn("learned_flow", F.lit(0.0))
    else:
        cells = models.flow_cells(t.trip_history, t.station, span.first_day, span.last_day + dt.timedelta(1))
        x = models.FlowModel(cells).with_flow(points)
    return forecast.predict(x, flow_col="learned_flow").select(
        "station_id", F.col("last_reported").alias("forecast_ts"), "profile_flow", "learned_flow", "predicted_bikes_15m", "risk_status"
    )
