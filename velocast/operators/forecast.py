"""Short-term bike forecasts from inventory and the demand profile."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velocast.functions.numeric import round_half_up
from velocast.functions.time import slot_columns

FORECAST_COLUMNS = ["station_id", "forecast_ts", "predicted_bikes_15m", "risk_status"]
# Forecast risk labels, in the order reports list them.
RISK_ORDER = ["empty_soon", "full_soon", "balanced"]


def forecast_inputs(inventory: DataFrame, station: DataFrame) -> DataFrame:
    """Inventory rows that can be forecast: known station, known report time.

    Rows with a NULL ``last_reported`` are rejected, since the forecast key
    needs the time.
    """
    known = station.select("station_id").distinct()
    return (
        inventory.where(F.col("last_reported").isNotNull())
        .join(known, "station_id", "left_semi")
        .select("station_id", "current_bikes", "capacity", "last_reported")
    )


def expected_flow(points: DataFrame, profile: DataFrame, ts_col: str = "last_reported") -> DataFrame:
    """Attach ``expected_net_flow``: the demand-profile value for each row's slot.

    Fallback order: the exact slot; the mean of the same day and hour; the
    mean of the same hour and quarter on any day; the mean of all the
    station's slots; 0. Means are unweighted over stored slots.

    Each level is a small pre-aggregate of the profile joined on equal keys,
    so the cost stays linear when a station has many timestamps (backtests
    use every status observation as a point). A slot key appears at most
    once in a profile, so the exact level is that slot's own value.
    """
    keys = ["station_id", "day_of_week", "hour_of_day", "quarter_hour"]
    p = profile.select(*keys, F.col("avg_net_flow_15m").alias("f"))
    # All four levels from one aggregate over the profile, so the profile is
    # built once; the exact slot is the mean of its single row. grouping_id
    # marks each set by the keys it leaves out (bits in the order of ``keys``).
    means = p.groupingSets(
        [keys, ["station_id", "day_of_week", "hour_of_day"], ["station_id", "hour_of_day", "quarter_hour"],
         ["station_id"]],
        *keys,
    ).agg(F.avg("f").alias("m"), F.grouping_id().alias("gid"))
    exact = means.where(F.col("gid") == 0).select(*keys, F.col("m").alias("f1"))
    by_day_hour = means.where(F.col("gid") == 1).select(
        "station_id", "day_of_week", "hour_of_day", F.col("m").alias("f2")
    )
    by_hour_q = means.where(F.col("gid") == 4).select(
        "station_id", "hour_of_day", "quarter_hour", F.col("m").alias("f3")
    )
    by_station = means.where(F.col("gid") == 7).select("station_id", F.col("m").alias("f4"))
    x = points.select("*", *slot_columns(ts_col))
    x = (
        x.join(exact, ["station_id", "day_of_week", "hour_of_day", "quarter_hour"], "left")
        .join(by_day_hour, ["station_id", "day_of_week", "hour_of_day"], "left")
        .join(by_hour_q, ["station_id", "hour_of_day", "quarter_hour"], "left")
        .join(by_station, ["station_id"], "left")
    )
    flow = F.coalesce("f1", "f2", "f3", "f4", F.lit(0.0))
    return x.withColumn("expected_net_flow", flow).drop(
        "f1", "f2", "f3", "f4", "day_of_week", "hour_of_day", "quarter_hour"
    )


def raw_prediction(bikes: Column, flow: Column) -> Column:
    """bikes + flow, rounded with halves away from zero."""
    return round_half_up(bikes + flow).cast("int")


def clamp_prediction(raw: Column, capacity: Column) -> Column:
    """Clamp to [0, capacity]; NULLs are skipped as GREATEST and LEAST do."""
    return F.greatest(F.lit(0), F.least(capacity, raw)).cast("int")


def risk_status(raw: Column, capacity: Column, empty_threshold: int = 2, full_margin: int = 3) -> Column:
    """Risk from the unclamped value: empty is tested first, NULL is balanced."""
    return (
        F.when(raw <= empty_threshold, F.lit("empty_soon"))
        .when(raw >= capacity - full_margin, F.lit("full_soon"))
        .otherwise(F.lit("balanced"))
    )


def predict(
    points: DataFrame,
    flow_col: str = "expected_net_flow",
    empty_threshold: int = 2,
    full_margin: int = 3,
) -> DataFrame:
    """Add ``raw``, ``predicted_bikes_15m`` and ``risk_status``."""
    raw = raw_prediction(F.col("current_bikes"), F.col(flow_col))
    return (
        points.withColumn("raw", raw)
        .withColumn("predicted_bikes_15m", clamp_prediction(F.col("raw"), F.col("capacity")))
        .withColumn(
            "risk_status", risk_status(F.col("raw"), F.col("capacity"), empty_threshold, full_margin)
        )
    )


def count_risks(forecasts: DataFrame, by: list[str]) -> DataFrame:
    """Forecasts labelled empty_soon and full_soon, per group of ``by``."""
    labels = ["empty_soon", "full_soon"]
    return forecasts.groupBy(*by).agg(*[F.count_if(F.col("risk_status") == label).alias(label) for label in labels])


def run_forecast(
    inventory: DataFrame,
    station: DataFrame,
    profile: DataFrame,
    empty_threshold: int = 2,
    full_margin: int = 3,
) -> DataFrame:
    """Forecast every forecastable inventory row 15 minutes ahead.

    ``forecast_ts`` is the observation time (``last_reported``).
    """
    pts = expected_flow(forecast_inputs(inventory, station), profile)
    return predict(pts, empty_threshold=empty_threshold, full_margin=full_margin).select(
        "station_id",
        F.col("last_reported").alias("forecast_ts"),
        "predicted_bikes_15m",
        "risk_status",
    )


def forecast_upsert(old: DataFrame, new: DataFrame) -> DataFrame:
    """Replace by (station_id, forecast_ts); other history stays."""
    keys = ["station_id", "forecast_ts"]
    kept = old.select(*FORECAST_COLUMNS).join(new.select(*keys), keys, "left_anti")
    return kept.unionByName(new.select(*FORECAST_COLUMNS))


def time_to_stockout(inventory: DataFrame, station: DataFrame, profile: DataFrame) -> DataFrame:
    """Minutes until empty or full at the expected flow, and the direction."""
    x = expected_flow(forecast_inputs(inventory, station), profile)
    f = F.col("expected_net_flow")
    bikes, cap = F.col("current_bikes"), F.col("capacity")
    # Either count missing leaves the minutes unknown, whichever way it heads.
    minutes = F.when(
        bikes.isNotNull() & cap.isNotNull(),
        F.when(f < 0, bikes / (-f) * 15).when(f > 0, (cap - bikes) / f * 15),
    )
    return x.select(
        "station_id",
        "current_bikes",
        "capacity",
        f.alias("expected_net_flow"),
        F.when(minutes.isNotNull(), F.greatest(F.lit(0.0), minutes.cast("double"))).alias(
            "minutes_to_stockout"
        ),
        F.when(f < 0, "empty").when(f > 0, "full").otherwise("none").alias("direction"),
    )
