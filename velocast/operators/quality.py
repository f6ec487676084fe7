"""Data-quality checks over the stored tables.

Each check is one aggregate pass; the six integrity checks come back as six
rows with the pass, fail and warning labels operators read in reports.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velocast.functions.time import seconds_between

# Status labels of the integrity checks, written exactly as reports show them.
PASS, FAIL, WARNING = "✓ PASS", "✗ FAIL", "⚠ WARNING"


def _check(name: str, df: DataFrame, failing, checked=None, else_status: str = FAIL) -> DataFrame:
    chk = F.count(F.lit(1)) if checked is None else F.count_if(checked)
    return df.agg(chk.cast("long").alias("checked"), F.count_if(failing).cast("long").alias("failing")).select(
        F.lit(name).alias("check"), "checked", "failing",
        F.when(F.col("failing") == 0, PASS).otherwise(else_status).alias("status"),
    )


def check_station_geometry(station: DataFrame) -> DataFrame:
    return _check("station_geometry", station, F.col("lat").isNull() | F.col("lon").isNull())


def check_trip_endpoints(trips: DataFrame) -> DataFrame:
    bad = F.col("start_station_id").isNull() | F.col("end_station_id").isNull()
    return _check("trip_endpoints", trips, bad, else_status=WARNING)


def check_trip_timestamps(trips: DataFrame) -> DataFrame:
    both = F.col("started_at").isNotNull() & F.col("ended_at").isNotNull()
    return _check("trip_timestamps", trips, both & (F.col("started_at") >= F.col("ended_at")), checked=both)


def check_inventory_bounds(inventory: DataFrame) -> DataFrame:
    bad = F.coalesce(F.col("current_bikes") > F.col("capacity"), F.lit(False)) | F.coalesce(
        F.col("current_bikes") < 0, F.lit(False)
    )
    return _check("inventory_bounds", inventory, bad)


def check_forecast_bounds(forecasts: DataFrame, inventory: DataFrame) -> DataFrame:
    x = forecasts.join(inventory.select("station_id", "capacity"), "station_id")
    bad = F.coalesce(F.col("predicted_bikes_15m") > F.col("capacity"), F.lit(False)) | F.coalesce(
        F.col("predicted_bikes_15m") < 0, F.lit(False)
    )
    return _check("forecast_bounds", x, bad)


def check_orphan_demand(profile: DataFrame, station: DataFrame) -> DataFrame:
    known = station.select(F.col("station_id").alias("_sid"), F.lit(True).alias("_known")).distinct()
    x = profile.join(known, profile.station_id == known._sid, "left")
    return _check("orphan_demand", x, F.col("_known").isNull())


def check_trips(trips: DataFrame) -> DataFrame:
    """The endpoint and timestamp checks from one pass over the trips."""
    both = F.col("started_at").isNotNull() & F.col("ended_at").isNotNull()
    a = trips.agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.count_if(F.col("start_station_id").isNull() | F.col("end_station_id").isNull()).cast("long").alias("bad_ends"),
        F.count_if(both).cast("long").alias("n_both"),
        F.count_if(both & (F.col("started_at") >= F.col("ended_at"))).cast("long").alias("bad_ts"),
    )
    rows = a.select(F.explode(F.array(
        F.struct(F.lit("trip_endpoints").alias("check"), F.col("n").alias("checked"),
                 F.col("bad_ends").alias("failing"), F.lit(WARNING).alias("else_status")),
        F.struct(F.lit("trip_timestamps").alias("check"), F.col("n_both").alias("checked"),
                 F.col("bad_ts").alias("failing"), F.lit(FAIL).alias("else_status")),
    )).alias("r")).select("r.*")
    return rows.select(
        "check", "checked", "failing",
        F.when(F.col("failing") == 0, PASS).otherwise(F.col("else_status")).alias("status"),
    )


def quality_checks(station, trips, inventory, forecasts, profile) -> DataFrame:
    parts = [
        check_station_geometry(station),
        check_trips(trips),
        check_inventory_bounds(inventory),
        check_forecast_bounds(forecasts, inventory),
        check_orphan_demand(profile, station),
    ]
    return reduce(DataFrame.unionByName, parts)


def check_trip_duration(trips: DataFrame) -> DataFrame:
    """PASS when stored and computed durations differ by under one second."""
    comp = seconds_between("started_at", "ended_at")
    return trips.select(
        "ride_id", F.col("duration").alias("stored_duration"), comp.alias("computed_duration")
    ).withColumn(
        "status",
        F.when(F.abs(F.col("stored_duration") - F.col("computed_duration")) < 1, "PASS").otherwise("FAIL"),
    )


def _violations(table: str, df: DataFrame, key: str, rules: list[tuple[str, object]]) -> DataFrame:
    """Rows of (table_name, row_key, rule) for every rule a row breaks."""
    flags = F.array(*[F.when(cond, F.lit(name)) for name, cond in rules])
    return df.select(F.col(key).cast("string").alias("row_key"), F.explode(flags).alias("rule")).where(
        F.col("rule").isNotNull()
    ).select(F.lit(table).alias("table_name"), "row_key", "rule")


def constraint_violations(station, inventory, status, trips, suggestions, tasks) -> DataFrame:
    """Every (table, row, rule) broken; a NULL check value breaks no check."""
    known = station.select(F.col("station_id").alias("_k"), F.lit(True).alias("_ok")).distinct()

    def fk(df: DataFrame, col: str, tag: str) -> DataFrame:
        k = known.select(F.col("_k").alias(f"_k{tag}"), F.col("_ok").alias(f"_ok{tag}"))
        return df.join(k, df[col] == k[f"_k{tag}"], "left")

    def isfalse(c):
        return F.coalesce(~c, F.lit(False))

    parts = [
        _violations("station", station, "station_id", [
            ("capacity_positive", isfalse(F.col("capacity") > 0)),
            ("lat_range", isfalse(F.col("lat").between(-90, 90))),
            ("lon_range", isfalse(F.col("lon").between(-180, 180))),
        ]),
        _violations("station_inventory", fk(inventory, "station_id", "i"), "station_id", [
            ("station_fk", F.col("station_id").isNotNull() & F.col("_oki").isNull()),
        ]),
        _violations("station_status", fk(status, "station_id", "s"), "id", [
            ("station_fk", F.col("station_id").isNotNull() & F.col("_oks").isNull()),
            ("bikes_nonnegative", isfalse(F.col("num_bikes_available") >= 0)),
            ("docks_not_null", F.col("num_docks_available").isNull()),
            ("docks_nonnegative", isfalse(F.col("num_docks_available") >= 0)),
        ]),
        _violations("trip_history", fk(fk(trips, "start_station_id", "a"), "end_station_id", "b"), "ride_id", [
            ("start_fk", F.col("start_station_id").isNotNull() & F.col("_oka").isNull()),
            ("end_fk", F.col("end_station_id").isNotNull() & F.col("_okb").isNull()),
            ("end_after_start", isfalse(F.col("ended_at") > F.col("started_at"))),
            ("duration_positive", isfalse(F.col("duration") > 0)),
        ]),
        _violations("suggestions", suggestions, "id", [
            ("qty_positive", isfalse(F.col("qty") > 0)),
            ("distinct_ends", isfalse(F.col("from_station_id") != F.col("to_station_id"))),
        ]),
        _violations("tasks", tasks, "id", [
            ("qty_positive", isfalse(F.col("qty") > 0)),
            ("status_enum", isfalse(F.col("status").isin("ready", "assigned", "completed"))),
            ("priority_enum", isfalse(F.col("priority").isin("critical", "high", "medium", "low"))),
        ]),
    ]
    return reduce(DataFrame.unionByName, parts)


def table_profile(named: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """One row per (name, table, time column): row count, earliest, latest."""
    parts = [
        df.agg(
            F.count(F.lit(1)).cast("long").alias("row_count"),
            F.min(col).alias("earliest"), F.max(col).alias("latest"),
        ).select(F.lit(name).alias("table_name"), "row_count", "earliest", "latest")
        for name, df, col in named
    ]
    return reduce(DataFrame.unionByName, parts)
