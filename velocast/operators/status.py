"""Station status: latest observations, map cards, utilisation and urgency.

"Latest per station" is a grouped ``max_by`` over a struct, which Spark
aggregates partially on the map side: a busy station's many observations
collapse before the shuffle, unlike a window that sorts them all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velocast.functions.numeric import pct
from velocast.functions.time import hour_floor, ts_lit

STATUS_COLUMNS = [
    "id", "station_id", "num_bikes_available", "num_docks_available", "last_reported", "ts",
    "is_installed", "is_renting", "is_returning",
]


def latest_per_station(status: DataFrame, order: str = "ts", columns: list[str] | None = None) -> DataFrame:
    """Each station's row with the greatest ``order`` value, ties by greatest id.

    Rows whose order value is NULL lose to any non-NULL one.
    """
    cols = columns or [c for c in STATUS_COLUMNS if c in status.columns]
    others = [c for c in cols if c != "station_id"]
    key = F.struct(F.col(order).isNotNull().alias("_has"), F.col(order).alias("_o"), F.col("id").alias("_id"))
    best = status.groupBy("station_id").agg(F.max_by(F.struct(*others), key).alias("r"))
    return best.select("station_id", *[F.col(f"r.{c}").alias(c) for c in others]).select(*cols)


def latest_status(status: DataFrame) -> DataFrame:
    """Newest observation per station by ts, ties by greatest id."""
    return latest_per_station(status, "ts")


def status_classify(available: Column, capacity: Column) -> tuple[Column, Column]:
    """Map-card (status, type) from the fill ratio; NULLs count as 0."""
    a = F.coalesce(available, F.lit(0)).cast("double")
    c = F.coalesce(capacity, F.lit(0)).cast("double")
    r = F.try_divide(a, F.when(c > 0, c))
    status = (
        F.when(c <= 0, "balanced").when(r <= 0.1, "critical").when(r >= 0.9, "critical")
        .when(r <= 0.2, "warning").when(r >= 0.8, "warning").otherwise("balanced")
    )
    kind = (
        F.when(c <= 0, "null").when(r <= 0.1, "empty").when(r >= 0.9, "full")
        .when(r <= 0.2, "empty").when(r >= 0.8, "full").otherwise("null")
    )
    return status, kind


def station_cards(station: DataFrame, status: DataFrame) -> DataFrame:
    """Every station with its latest bike count and the card labels."""
    known = status.join(station.select("station_id"), "station_id", "left_semi")
    latest = latest_per_station(known, "ts", ["station_id", "id", "num_bikes_available", "ts"])
    x = station.join(latest.select("station_id", "num_bikes_available"), "station_id", "left")
    available = F.coalesce(F.col("num_bikes_available"), F.lit(0))
    capacity = F.coalesce(F.col("capacity"), F.lit(0))
    s, k = status_classify(available, capacity)
    return x.select(
        F.col("station_id").alias("id"), F.col("station_name").alias("name"),
        "lat", F.col("lon").alias("lng"), capacity.cast("int").alias("capacity"),
        available.cast("int").alias("available"), s.alias("status"), k.alias("type"),
    ).orderBy("id")


def dashboard_counts(cards: DataFrame, tasks: DataFrame) -> DataFrame:
    """Critical stations and tasks not yet completed, as one row.

    Both inputs feed one aggregate through a union, so no join is needed.
    """
    a = cards.select(
        (F.col("status") == "critical").cast("long").alias("c"), F.lit(0).cast("long").alias("o")
    )
    b = tasks.select(
        F.lit(0).cast("long").alias("c"),
        F.coalesce(F.col("status") != "completed", F.lit(True)).cast("long").alias("o"),
    )
    return a.unionByName(b).agg(
        F.coalesce(F.sum("c"), F.lit(0)).cast("long").alias("critical_stations"),
        F.coalesce(F.sum("o"), F.lit(0)).cast("long").alias("open_tasks"),
    )


def installed_latest(station: DataFrame, status: DataFrame, renting_only: bool = False) -> DataFrame:
    """Newest installed (and optionally renting) observation per known station."""
    s = status.where(F.col("is_installed"))
    if renting_only:
        s = s.where(F.col("is_renting"))
    s = s.join(station.select("station_id"), "station_id", "left_semi")
    latest = latest_per_station(s, "last_reported")
    return latest.join(station.select("station_id", "station_name", "capacity", "lat", "lon"), "station_id")


def _num_text(c: Column) -> Column:
    """Shortest decimal text of a double, as a database prints it."""
    text = c.cast("string")
    # Very small and large numbers print with an exponent.
    plain = F.regexp_replace(c.cast("decimal(38,20)").cast("string"), r"\.?0+$", "")
    return F.when(text.contains("E"), plain).otherwise(F.regexp_replace(text, r"\.0$", ""))


def latest_utilization(station: DataFrame, status: DataFrame, renting_only: bool = False) -> DataFrame:
    """Newest installed observation with utilisation % (2 dp) and a WKT point."""
    x = installed_latest(station, status, renting_only)
    loc = F.when(
        F.col("lat").isNotNull() & F.col("lon").isNotNull(),
        F.concat(F.lit("POINT("), _num_text(F.col("lon")), F.lit(" "), _num_text(F.col("lat")), F.lit(")")),
    )
    return x.select(
        "station_id", "station_name", "capacity", "num_bikes_available", "num_docks_available",
        pct("num_bikes_available", "capacity", 2).alias("utilization_pct"),
        loc.alias("location"), "last_reported", "is_renting", "is_returning",
    )


def imbalance_scores(station: DataFrame, status: DataFrame) -> DataFrame:
    """Urgency from the newest installed observation, compared in exact decimal."""
    x = installed_latest(station, status)
    b = F.col("num_bikes_available").cast("decimal(20,2)")
    c = F.col("capacity").cast("decimal(20,2)")
    level = (
        F.when(b < F.lit(0.15).cast("decimal(3,2)") * c, "CRITICAL")
        .when(b < F.lit(0.30).cast("decimal(3,2)") * c, "HIGH")
        .when(b > F.lit(0.85).cast("decimal(3,2)") * c, "OVERFULL")
        .otherwise("NORMAL")
    )
    return x.select(
        "station_id", "station_name", "num_bikes_available", "num_docks_available", "capacity",
        pct("num_bikes_available", "capacity", 2).alias("utilization_rate"),
        level.alias("urgency_level"), F.col("last_reported").alias("last_updated"),
    )


def urgent_stations(scores: DataFrame, levels: tuple[str, ...] = ("CRITICAL", "HIGH")) -> DataFrame:
    return scores.where(F.col("urgency_level").isin(*levels)).select(
        "station_id", "station_name", "num_bikes_available", "capacity", "utilization_rate", "urgency_level"
    ).orderBy(F.col("utilization_rate").asc_nulls_last(), "station_id")


def latest_status_with_ties(station: DataFrame, status: DataFrame) -> DataFrame:
    """Rows at each station's latest report time, ties kept, then installed only."""
    s = status.join(station.select("station_id", "station_name", "capacity"), "station_id")
    m = s.groupBy("station_id").agg(F.max("last_reported").alias("_m"))
    x = s.join(m, "station_id").where(F.col("last_reported") == F.col("_m"))
    return x.where(F.col("is_installed")).select(
        "id", "station_id", "station_name", "capacity", "num_bikes_available", "num_docks_available", "last_reported"
    )


def status_history(status: DataFrame, station_id: str, as_of, hours: int = 24) -> DataFrame:
    return status.where(
        (F.col("station_id") == F.lit(station_id))
        & (F.col("last_reported") >= ts_lit(as_of) - F.make_dt_interval(F.lit(0), F.lit(hours)))
    ).select(*STATUS_COLUMNS).orderBy(F.col("last_reported").desc(), F.col("id").desc())


def recent_status(station: DataFrame, status: DataFrame, n: int = 10, station_id: str | None = None) -> DataFrame:
    """The n newest observations of known stations, or of one station when given."""
    if station_id is not None:
        status = status.where(F.col("station_id") == F.lit(station_id))
    x = status.join(station.select("station_id", F.col("station_name").alias("name")), "station_id")
    return x.select("id", "name", "num_bikes_available", "num_docks_available", "last_reported").orderBy(
        F.col("last_reported").desc(), F.col("id").desc()
    ).limit(n)


def recent_status_count(station: DataFrame, status: DataFrame, as_of, days: int = 7) -> DataFrame:
    x = status.join(station.select("station_id"), "station_id", "left_semi").where(
        F.col("last_reported") >= ts_lit(as_of) - F.make_dt_interval(F.lit(days))
    )
    return x.agg(F.count(F.lit(1)).alias("total_records")).select(
        "total_records",
        F.when(F.col("total_records") > 0, "PASS: Join query executed")
        .otherwise("FAIL: No records returned").alias("test_result"),
    )


def stations_needing_attention(station: DataFrame, status: DataFrame, tasks: DataFrame) -> DataFrame:
    """Critically low or high stations, or stations with active tasks."""
    known = status.join(station.select("station_id"), "station_id", "left_semi")
    latest = latest_per_station(known, "last_reported")
    x = station.select("station_id", "station_name", "capacity").join(latest, "station_id")
    b, c = F.col("num_bikes_available").cast("decimal(20,2)"), F.col("capacity").cast("decimal(20,2)")
    level = (
        F.when(b < F.lit(0.2).cast("decimal(2,1)") * c, "CRITICALLY LOW")
        .when(b > F.lit(0.8).cast("decimal(2,1)") * c, "CRITICALLY HIGH")
        .otherwise("BALANCED")
    )
    # Counts per status, not a list of every task: a hot station's statuses
    # never gather in one aggregation buffer. The sorted text is rebuilt from
    # the counts ('assigned' sorts before 'ready').
    active = tasks.where(F.col("status").isin("ready", "assigned")).groupBy(
        F.col("to_station_id").alias("station_id")
    ).agg(
        F.count(F.lit(1)).alias("active_tasks"),
        F.count_if(F.col("status") == "assigned").cast("int").alias("_na"),
        F.count_if(F.col("status") == "ready").cast("int").alias("_nr"),
    ).select(
        "station_id", "active_tasks",
        F.array_join(
            F.concat(F.array_repeat(F.lit("assigned"), F.col("_na")), F.array_repeat(F.lit("ready"), F.col("_nr"))),
            ", ",
        ).alias("task_statuses"),
    )
    y = x.withColumn("status", level).join(active, "station_id", "left")
    y = y.withColumn("active_tasks", F.coalesce("active_tasks", F.lit(0)).cast("long"))
    return y.where((F.col("active_tasks") > 0) | (F.col("status") != "BALANCED")).select(
        "station_id", "station_name", "capacity", "num_bikes_available", "num_docks_available",
        "status", "active_tasks", "task_statuses",
    )


def stockout_rate_hourly(status: DataFrame, target_pct: float = 5.0) -> DataFrame:
    """Per clock hour, the share of reporting stations with no bikes or no docks."""
    s = status.where(F.col("last_reported").isNotNull()).withColumn("hour", hour_floor("last_reported"))
    key = F.struct(F.col("last_reported"), F.col("id"))
    last = s.groupBy("hour", "station_id").agg(
        F.max_by(F.struct("num_bikes_available", "num_docks_available"), key).alias("r")
    )
    out = F.coalesce(F.col("r.num_bikes_available") <= 0, F.lit(False)) | F.coalesce(
        F.col("r.num_docks_available") == 0, F.lit(False)
    )
    per_hour = last.groupBy("hour").agg(
        F.count(F.lit(1)).alias("reporting"), F.count_if(out).alias("stocked_out")
    ).withColumn("rate_pct", F.col("stocked_out") * 100.0 / F.col("reporting"))
    prev = per_hour.select(
        (F.col("hour") + F.make_dt_interval(F.lit(0), F.lit(1))).alias("hour"), F.col("rate_pct").alias("_prev")
    )
    return per_hour.join(prev, "hour", "left").select(
        "hour", "reporting", "stocked_out", "rate_pct",
        (F.col("rate_pct") - F.col("_prev")).alias("change_pct"),
        (F.col("rate_pct") > target_pct).alias("above_target"),
    )
