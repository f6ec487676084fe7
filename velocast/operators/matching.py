"""Matching surplus stations to stations that need bikes.

Two matchers exist. The one-sink matcher gives each source its single best sink
(by sink priority, then planar distance in degrees) and never lowers a sink's
need, so a sink can be oversupplied. The intended one allocates within a
radius in metres with budgets on both sides (:func:`allocate_within`, and
:func:`greedy_allocation` over given pairs).

No matcher builds the sources x sinks product. Nearest-sink search goes down a
hierarchy of the cells that hold sinks; radius search joins each source to the
sinks in its neighbouring cubes.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velocast.functions.geo import haversine_m, planar_deg, unit_cube_cell
from velocast.functions.numeric import round_half_up
from velocast.functions.time import ts_lit
from velocast.operators.ranking import with_row_number
from velocast.sources.store import broadcast_within, cut_lineage, reuse, written_once

log = logging.getLogger("velocast")

JOB_COLUMNS = [
    "job_id", "from_station_id", "to_station_id", "bikes_to_move", "distance_m", "priority",
    "forecast_ts", "created_at",
]


def target_level(capacity, ratio: float = 0.5):
    """round(capacity * ratio) with halves up; NULL capacity gives NULL."""
    c = F.col(capacity) if isinstance(capacity, str) else capacity
    return round_half_up(c * F.lit(ratio)).cast("int")


def forecast_snapshot(forecasts: DataFrame, station: DataFrame, inventory: DataFrame) -> DataFrame:
    """Forecasts at the overall latest ``forecast_ts``, with location and capacity.

    A station whose newest forecast is older than the overall latest is left
    out, as the one-sink matcher expects. Capacity comes from the inventory.
    """
    latest = forecasts.agg(F.max("forecast_ts").alias("t")).first()["t"]
    if latest is None:
        snap = forecasts.where(F.lit(False))
    else:
        snap = forecasts.where(F.col("forecast_ts") == ts_lit(latest))
    located = station.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
        "station_id", "lat", "lon"
    )
    inv = inventory.select("station_id", "current_bikes", "capacity")
    # One row per station, read by several matching steps: cached once.
    return reuse(snap.join(located, "station_id").join(inv, "station_id"))


def latest_forecast_per_station(forecasts: DataFrame, station: DataFrame, inventory: DataFrame) -> DataFrame:
    """Each station's own newest forecast with capacity, target and location."""
    newest = forecasts.groupBy("station_id").agg(
        F.max_by(F.struct("forecast_ts", "predicted_bikes_15m", "risk_status"), "forecast_ts").alias("f")
    ).select("station_id", "f.*")
    return (
        newest.join(station.select("station_id", "lat", "lon"), "station_id")
        .join(inventory.select("station_id", "capacity"), "station_id")
        .select(
            "station_id", "forecast_ts", "predicted_bikes_15m", "risk_status", "capacity",
            target_level("capacity").alias("target"), "lat", "lon",
        )
    )


def split_roles(snapshot: DataFrame, ratio: float = 0.5, by: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Sources (predicted above target) and sinks (predicted below target).

    Sources offer ``available`` with priority 1 when full_soon, 2 when
    balanced; empty_soon stations never give. Sinks need ``needed`` with
    priority 1 when empty_soon, 2 when balanced; full_soon never takes.
    Columns named in ``by`` stay.
    """
    t = snapshot.withColumn("target", target_level("capacity", ratio))
    p = F.col("predicted_bikes_15m")
    sources = t.where((p > F.col("target")) & (F.col("risk_status") != "empty_soon")).select(
        *by, "station_id", "lat", "lon", "capacity", "predicted_bikes_15m", "risk_status", "target",
        (p - F.col("target")).alias("available"),
        F.when(F.col("risk_status") == "full_soon", 1).otherwise(2).alias("priority"),
    )
    sinks = t.where((p < F.col("target")) & (F.col("risk_status") != "full_soon")).select(
        *by, "station_id", "lat", "lon", "capacity", "predicted_bikes_15m", "risk_status", "target",
        (F.col("target") - p).alias("needed"),
        F.when(F.col("risk_status") == "empty_soon", 1).otherwise(2).alias("priority"),
    )
    return sources, sinks


#: Grid cells are squares of 2**shift steps; a step is 2**-24 degrees, some 7 mm.
STEPS_PER_DEGREE = 2.0**24
SHIFTS = (63, *range(40, -1, -2))
#: A search starts from at most this many cells and ends in cells of at most this many points.
FEW = 16


def _box_distance(least: bool) -> Column:
    """Least or greatest planar distance from a query to its candidate cell's points."""

    def away(q: str, low: str, high: str) -> Column:
        if least:
            return F.greatest(F.col(low) - F.col(q), F.col(q) - F.col(high), F.lit(0.0))
        return F.greatest(F.abs(F.col(q) - F.col(low)), F.abs(F.col(high) - F.col(q)))

    return F.sqrt(F.pow(away("q_lat", "lat0", "lat1"), 2) + F.pow(away("q_lon", "lon0", "lon1"), 2))


def near_by_planar(queries: DataFrame, targets: DataFrame, qkey: str = "q_id", tkey: str = "t_id") -> DataFrame:
    """For every query point, a few targets (key, target key, dist) among which its nearest one is.

    Only cells that hold targets exist, each with the box its targets span.
    Level by level a query's cells are replaced by the cells inside them, and
    those farther away than another cell's farthest corner are dropped. How
    many remain does not depend on where queries and targets lie relative to
    each other. Targets at one point count as their least key.
    """
    points = (
        targets.where(F.col("t_lat").isNotNull() & F.col("t_lon").isNotNull())
        .groupBy("t_lat", "t_lon").agg(F.min(tkey).alias(tkey))
        .withColumn("i", F.floor(F.col("t_lat") * STEPS_PER_DEGREE))
        .withColumn("j", F.floor(F.col("t_lon") * STEPS_PER_DEGREE))
    )
    cells = cut_lineage(
        points.withColumn("shift", F.explode(F.array(*[F.lit(s) for s in SHIFTS])))
        .groupBy("shift", F.expr("shiftright(i, shift)").alias("ci"), F.expr("shiftright(j, shift)").alias("cj"))
        .agg(
            F.min("t_lat").alias("lat0"), F.max("t_lat").alias("lat1"),
            F.min("t_lon").alias("lon0"), F.max("t_lon").alias("lon1"), F.count(F.lit(1)).alias("n"),
        )
    )
    sizes = {
        r["shift"]: r
        for r in cells.groupBy("shift").agg(F.count("n").alias("cells"), F.max("n").alias("most"), F.sum("n").alias("points")).collect()
    }
    # The finest level of few cells, and the coarsest one whose cells hold few points.
    first = min((s for s in sizes if sizes[s]["cells"] <= FEW), default=0)
    last = max((s for s in sizes if sizes[s]["most"] <= FEW), default=0)
    levels = [s for s in SHIFTS[1:] if s in sizes and last <= s <= max(first, last)]

    corners = F.array(*[F.struct(F.lit(i).cast("long").alias("ci"), F.lit(j).cast("long").alias("cj")) for i in (-1, 0) for j in (-1, 0)])
    near = queries.select(qkey, "q_lat", "q_lon", F.inline(corners))
    above = SHIFTS[0]
    for shift in levels:
        inner = cells.where(F.col("shift") == shift).select(
            F.shiftright("ci", above - shift).alias("pi"), F.shiftright("cj", above - shift).alias("pj"),
            F.col("ci").alias("ni"), F.col("cj").alias("nj"), "lat0", "lat1", "lon0", "lon1",
        )
        inner = broadcast_within(inner, sizes[shift]["cells"])
        near = (
            near.join(inner, (F.col("ci") == F.col("pi")) & (F.col("cj") == F.col("pj")))
            .withColumn("least", _box_distance(least=True))
            .withColumn("reach", F.min(_box_distance(least=False)).over(Window.partitionBy(qkey)))
            # The margin is for rounding.
            .where(F.col("least") <= F.col("reach") * (1 + 1e-12))
            .select(qkey, "q_lat", "q_lon", F.col("ni").alias("ci"), F.col("nj").alias("cj"))
        )
        above = shift
    ends = points.select(tkey, "t_lat", "t_lon", F.shiftright("i", above).alias("ci"), F.shiftright("j", above).alias("cj"))
    ends = broadcast_within(ends, sizes[above]["points"] if sizes else 0)
    return near.join(ends, ["ci", "cj"]).select(qkey, tkey, planar_deg("q_lat", "q_lon", "t_lat", "t_lon").alias("dist"))


def nearest_by_planar(queries: DataFrame, targets: DataFrame, qkey: str = "q_id", tkey: str = "t_id") -> DataFrame:
    """For every query point, the target with least (planar distance, id).

    ``queries`` has (q_id, q_lat, q_lon) and ``targets`` (t_id, t_lat, t_lon).
    Query ids are unique. Without targets the result is empty.
    """
    best = near_by_planar(queries, targets, qkey, tkey).groupBy(qkey).agg(F.min(F.struct("dist", tkey)).alias("b"))
    return best.select(qkey, f"b.{tkey}", "b.dist")


def nearest_sink_jobs(sources: DataFrame, sinks: DataFrame, max_distance_deg: float | None = None) -> DataFrame:
    """One sink per source: least sink priority, then planar distance, then id.

    With ``max_distance_deg`` only sinks within that many planar degrees count,
    and a source without one of the best priority turns to the next.
    Keeps moves above 0.
    """
    # Priorities are 1 and 2.
    priorities = sorted(r["priority"] for r in sinks.select("priority").distinct().collect())
    left = sources.select(F.col("station_id").alias("q_id"), F.col("lat").alias("q_lat"), F.col("lon").alias("q_lon"))
    t = sinks.select(F.col("station_id").alias("t_id"), F.col("lat").alias("t_lat"), F.col("lon").alias("t_lon"), "priority")
    pick = nearest_by_planar(left, t.where(F.col("priority") == priorities[0] if priorities else F.lit(False)))
    if max_distance_deg is not None:
        pick = cut_lineage(pick.where(F.col("dist") <= max_distance_deg))
        for priority in priorities[1:]:
            left = left.join(pick, "q_id", "left_anti")
            more = nearest_by_planar(left, t.where(F.col("priority") == priority))
            pick = cut_lineage(pick.unionByName(more.where(F.col("dist") <= max_distance_deg)))
    s = sources.select(
        F.col("station_id").alias("from_station_id"), F.col("lat").alias("lat1"),
        F.col("lon").alias("lon1"), "available",
    )
    k = sinks.select(
        F.col("station_id").alias("to_station_id"), F.col("lat").alias("lat2"),
        F.col("lon").alias("lon2"), "needed", "priority",
    )
    jobs = (
        pick.withColumnRenamed("q_id", "from_station_id").withColumnRenamed("t_id", "to_station_id")
        .join(s, "from_station_id").join(k, "to_station_id")
        .select(
            "from_station_id", "to_station_id",
            F.least("available", "needed").cast("int").alias("bikes_to_move"),
            haversine_m("lat1", "lon1", "lat2", "lon2").alias("distance_m"),
            "priority",
        )
    )
    return jobs.where(F.col("bikes_to_move") > 0)


def number_jobs(moves: DataFrame, forecast_ts, created_at: dt.datetime) -> DataFrame:
    """Stamp job_id = 1, 2, ... by (from, to), the snapshot time and created_at."""
    ranked = with_row_number(moves, [F.col("from_station_id"), F.col("to_station_id")], "job_id")
    return ranked.select(
        "job_id", "from_station_id", "to_station_id",
        F.col("bikes_to_move").cast("int").alias("bikes_to_move"),
        F.col("distance_m").cast("double").alias("distance_m"),
        F.col("priority").cast("int").alias("priority"),
        (ts_lit(forecast_ts) if forecast_ts is not None else F.lit(None).cast("timestamp_ntz")).alias("forecast_ts"),
        ts_lit(created_at).alias("created_at"),
    )


def radius_pairs(
    sources: DataFrame, sinks: DataFrame, max_distance_m: float = 5000.0, by: Sequence[str] = (),
    also: Sequence[str] = (), sinks_fit: bool = False,
) -> DataFrame:
    """Every (source, sink) pair with different ids within ``max_distance_m`` metres.

    Sinks are placed in cubes of side 2 * ``max_distance_m`` over Earth-centred
    coordinates and each source probes the 8 cubes that its radius can reach, so
    the join is an equi-join whose output is only near pairs; the haversine filter
    then makes it exact. Only stations that agree in the columns ``by`` are paired.
    ``also`` names further columns of either side to keep; ``sinks_fit`` says that
    every executor can hold the sinks.
    """
    cell = float(max_distance_m)
    cube = ("cx", "cy", "cz")
    k = sinks.select(
        *by, F.col("station_id").alias("to_station_id"), F.col("lat").alias("lat2"), F.col("lon").alias("lon2"),
        F.col("needed"), F.col("priority").alias("sink_priority"),
        F.col("capacity").alias("sink_capacity"), F.col("predicted_bikes_15m").alias("sink_predicted"),
        *[c for c in also if c in sinks.columns], *unit_cube_cell(F.col("lat"), F.col("lon"), cell),
    ).withColumns({c: F.shiftright(c, 1) for c in cube})
    s = sources.select(
        *by, F.col("station_id").alias("from_station_id"), F.col("lat").alias("lat1"), F.col("lon").alias("lon1"),
        "available", F.col("priority").alias("source_priority"),
        *[c for c in also if c in sources.columns], *unit_cube_cell(F.col("lat"), F.col("lon"), cell),
    )
    for c in cube:
        s = s.withColumn(c, F.explode(F.array(F.shiftright(F.col(c) - 1, 1), F.shiftright(F.col(c) + 1, 1))))
    if sinks_fit:
        k = F.broadcast(k)
    pairs = s.join(k, [*by, *cube]).where(F.col("from_station_id") != F.col("to_station_id"))
    pairs = pairs.withColumn("distance_m", haversine_m("lat1", "lon1", "lat2", "lon2"))
    return pairs.where(F.col("distance_m") <= F.lit(max_distance_m)).select(
        *by, "from_station_id", "to_station_id", "distance_m", "source_priority", "sink_priority",
        "available", "needed", F.least("available", "needed").cast("int").alias("move_count"),
        "sink_capacity", "sink_predicted", *also,
    )


def _sink_room() -> Column:
    """Bikes a sink can take before the free docks or its need run out."""
    return F.least("needed", F.coalesce(F.col("capacity") - F.col("predicted_bikes_15m"), F.col("needed"))).cast("int")


#: Searches for sinks see about this many pairs per source, and reach down to 2**-HALVINGS of the greatest distance.
PAIRS_PER_SOURCE, HALVINGS = 16, 10
#: Sinks with the bikes promised to them that every executor can hold.
SINKS_TO_BROADCAST = 100_000
#: What sources offer to one sink.
OFFERS = "array<struct<rank:bigint,bikes:int,distance_m:double>>"


def _first_reach(sources: DataFrame, sinks: DataFrame, max_distance_m: float, by: Sequence[str], pairs: int) -> float:
    """The greatest halving of ``max_distance_m`` within which about ``pairs`` pairs lie."""
    cube = ("cx", "cy", "cz")
    finest = unit_cube_cell(F.col("lat"), F.col("lon"), max_distance_m / 2**HALVINGS)
    points = sources.select(*by, *finest, F.lit(1).alias("s"), F.lit(0).alias("k")).unionByName(
        sinks.select(*by, *finest, F.lit(0).alias("s"), F.lit(1).alias("k"))
    ).withColumn("h", F.explode(F.sequence(F.lit(0), F.lit(HALVINGS))))
    cells = points.groupBy(*by, "h", *[F.expr(f"shiftright({c}, {HALVINGS} - h)").alias(c) for c in cube]).agg(
        F.sum("s").alias("s"), F.sum("k").alias("k")
    )
    # A circle has three times the area of the square over its radius, and cubes cut the ground into smaller pieces.
    found = {r.h: 6 * r.n for r in cells.groupBy("h").agg(F.sum(F.col("s") * F.col("k")).alias("n")).collect()}
    return max_distance_m / 2 ** min((h for h, n in found.items() if n <= pairs), default=HALVINGS)


def allocate_within(sources: DataFrame, sinks: DataFrame, max_distance_m: float = 5000.0, by: Sequence[str] = ()) -> DataFrame:
    """The moves of :func:`greedy_allocation` over all :func:`radius_pairs`, without listing all pairs.

    Every source offers its bikes to the best sinks that still have room for it,
    and every sink keeps the offers of the highest-ranked sources. What a sink
    turns down or gives back is offered elsewhere in the next round. A sink's room for a
    source only ever shrinks, so the rounds end in the sequential loop's moves. Only
    sources with bikes left search, and only as far out as ``PAIRS_PER_SOURCE``
    allows; the reach grows as sources and sinks drop out. Sinks of the next priority
    follow when those of the one before are settled.

    Where ``by`` holds a column ``max_distance_m``, it limits the distance further.
    """
    order = ["priority", F.col("available").desc(), "station_id", *by]
    sources = sources.select(*by, "station_id", "lat", "lon", "available", "priority", F.col("available").alias("left"))
    sources = written_once(with_row_number(sources, order, "rank"))
    sinks = written_once(
        sinks.withColumn("room", _sink_room()).where("room > 0")
        .select(*by, "station_id", "lat", "lon", "needed", "capacity", "predicted_bikes_15m", "priority", "room")
        .withColumn("sink", F.monotonically_increasing_id())
    )
    pairs = PAIRS_PER_SOURCE * sources.count()
    sent = sinks.select("sink", F.inline(F.array().cast(OFFERS)))
    for priority, count in sorted((r[0], r[1]) for r in sinks.groupBy("priority").count().collect()):
        left = written_once(_less(sources, sent))
        needy = sinks.where(F.col("priority") == priority)
        sent = sent.unionByName(_settle(left, needy, float(max_distance_m), by, pairs, count <= SINKS_TO_BROADCAST))
    moves = sent.groupBy("sink", "rank").agg(F.sum("bikes").cast("int").alias("bikes_to_move"), F.first("distance_m").alias("distance_m"))
    return (
        moves.join(sources.select("rank", F.col("station_id").alias("from_station_id")), "rank")
        .join(sinks.select("sink", *by, F.col("station_id").alias("to_station_id"), "priority"), "sink")
        .select(*by, "from_station_id", "to_station_id", "bikes_to_move", "distance_m", "priority")
    )


def _less(sources: DataFrame, sent: DataFrame) -> DataFrame:
    """Sources that have bikes left after those ``sent``."""
    gone = sent.groupBy("rank").agg(F.sum("bikes").alias("gone"))
    left = (F.col("left") - F.coalesce("gone", F.lit(0))).cast("int")
    return sources.join(gone, "rank", "left").withColumn("left", left).drop("gone").where("left > 0")


def _settle(sources: DataFrame, sinks: DataFrame, max_distance_m: float, by: Sequence[str], pairs: int, fit: bool) -> DataFrame:
    """Rounds of offers to sinks of one priority: (sink, rank, bikes, distance_m) of the moves.

    Each round looks at about ``pairs`` pairs at most; ``fit`` says that every executor can hold the sinks.
    """
    none = F.array().cast(OFFERS)
    reach = _first_reach(sources, sinks, max_distance_m, by, pairs)
    sinks = sinks.withColumn("taken", none)
    nearest = Window.partitionBy("rank").orderBy("distance_m", "to_station_id")

    def keep(state: Column, offer: Column) -> Column:
        bikes = F.least(state["room"], offer["bikes"])
        kept = F.array(F.struct(offer["rank"].alias("rank"), bikes.alias("bikes"), offer["distance_m"].alias("distance_m")))
        return F.when(bikes > 0, F.struct((state["room"] - bikes).alias("room"), F.concat(state["taken"], kept).alias("taken"))).otherwise(state)

    while True:
        active = _less(sources, sinks.select(F.inline("taken")))
        promised = F.filter("taken", lambda x: x["rank"] <= F.col("rank"))
        for_it = F.col("room") - F.aggregate(promised, F.lit(0), lambda n, x: n + x["bikes"])
        near = radius_pairs(active, sinks, reach, by, also=["rank", "left", "sink", "room", "taken"], sinks_fit=fit)
        if "max_distance_m" in by:
            near = near.where("distance_m <= max_distance_m")
        near = near.select("rank", "left", "sink", "to_station_id", "distance_m", for_it.alias("room")).where("room > 0")
        before = F.coalesce(F.sum("room").over(nearest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        offers = near.select(
            "sink", "rank", F.least("room", F.col("left") - before).cast("int").alias("bikes"), "distance_m",
            # Counted once per source, with its first offer.
            F.when(before == 0, F.count("*").over(Window.partitionBy("rank"))).otherwise(0).alias("seen"),
        ).where("bikes > 0")
        more = offers.groupBy("sink").agg(
            F.collect_list(F.struct("rank", "bikes", "distance_m")).alias("more"), F.sum("seen").alias("seen")
        )
        state = F.struct(F.col("room"), none.alias("taken"))
        all_offers = F.array_sort(F.concat("taken", "more"))
        sinks = written_once(
            sinks.drop("seen").join(more, "sink", "left")
            .withColumn("taken", F.when(F.col("more").isNull(), F.col("taken")).otherwise(F.aggregate(all_offers, state, keep)["taken"]))
            .drop("more")
        )
        seen = sinks.agg(F.sum("seen")).first()[0] or 0
        log.info("allocation: %s pairs open within %.0f m", seen, reach)
        if not seen and reach >= max_distance_m:
            return sinks.select("sink", F.inline("taken"))
        # Twice the reach sees some four times the pairs.
        if 4 * seen <= pairs:
            reach = min(2 * reach, max_distance_m)


def greedy_allocation(
    pairs: DataFrame, max_rounds: int | None = None, rounds_per_job: int = 4, by: Sequence[str] = ()
) -> DataFrame:
    """Sequential greedy allocation, computed as a fixed point on Spark.

    Sources are served in order (priority, available descending, id); each
    fills its sinks in order (sink priority, distance, id). A move is the
    least of the surplus left at the source, the need left at the sink and
    the free docks left there. ``by`` names columns whose values are
    allocated apart from each other, all in the same rounds.

    Each round takes the previous round's moves as given: a sink's room on an
    edge is its need minus what higher-ranked sources sent it (running sum
    per sink), and a source fills its edges in order until the surplus is
    gone (running sum per source). A source is settled once all that rank above it
    at its sinks are. ``rounds_per_job`` rounds are planned together and then
    materialised; the moves of settled sources are put aside, and their pairs and
    those of filled sinks drop out of the rounds that follow. Raises when
    ``max_rounds`` pass without convergence.
    """
    src_key = F.struct("source_priority", (-F.col("available")).alias("neg_avail"), "from_station_id")
    free_docks = F.coalesce(F.col("sink_capacity") - F.col("sink_predicted"), F.col("needed"))
    keep = [*by, "from_station_id", "to_station_id", "distance_m", "sink_priority", "available", "src_key", "open"]
    e = pairs.withColumn("src_key", src_key).withColumn("open", F.least("needed", free_docks)).select(
        *keep, F.lit(0).alias("move"), F.lit(-1).alias("prev_move"), F.lit(False).alias("settled")
    )
    e = cut_lineage(e.where("open > 0"))
    sink, source = Window.partitionBy(*by, "to_station_id"), Window.partitionBy(*by, "from_station_id")
    above = sink.orderBy("src_key").rowsBetween(Window.unboundedPreceding, -1)
    nearer = source.orderBy("sink_priority", "distance_m", "to_station_id").rowsBetween(Window.unboundedPreceding, -1)

    def one_round(df: DataFrame) -> DataFrame:
        room = F.greatest(F.lit(0), F.col("open") - F.coalesce(F.sum("move").over(above), F.lit(0)))
        unsettled = F.coalesce(F.max(~F.col("settled")).over(above), F.lit(False))
        x = df.select(*keep, "move", room.alias("room"), unsettled.alias("unsettled"))
        left = F.greatest(F.lit(0), F.col("available") - F.coalesce(F.sum("room").over(nearer), F.lit(0)))
        return x.select(
            *keep, F.col("move").alias("prev_move"), F.least("room", left).cast("int").alias("move"),
            (~F.max("unsettled").over(source)).alias("settled"),
        )

    def moves(df: DataFrame) -> DataFrame:
        return df.where("move > 0").select(
            *by, "from_station_id", "to_station_id", F.col("move").alias("bikes_to_move"), "distance_m",
            F.col("sink_priority").alias("priority"),
        )

    found = moves(e)
    done = 0
    while True:
        state = e.agg(F.count("*").alias("pairs"), F.count_if(F.col("move") != F.col("prev_move")).alias("changed")).first()
        log.info("greedy allocation: %s pairs open after %s rounds", state.pairs, done)
        if not state.changed:
            return found.unionByName(moves(e))
        if max_rounds is not None and done > max_rounds:
            raise RuntimeError(f"greedy allocation did not converge in {done} rounds")
        if done:
            found = found.unionByName(moves(e.where("settled")))
            sent = F.coalesce(F.sum(F.when(F.col("settled"), F.col("move"))).over(sink), F.lit(0))
            e = e.withColumn("open", F.col("open") - sent).where("NOT settled AND open > 0")
        for _ in range(rounds_per_job):
            e = one_round(e)
        done += rounds_per_job
        e = cut_lineage(e)


def nearest_source_suggestions(pairs: DataFrame, sinks: DataFrame) -> DataFrame:
    """For each empty_soon sink, its best source in range with qty and a reason."""
    empty = sinks.where(F.col("risk_status") == "empty_soon").select(F.col("station_id").alias("to_station_id"))
    p = pairs.join(empty, "to_station_id", "left_semi")
    best = p.groupBy("to_station_id").agg(
        F.min(F.struct("source_priority", "distance_m", "from_station_id", "move_count")).alias("b")
    )
    return best.select(
        "to_station_id",
        F.col("b.from_station_id").alias("from_station_id"),
        F.col("b.move_count").cast("int").alias("qty"),
        F.col("b.distance_m").alias("distance_m"),
        F.format_string(
            "%s forecast empty_soon; move %d bikes from %s (%.0f m away)",
            F.col("to_station_id"), F.col("b.move_count"), F.col("b.from_station_id"), F.col("b.distance_m"),
        ).alias("reason"),
    )
