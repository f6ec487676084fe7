"""Planning operators against plain loops over made-up rows."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import pytest
from velocast.operators.backtests import threshold_scores
from velocast.operators.levels import start_of_day_levels
from velocast.operators.lost_demand import unmet_demand
from velocast.operators.recovery import recover_rejected_trips, with_nearest_station
from velocast.operators.relocations import bike_relocations

SUNDAY = dt.datetime(2025, 5, 4)
PROFILE = "station_id string, day_of_week int, hour_of_day int, quarter_hour int, avg_arrivals_15m double, " \
    "avg_departures_15m double, avg_net_flow_15m double"


def test_unmet_demand_equals_a_loop_over_minutes(spark):
    rng = random.Random(1)
    reports = [
        (i, rng.choice("AB"), rng.choice([-1, 0, 0, 3]), rng.choice([None, 0, 0, 5]), SUNDAY + dt.timedelta(minutes=rng.randrange(600)))
        for i in range(150)
    ]
    reports.append((900, "quiet", 5, 5, SUNDAY))
    usual = {(s, m // 60, m % 60 // 15): (rng.random(), rng.random()) for s in "AB" for m in range(0, 480, 15)}
    held = {}
    for i, station, bikes, docks, at in sorted(reports):
        held[station, at] = bikes, docks
    want = defaultdict(lambda: [0.0] * 5)
    for station, at in held:
        for minute in range(15):
            now = at + dt.timedelta(minutes=minute)
            if minute and (station, now) in held:
                break
            bikes, docks = held[station, at]
            arrivals, departures = usual.get((station, now.hour, now.minute // 15), (0, 0))
            empty, full = bikes <= 0, docks == 0
            for k, v in enumerate([1, empty, full, empty * departures / 15, full * arrivals / 15]):
                want[station][k] += v
    profile = spark.createDataFrame([(s, 0, h, q, a, d, a - d) for (s, h, q), (a, d) in usual.items()], PROFILE)
    status = spark.createDataFrame(
        reports, "id long, station_id string, num_bikes_available int, num_docks_available int, last_reported timestamp_ntz"
    )
    got = {r.station_id: list(r[1:]) for r in unmet_demand(status, profile).collect()}
    assert got.keys() == want.keys()
    for station, values in want.items():
        assert got[station] == pytest.approx(values)


def test_start_levels_keep_the_day_within_the_docks(spark):
    flows = [("A", 0, 7, 0, -4.0), ("A", 0, 6, 3, 1.0), ("A", 0, 18, 2, 9.0), ("B", 3, 0, 0, -30.0), ("gone", 1, 1, 1, 5.0)]
    profile = spark.createDataFrame([(s, d, h, q, 0.0, 0.0, f) for s, d, h, q, f in flows], PROFILE)
    station = spark.createDataFrame([("A", 20), ("B", 10), ("none", 0)], "station_id string, capacity int")
    got = {(r[0], r[1]): tuple(r[2:]) for r in start_of_day_levels(station, profile).collect()}
    assert len(got) == 14
    assert got["A", 0] == (-3.0, 6.0, 8.5)
    assert got["A", 1] == (0.0, 0.0, 10.0)
    assert got["B", 3] == (-30.0, 0.0, 10.0)


def _relocations(trips):
    by_bike = defaultdict(list)
    for ride, start, end, a, b, bike in trips:
        if bike is not None and a is not None:
            by_bike[bike].append((a, ride, start, end, b))
    found = defaultdict(list)
    for bike, rides in by_bike.items():
        rides.sort(key=lambda r: r[:2])
        for (_, _, _, end, b), (a, _, start, _, _) in zip(rides, rides[1:]):
            if end is not None and start is not None and end != start and b is not None and b <= a:
                found[end, start].append((bike, (a - b).total_seconds() / 3600))
    return {pair: (len(m), len({b for b, _ in m}), pytest.approx(sum(h for _, h in m) / len(m))) for pair, m in found.items()}


@pytest.mark.parametrize("partitions", [1, 7, 40])
def test_relocations_do_not_depend_on_partitions(spark, partitions):
    rng = random.Random(3)

    def at():
        return rng.choice([None, *[SUNDAY + dt.timedelta(minutes=rng.randrange(3000)) for _ in range(9)]])

    # One bike makes half of all trips.
    trips = [
        (f"r{i:03}", rng.choice(["A", "B", "a ", None]), rng.choice(["A", "B", "a "]), at(), at(), rng.choice(["x", "x", "y", "z", None]))
        for i in range(400)
    ]
    df = spark.createDataFrame(
        trips, "ride_id string, start_station_id string, end_station_id string, started_at timestamp_ntz, ended_at timestamp_ntz, bike_id string"
    )
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        got = {(r[0], r[1]): tuple(r[2:]) for r in bike_relocations(df).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert got == _relocations(trips)
    assert bike_relocations(df.limit(0)).count() == 0


def test_thresholds_equal_separate_filters(spark):
    rng = random.Random(5)
    rows = [(rng.randrange(-4, 25), rng.choice([None, 15, 20]), rng.randrange(-1, 4), rng.choice([None, 0, 2])) for _ in range(300)]
    pairs = spark.createDataFrame(rows, "raw int, capacity int, next_bikes int, next_docks int")
    for data in (rows, []):
        got = {(r.risk, r.threshold): tuple(r[2:]) for r in threshold_scores(pairs if data else pairs.limit(0), 10).collect()}
        assert len(got) == 22
        for t in range(11):
            judged = {
                "empty_soon": [(raw <= t, bikes <= 0) for raw, _, bikes, _ in data],
                "full_soon": [(cap is not None and raw >= cap - t, docks == 0) for raw, cap, _, docks in data],
            }
            for risk, x in judged.items():
                warned, events, hits = sum(w for w, _ in x), sum(e for _, e in x), sum(w and e for w, e in x)
                want = len(x), warned, events, hits, hits / warned if warned else None, hits / events if events else None
                assert got[risk, t] == want


def _metres(a, b):
    p, q = math.radians(a[0]), math.radians(b[0])
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * 6_371_000 * math.asin(min(1, math.sqrt(h)))


def test_nearest_station_equals_trying_all(spark):
    rng = random.Random(7)
    centres = [(40.44, -79.99), (0.0, 179.9999), (0.0, -179.9999), (89.9999, 10.0)]

    def near():
        lat, lon = rng.choice(centres)
        return lat + rng.uniform(-1, 1) * 0.006 * (lat < 89), lon + rng.uniform(-1, 1) * 0.006 * (abs(lon) < 179)

    stations = {f"s{i:02}": near() for i in range(60)}
    stations |= {"twin-b": stations["s00"], "twin-a": stations["s00"], "lost": (None, None)}
    points = [near() for _ in range(500)] + [stations["s00"], (None, 1.0), (float("nan"), 1.0), (0.0, 0.0)]
    df = spark.createDataFrame([(i, *p) for i, p in enumerate(points)], "i int, la double, lo double")
    station = spark.createDataFrame([(s, *p) for s, p in stations.items()], "station_id string, lat double, lon double")
    got = {r.i: r.near for r in with_nearest_station(df, station, "la", "lo", 250.0, "near").collect()}
    for i, p in enumerate(points):
        reach = [] if p[0] is None or math.isnan(p[0]) else sorted((_metres(p, q), s) for s, q in stations.items() if q[0] is not None)
        assert got[i] == (reach[0][1] if reach and reach[0][0] <= 250 else None), (i, p)
    assert got[500] == "s00"


def test_recovered_rides_and_rows_still_rejected(spark):
    station = spark.createDataFrame([("A", 40.0, -80.0), ("B", 40.1, -80.0)], "station_id string, lat double, lon double")
    a, b, far = (40.0005, -80.0), (40.1, -80.0005), (41.0, -80.0)
    rows = [
        (1, "both", None, None, a, b), (2, "start", None, "X", a, far), (3, "far", None, "B", far, b), (4, None, None, "B", a, b),
        (5, "whole", "A", "B", a, b), (6, "whole", None, "B", b, b), (7, "stored", None, "B", a, b), (8, "both", "X", None, a, b),
        (9, "no point", "A", None, a, (None, -80.0)),
    ]
    resolved = spark.createDataFrame(
        [("f", n, ride, s, e, None, None, "classic_bike", "member", None, None, *p, *q) for n, ride, s, e, p, q in rows],
        "source_file string, line_no long, ride_id string, start_station_id string, end_station_id string, started_at timestamp_ntz, "
        "ended_at timestamp_ntz, rideable_type string, member_casual string, start_station_name string, end_station_name string, "
        "start_lat double, start_lng double, end_lat double, end_lng double",
    )
    stored = spark.createDataFrame([("stored",)], "ride_id string")
    rides, rejected = recover_rejected_trips(resolved, stored, station)
    got = {(r.ride_id, r.start_station_id, r.end_station_id, r.start_recovered, r.end_recovered) for r in rides.collect()}
    assert got == {("both", "A", "B", True, True), ("start", "A", "X", True, False)}
    assert {(r.line_no, r.reason) for r in rejected.collect()} == {
        (3, "missing start station id"), (4, "missing ride_id"), (9, "missing end station id")
    }
