"""Operators on small hand-built tables (ids and values made up for the tests)."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from velocast.operators import demand, forecast, matching, models, trips
from velocast.operators.ranking import with_row_number

T0 = dt.datetime(2025, 5, 5, 8, 0)
TRIP_SCHEMA = (
    "ride_id string, start_station_id string, end_station_id string, started_at timestamp_ntz, "
    "ended_at timestamp_ntz"
)


def test_profile_divides_by_nonzero_sides(spark):
    rows = [(f"d{i}", "A", "Z", T0, T0 + dt.timedelta(hours=5)) for i in range(3)]
    rows += [(f"e{i}", "B", "Z", T0, T0 + dt.timedelta(hours=5)) for i in range(3)]
    rows += [("f0", "Y", "B", T0 - dt.timedelta(hours=2), T0 + dt.timedelta(minutes=1))]
    trips = spark.createDataFrame(rows, TRIP_SCHEMA)
    p = demand.demand_profile(trips).where(F.col("station_id").isin("A", "B"))
    got = {r["station_id"]: (r["avg_arrivals_15m"], r["avg_departures_15m"], r["avg_net_flow_15m"]) for r in p.collect()}
    assert got == {"A": (0.0, 3.0, -3.0), "B": (0.5, 1.5, -1.0)}


def _points(spark, rows):
    return spark.createDataFrame(rows, "station_id string, current_bikes int, capacity int, f double")


def test_prediction_rounding_clamping_and_risk(spark):
    pts = _points(spark, [
        ("s6a", 5, 2, 0.0), ("s6b", 2, 4, 0.0), ("s7", 2, 20, 0.5), ("s8", None, 20, 1.0),
        ("g4a", 10, 20, -5.0), ("g4b", 18, 20, 3.0), ("neg", 1, 20, -2.5), ("nocap", 40, None, 0.0),
    ])
    got = {r["station_id"]: (r["predicted_bikes_15m"], r["risk_status"])
           for r in forecast.predict(pts, flow_col="f").collect()}
    assert got == {
        "s6a": (2, "full_soon"), "s6b": (2, "empty_soon"), "s7": (3, "balanced"), "s8": (20, "balanced"),
        "g4a": (5, "balanced"), "g4b": (20, "full_soon"), "neg": (0, "empty_soon"), "nocap": (40, "balanced"),
    }


def test_global_row_numbers_follow_the_order(spark):
    vals = [(random.Random(3).randint(0, 50), i) for i in range(500)]
    df = spark.createDataFrame(vals, "k int, i int").repartition(7)
    got = [(r["k"], r["i"], r["n"]) for r in with_row_number(df, [F.col("k"), F.col("i")], "n", 5).orderBy("n").collect()]
    want = [(k, i, n + 1) for n, (k, i) in enumerate(sorted(vals))]
    assert got == want


def test_nearest_search_equals_brute_force(spark):
    rnd = random.Random(11)
    qs = [(f"q{i}", 40 + rnd.random() * 0.3, -80 + rnd.random() * 0.3) for i in range(60)]
    ts = [(f"t{i}", 40 + rnd.random() * 0.3, -80 + rnd.random() * 0.3) for i in range(25)]
    ts += [("t_dup", ts[0][1], ts[0][2])]
    q = spark.createDataFrame(qs, "q_id string, q_lat double, q_lon double")
    t = spark.createDataFrame(ts, "t_id string, t_lat double, t_lon double")
    got = {r["q_id"]: r["t_id"] for r in matching.nearest_by_planar(q, t).collect()}
    want = {}
    for qid, qa, qo in qs:
        want[qid] = min(ts, key=lambda x: (((x[1] - qa) ** 2 + (x[2] - qo) ** 2) ** 0.5, x[0]))[0]
    assert got == want


def _layout(kind):
    """Sources and sinks in one of three layouts over a city."""
    rnd = random.Random(5)
    n = 400
    if kind == "rim":
        turn = [rnd.random() * 6.283 for _ in range(n)]
        qs = [(40 + 0.2 * math.sin(a), -80 + 0.2 * math.cos(a)) for a in turn]
        ts = [(40 + rnd.gauss(0, 0.01), -80 + rnd.gauss(0, 0.01)) for _ in range(n)]
    else:
        qs, ts = ([(40 + rnd.random() * 0.3, -80 + rnd.random() * 0.3) for _ in range(n)] for _ in range(2))
        if kind == "far station":
            ts[0] = (0.0, 0.0)
    return [(f"q{i}", *p) for i, p in enumerate(qs)], [(f"t{i}", *p) for i, p in enumerate(ts)]


@pytest.mark.parametrize("kind", ["uniform", "far station", "rim"])
def test_nearest_search_looks_at_few_targets_in_any_layout(spark, kind):
    qs, ts = _layout(kind)
    q = spark.createDataFrame(qs, "q_id string, q_lat double, q_lon double")
    t = spark.createDataFrame(ts, "t_id string, t_lat double, t_lon double")
    near = matching.near_by_planar(q, t)
    assert near.count() <= 64 * len(qs)
    got = {r["q_id"]: r["t_id"] for r in matching.nearest_by_planar(q, t).collect()}
    assert got == {
        qid: min(ts, key=lambda x: (((x[1] - qa) ** 2 + (x[2] - qo) ** 2) ** 0.5, x[0]))[0] for qid, qa, qo in qs
    }


def test_nearest_search_without_targets_is_empty(spark):
    q = spark.createDataFrame([("q", 1.0, 2.0)], "q_id string, q_lat double, q_lon double")
    assert matching.nearest_by_planar(q, spark.createDataFrame([], "t_id string, t_lat double, t_lon double")).count() == 0


def test_distance_limit_turns_to_the_next_priority(spark):
    sources = spark.createDataFrame(
        [("a", 0.0, 0.0, 5), ("b", 0.0, 9.0, 5), ("c", 50.0, 50.0, 5)], "station_id string, lat double, lon double, available int"
    )
    sinks = spark.createDataFrame(
        [("x", 0.0, 10.0, 3, 1), ("y", 0.0, 1.0, 4, 2)], "station_id string, lat double, lon double, needed int, priority int"
    )

    def pairs(limit):
        return {(r["from_station_id"], r["to_station_id"]) for r in matching.nearest_sink_jobs(sources, sinks, limit).collect()}

    assert pairs(None) == {("a", "x"), ("b", "x"), ("c", "x")}
    assert pairs(2.0) == {("a", "y"), ("b", "x")}


def test_new_rides_are_sought_without_moving_the_stored_ones(spark):
    stored = spark.range(1000).select(F.col("id").cast("string").alias("ride_id"))
    new = spark.createDataFrame([("7",), ("x",)], "ride_id string")
    left = trips.not_stored(new, stored, ["ride_id"])
    assert [r["ride_id"] for r in left.collect()] == ["x"]
    plan = left._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("BroadcastHashJoin") == 2 and "SortMergeJoin" not in plan


def test_previous_observation_is_found_at_any_age(spark):
    rnd = random.Random(2)
    start = dt.datetime(2025, 1, 1)
    rows = [
        (i, f"s{i % 3}", start + dt.timedelta(minutes=rnd.choice([rnd.randint(0, 60), rnd.randint(0, 9000)])), i)
        for i in range(200)
    ]
    obs = spark.createDataFrame(rows, "id long, station_id string, last_reported timestamp_ntz, num_bikes_available int")
    got = {r["o_id"]: (r["prev_at"], r["prev_bikes"]) for r in models.previous_observation(obs).collect()}
    want = {}
    for i, station, at, _ in rows:
        earlier = [(t, j) for j, s, t, _ in rows if s == station and t < at]
        if earlier:
            want[i] = max(earlier)
    assert got == want


def _sequential_greedy(pairs):
    srcs = {}
    for p in pairs:
        srcs[p["from_station_id"]] = (p["source_priority"], -p["available"], p["from_station_id"], p["available"])
    need = {p["to_station_id"]: p["needed"] for p in pairs}
    out = {}
    for s in sorted(srcs.values()):
        left = s[3]
        edges = sorted((p for p in pairs if p["from_station_id"] == s[2]),
                       key=lambda p: (p["sink_priority"], p["distance_m"], p["to_station_id"]))
        for e in edges:
            mv = min(left, need[e["to_station_id"]])
            if mv > 0:
                out[(s[2], e["to_station_id"])] = mv
                left -= mv
                need[e["to_station_id"]] -= mv
    return out


def test_greedy_allocation_equals_sequential_loop(spark):
    rnd = random.Random(5)
    pairs = []
    avail = {f"s{i}": rnd.randint(1, 9) for i in range(12)}
    prio_s = {k: rnd.randint(1, 2) for k in avail}
    need = {f"k{i}": rnd.randint(1, 9) for i in range(10)}
    prio_k = {k: rnd.randint(1, 2) for k in need}
    for s in avail:
        for k in need:
            if rnd.random() < 0.5:
                pairs.append(dict(from_station_id=s, to_station_id=k, distance_m=float(rnd.randint(1, 5000)),
                                  source_priority=prio_s[s], sink_priority=prio_k[k], available=avail[s],
                                  needed=need[k], move_count=min(avail[s], need[k]),
                                  sink_capacity=40, sink_predicted=0))
    df = spark.createDataFrame(pairs)
    got = {(r["from_station_id"], r["to_station_id"]): r["bikes_to_move"]
           for r in matching.greedy_allocation(df).collect()}
    assert got == _sequential_greedy(pairs)


def test_radius_pairs_equal_filtered_cross_product(spark):
    rnd = random.Random(2)
    base = [(f"a{i}", 40.4 + rnd.random() * 0.2, -80 + rnd.random() * 0.2) for i in range(30)]
    src = spark.createDataFrame([(i, la, lo, 3, 1) for i, la, lo in base[:15]],
                                "station_id string, lat double, lon double, available int, priority int")
    snk = spark.createDataFrame([(i, la, lo, 2, 2, 20, 4) for i, la, lo in base[15:]],
                                "station_id string, lat double, lon double, needed int, priority int, "
                                "capacity int, predicted_bikes_15m int")
    got = {(r["from_station_id"], r["to_station_id"]) for r in matching.radius_pairs(src, snk, 5000).collect()}
    import math

    def hav(a, b):
        p1, p2 = math.radians(a[1]), math.radians(b[1])
        h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(b[2] - a[2]) / 2) ** 2
        return 2 * 6371000 * math.asin(math.sqrt(h))

    want = {(a[0], b[0]) for a in base[:15] for b in base[15:] if hav(a, b) <= 5000}
    assert got == want and len(want) > 0


def test_greedy_allocation_on_real_tables_equals_sequential_loop(spark):
    import os

    from velocast.plans import forecasting
    from velocast.plans.common import open_tables

    for folder in ("sf0.01", "odd"):
        d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
        t = open_tables(spark, d)
        _, sources, sinks = forecasting._roles(t)
        pairs = matching.radius_pairs(sources, sinks, 5000.0)
        rows = [r.asDict() for r in pairs.collect()]
        got = {(r["from_station_id"], r["to_station_id"]): r["bikes_to_move"]
               for r in matching.greedy_allocation(pairs).collect()}
        assert got == _sequential_greedy(rows)
        jobs = {(r["from_station_id"], r["to_station_id"]): r["bikes_to_move"]
                for r in forecasting.greedy_allocation(spark, d).collect()}
        assert jobs == got


def test_recent_status_for_one_station(spark):
    from velocast.operators import status

    st = spark.createDataFrame([("A", "Alder"), ("B", "Birch")], "station_id string, station_name string")
    obs = spark.createDataFrame(
        [(1, "A", 3, 2, T0), (2, "B", 4, 1, T0), (3, "A", 5, 0, T0 + dt.timedelta(minutes=5)), (4, "Z", 1, 1, T0)],
        "id long, station_id string, num_bikes_available int, num_docks_available int, last_reported timestamp_ntz",
    )
    assert [r["id"] for r in status.recent_status(st, obs, n=10, station_id="A").collect()] == [3, 1]
    assert [r["id"] for r in status.recent_status(st, obs, n=2).collect()] == [3, 2]
