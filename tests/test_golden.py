"""Worked examples with known answers (station states made up for the tests)."""

from __future__ import annotations

import datetime as dt

from velocast.operators import forecast, matching, reports, tasks
from velocast.plans.forecasting import jobs_from_forecasts

AT = dt.datetime(2025, 12, 4, 7, 45)
# Six stations: (id, bikes, capacity, predicted, lat, lon); all within a few kilometres.
SIX = [
    ("EM-C3", 22, 25, 22, 40.440, -79.990), ("BK-G10", 19, 24, 14, 40.445, -79.995),
    ("BK-E8", 16, 25, 16, 40.450, -79.985), ("BK-C6", 8, 20, 10, 40.435, -79.980),
    ("OK-A4", 5, 20, 4, 40.442, -80.000), ("OK-E3", 3, 18, 2, 40.438, -79.975),
]


def _six(spark):
    station = spark.createDataFrame(
        [(s, s.lower(), la, lo, c) for s, _, c, _, la, lo in SIX],
        "station_id string, station_name string, lat double, lon double, capacity int",
    )
    inventory = spark.createDataFrame(
        [(s, b, c, AT) for s, b, c, _, _, _ in SIX],
        "station_id string, current_bikes int, capacity int, last_reported timestamp_ntz",
    )
    # The profile's slot value is the flow that turns bikes into the recorded prediction.
    profile = spark.createDataFrame(
        [(s, 4, 7, 3, 0.0, 0.0, float(p - b)) for s, b, _, p, _, _ in SIX],
        "station_id string, day_of_week int, hour_of_day int, quarter_hour int, avg_arrivals_15m double, "
        "avg_departures_15m double, avg_net_flow_15m double",
    )
    return station, inventory, forecast.run_forecast(inventory, station, profile)


def test_six_station_forecasts_and_risk_summary(spark):
    _, inventory, f = _six(spark)
    got = {r["station_id"]: (r["predicted_bikes_15m"], r["risk_status"]) for r in f.collect()}
    assert got == {
        "EM-C3": (22, "full_soon"), "BK-G10": (14, "balanced"), "BK-E8": (16, "balanced"),
        "BK-C6": (10, "balanced"), "OK-A4": (4, "balanced"), "OK-E3": (2, "empty_soon"),
    }
    summary = [tuple(r) for r in reports.risk_summary(f, inventory).collect()]
    assert summary == [("empty_soon", 1, 18.0, 2.0), ("full_soon", 1, 25.0, 22.0), ("balanced", 4, 22.0, 11.0)]


def test_six_station_one_sink_jobs(spark):
    station, inventory, f = _six(spark)
    jobs = {(r["from_station_id"], r["to_station_id"]): r["bikes_to_move"]
            for r in jobs_from_forecasts(f, station, inventory).collect()}
    assert jobs == {("EM-C3", "OK-E3"): 7, ("BK-E8", "OK-E3"): 3, ("BK-G10", "OK-E3"): 2}


def test_six_station_budgeted_allocation(spark):
    station, inventory, f = _six(spark)
    snap = matching.forecast_snapshot(f, station, inventory)
    sources, sinks = matching.split_roles(snap)
    moves = {(r["from_station_id"], r["to_station_id"]): r["bikes_to_move"]
             for r in matching.greedy_allocation(matching.radius_pairs(sources, sinks, 5000.0)).collect()}
    assert moves == {("EM-C3", "OK-E3"): 7, ("EM-C3", "OK-A4"): 2, ("BK-E8", "OK-A4"): 3, ("BK-G10", "OK-A4"): 1}


def test_two_stations_two_kilometres_apart_make_one_move(spark):
    station = spark.createDataFrame(
        [("A", "a", 40.0, -80.0, 20), ("B", "b", 40.018, -80.0, 20)],
        "station_id string, station_name string, lat double, lon double, capacity int",
    )
    inventory = spark.createDataFrame([("A", 18, 20, AT), ("B", 2, 20, AT)],
                                      "station_id string, current_bikes int, capacity int, last_reported timestamp_ntz")
    f = spark.createDataFrame([("A", AT, 18, "full_soon"), ("B", AT, 2, "empty_soon")],
                              "station_id string, forecast_ts timestamp_ntz, predicted_bikes_15m int, risk_status string")
    snap = matching.forecast_snapshot(f, station, inventory)
    sources, sinks = matching.split_roles(snap)
    pairs = matching.radius_pairs(sources, sinks, 5000.0)
    d = pairs.first()["distance_m"]
    assert 1990 < d < 2010
    moves = [tuple(r)[:3] for r in matching.greedy_allocation(pairs).collect()]
    assert moves == [("A", "B", 8)]


def test_recent_trip_minutes_keep_fractions(spark):
    trips = spark.createDataFrame(
        [("r1", "A", "B", dt.datetime(2025, 6, 1, 23, 52, 34, 366000), dt.datetime(2025, 6, 1, 23, 55, 26, 695000),
          "classic_bike", "member"),
         ("r2", "A", "B", dt.datetime(2025, 6, 1, 23, 49, 34, 206000), dt.datetime(2025, 6, 1, 23, 51, 34, 107000),
          "classic_bike", "member")],
        "ride_id string, start_station_id string, end_station_id string, started_at timestamp_ntz, "
        "ended_at timestamp_ntz, rideable_type string, member_casual string",
    )
    got = {r["ride_id"]: round(r["duration_minutes"], 5) for r in reports.recent_trips(trips).collect()}
    assert got == {"r1": 2.87215, "r2": 1.99835}


TASK_SCHEMA = (
    "id long, suggestion_id long, from_station_id string, to_station_id string, qty int, reason string, "
    "priority string, status string, worker_id string, created_at timestamp_ntz, assigned_at timestamp_ntz, "
    "completed_at timestamp_ntz, notes string"
)
REQ_SCHEMA = "request_id long, action string, target_id long, worker_id string, requested_at timestamp_ntz"


def test_approve_dispatch_complete(spark):
    sugg = spark.createDataFrame(
        [(7, "100", "200", 5, "rebalance", None, "pending", AT, None)],
        "id long, from_station_id string, to_station_id string, qty int, reason string, priority string, "
        "status string, created_at timestamp_ntz, approved_at timestamp_ntz",
    )
    t0 = spark.createDataFrame([], TASK_SCHEMA)
    reqs = spark.createDataFrame([
        (1, "approve", 7, None, AT + dt.timedelta(minutes=1)),
        (2, "approve", 7, None, AT + dt.timedelta(minutes=2)),
        (3, "dispatch", None, "user_456", AT + dt.timedelta(minutes=3)),
        (4, "complete", 1, None, AT + dt.timedelta(minutes=4)),
    ], REQ_SCHEMA)
    outcomes, after, sugg_after = tasks.apply_task_requests(sugg, t0, reqs)
    assert sorted((r["request_id"], r["outcome"]) for r in outcomes.collect()) == [
        (1, "approved"), (2, "not_found"), (3, "assigned"), (4, "completed")]
    assert [(r["id"], r["status"], r["worker_id"], r["qty"]) for r in after.collect()] == [(1, "completed", "user_456", 5)]
    assert sugg_after.count() == 0


def test_priority_dispatch_takes_most_urgent(spark):
    rows = [(i, None, "a", "b", 1, None, p, "ready", None, AT + dt.timedelta(minutes=i), None, None, None)
            for i, p in enumerate(["low", "high", "critical", "medium", "high"], start=1)]
    t = spark.createDataFrame(rows, TASK_SCHEMA)
    reqs = spark.createDataFrame([(1, "dispatch", None, "w1", AT), (2, "dispatch", None, "w2", AT)], REQ_SCHEMA)
    out, _ = tasks.dispatch_priority(t, reqs)
    assert [(r["worker_id"], r["task_id"], r["priority"]) for r in out.orderBy("request_id").collect()] == [
        ("w1", 3, "critical"), ("w2", 2, "high")]
