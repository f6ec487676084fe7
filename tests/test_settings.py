"""Forecast and matching settings: compared together, and allocation rounds that shrink."""

from __future__ import annotations

import logging
import random
import re

from velocast.operators import forecast, matching
from velocast.plans import forecasting
from velocast.plans.common import open_tables
from velocast.plans.profile import demand_profile


def test_comparison_equals_separate_runs(spark, sf001):
    got = {tuple(r[:3]): tuple(r[3:]) for r in forecasting.rebalance_settings_comparison(spark, sf001).collect()}
    assert len(got) == 27
    t = open_tables(spark, sf001)
    for empty, full, metres in ((2, 3, 5000), (4, 6, 1000), (1, 1, 2500)):
        f = forecast.run_forecast(t.station_inventory, t.station, demand_profile(t), empty, full).cache()
        sources, sinks = matching.split_roles(matching.forecast_snapshot(f, t.station, t.station_inventory))
        moves = matching.greedy_allocation(matching.radius_pairs(sources, sinks, metres)).collect()
        urgent = {r.station_id for r in sinks.where("risk_status = 'empty_soon'").collect()}
        labels = [r.risk_status for r in f.collect()]
        want = (
            labels.count("empty_soon"), labels.count("full_soon"), len(moves), sum(m.bikes_to_move for m in moves),
            round(sum(m.bikes_to_move * m.distance_m for m in moves) / 1000, 6), len(urgent - {m.to_station_id for m in moves}),
        )
        found = got[empty, full, metres]
        assert (*found[:4], round(found[4], 6), found[5]) == want


def _sequential(edges):
    left, need, moves = {}, {}, {}
    for source, sink, metres, sp, kp, available, needed, capacity, predicted in sorted(
        edges, key=lambda e: (e[3], -e[5], e[0], e[4], e[2], e[1])
    ):
        left.setdefault(source, available)
        need.setdefault(sink, min(needed, capacity - predicted))
        n = min(left[source], need[sink])
        if n > 0:
            moves[source, sink] = n
            left[source] -= n
            need[sink] -= n
    return moves


def test_settled_pairs_drop_out_of_later_rounds(spark, caplog):
    """A long chain: each source competes with the next one, so rounds are many."""
    rng = random.Random(2)
    edges = []
    for i in range(40):
        source = (f"s{i:02}", 1, 60 - i)
        for k in (i, i + 1, i + 2):
            edges.append((source[0], f"k{k:02}", rng.random() * 900, source[1], 1 + k % 2, source[2], 30 + k, 90, 10 + k % 7))
    pairs = spark.createDataFrame(
        edges, "from_station_id string, to_station_id string, distance_m double, source_priority int, sink_priority int, "
        "available int, needed int, sink_capacity int, sink_predicted int"
    )
    with caplog.at_level(logging.INFO, logger="velocast"):
        got = {(r.from_station_id, r.to_station_id): r.bikes_to_move for r in matching.greedy_allocation(pairs, rounds_per_job=1).collect()}
    assert got == _sequential(edges)
    open_pairs = [int(n) for n in re.findall(r"allocation: (\d+) pairs", caplog.text)]
    assert open_pairs[-1] < open_pairs[0] and open_pairs == sorted(open_pairs, reverse=True)


def test_allocation_in_a_dense_city_looks_at_few_pairs(spark, caplog):
    """All stations are in range of each other; moves equal the sequential loop's over all pairs, group by group."""
    rng = random.Random(4)

    def stations(kind: str) -> list[tuple]:
        return [
            (g, f"{kind}{i:03}", 40.4 + rng.random() * 0.02, -80 + rng.random() * 0.02, rng.randint(1, 9), rng.randint(1, 2), 20, rng.randint(5, 18))
            for g in (1, 2) for i in range(250)
        ]

    columns = "g int, station_id string, lat double, lon double, {} int, priority int, capacity int, predicted_bikes_15m int"
    sources = spark.createDataFrame(stations("s"), columns.format("available"))
    sinks = spark.createDataFrame(stations("k"), columns.format("needed"))
    with caplog.at_level(logging.INFO, logger="velocast"):
        moves = matching.allocate_within(sources, sinks, 5000.0, by=["g"]).collect()
    edges = matching.radius_pairs(sources, sinks, 5000.0, by=["g"]).select(
        "g", "from_station_id", "to_station_id", "distance_m", "source_priority", "sink_priority", "available", "needed",
        "sink_capacity", "sink_predicted",
    ).collect()
    assert len(edges) == 2 * 250 * 250
    for g in (1, 2):
        got = {(m.from_station_id, m.to_station_id): m.bikes_to_move for m in moves if m.g == g}
        assert got == _sequential([tuple(e)[1:] for e in edges if e.g == g])
    seen = [int(n) for n in re.findall(r"allocation: (\d+) pairs", caplog.text)]
    assert max(seen) <= matching.PAIRS_PER_SOURCE * 500
