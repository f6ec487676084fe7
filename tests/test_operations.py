"""The chain from the live feed to moved bikes, against plain loops over the same tables."""

from __future__ import annotations

import pytest

from tests.test_settings import _sequential
from velocast.functions.time import AS_OF
from velocast.operators import forecast, matching
from velocast.plans import operations, workflow
from velocast.plans.profile import demand_profile
from velocast.sources.tables import Tables


def _refreshed(t):
    """Inventory rows after the feed, by a loop over all entries."""
    docks = {r.station_id: r.capacity for r in t.station.collect()}
    rows = {r.station_id: [r.current_bikes, r.capacity, r.last_reported] for r in t.station_inventory.collect()}
    newest = {}
    for snap in t.status_feed.collect():
        for e in snap.data.stations or []:
            if e.station_id in docks and e.num_bikes_available is not None and e.last_reported:
                newest[e.station_id] = max(newest.get(e.station_id, (0,)), (e.last_reported, snap.snapshot_id, e.num_bikes_available))
    for station, (at, _, bikes) in newest.items():
        seconds = (rows[station][2] - AS_OF.replace(year=1970, month=1, day=1)).total_seconds() if station in rows and rows[station][2] else -1
        if at > seconds:
            rows[station] = [bikes, rows[station][1] if station in rows else docks[station], at]
    return rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_live_cycle_equals_plain_loops(spark, sf001, store, folder):
    tables_dir = sf001.replace("sf0.01", folder)
    t = Tables(spark, tables_dir)
    got = operations.live_rebalance_cycle(spark, tables_dir, store).collect()
    inventory = store.read("station_inventory")
    assert {r.station_id: (r.current_bikes, r.capacity) for r in inventory.collect()} == {s: tuple(v[:2]) for s, v in _refreshed(t).items()}
    f = forecast.run_forecast(inventory, t.station, demand_profile(t))
    here = f.join(t.station.where("lat IS NOT NULL").select("station_id", "lat", "lon"), "station_id")
    sources, sinks = matching.split_roles(here.join(inventory.select("station_id", "capacity"), "station_id"))
    edges = matching.radius_pairs(sources, sinks, 5000.0).select(
        "from_station_id", "to_station_id", "distance_m", "source_priority", "sink_priority", "available", "needed", "sink_capacity",
        "sink_predicted",
    ).collect()
    busy = {(r.from_station_id, r.to_station_id) for r in t.suggestions.where("status = 'pending'").collect()}
    busy |= {(r.from_station_id, r.to_station_id) for r in t.tasks.where("status IN ('ready', 'assigned')").collect()}
    want = sorted((*pair, n) for pair, n in _sequential(edges).items() if pair not in busy)
    last = max(r.id for r in t.suggestions.collect())
    assert sorted(map(tuple, got)) == [(last + i, *move, AS_OF) for i, move in enumerate(want, start=1)]
    # The suggestions are now open, so the same snapshots add nothing.
    assert operations.live_rebalance_cycle(spark, tables_dir, store).count() == 0


def test_chain_equals_plain_loop_and_applies_requests_once(spark, sf0001, store):
    t = Tables(spark, sf0001)
    moves = sorted(map(tuple, operations.live_rebalance_cycle(spark, sf0001).collect()))
    got = {r.id: tuple(r)[1:] for r in operations.run_operations_chain(spark, sf0001, store).collect()}
    tasks = {r.id: [r.suggestion_id, r.from_station_id, r.to_station_id, r.qty, r.status, r.worker_id, r.created_at] for r in t.tasks.collect()}
    former = {i: v[4] for i, v in tasks.items()}
    for i, (suggestion, source, sink, qty, _) in enumerate(moves, start=max(tasks) + 1):
        tasks[i] = [suggestion, source, sink, qty, "ready", None, AS_OF]
    requests = sorted(t.task_requests.collect(), key=lambda r: (r.requested_at, r.request_id))
    ready = sorted((i for i, v in tasks.items() if v[4] == "ready"), key=lambda i: (tasks[i][6], i))
    for request, i in zip([r for r in requests if r.action == "dispatch"], ready):
        tasks[i][4:6] = ["assigned", request.worker_id]
    for request in requests:
        if request.action == "complete" and request.target_id in tasks:
            tasks[request.target_id][4] = "completed"
    assert got == {i: tuple(v[:6]) for i, v in tasks.items() if v[4] != former.get(i)}
    assert store.read("suggestions").count() == t.suggestions.count()
    outcomes = store.read("request_outcomes")
    assert outcomes.count() == sum(r.action != "approve" for r in requests)
    done = store.read("tasks").where("status = 'completed'").count()
    operations.run_operations_chain(spark, sf0001, store)
    assert store.read("request_outcomes").count() == outcomes.count()
    assert store.read("tasks").where("status = 'completed'").count() == done


def test_jobs_given_one_store_form_a_chain(spark, sf0001, store):
    """What one job approves the next one dispatches and the last one completes."""
    approved = {r.task_id for r in workflow.approve_suggestions(spark, sf0001, store).where("task_id IS NOT NULL").collect()}
    ready = {r.id for r in store.read("tasks").where("status = 'ready'").collect()}
    assert approved and approved <= ready
    assigned = {r.task_id for r in workflow.dispatch_fifo(spark, sf0001, store).where("outcome = 'assigned'").collect()}
    assert assigned <= ready
    workflow.complete_tasks(spark, sf0001, store)
    left = store.read("tasks")
    assert left.count() == Tables(spark, sf0001).tasks.count() + len(approved)
    assert not {r.id for r in left.where("status = 'ready'").collect()} & assigned
