"""Task workflow against a plain sequential loop over the sf0.01 tables."""

from __future__ import annotations

import heapq

import pandas as pd

from pyspark.sql import functions as F

from velocast.plans import workflow
from velocast.sources.tables import Tables


def _sequential(sugg: pd.DataFrame, tasks: pd.DataFrame, reqs: pd.DataFrame) -> dict:
    present = {int(r.id): r for r in sugg.itertuples()}
    state = {int(r.id): dict(status=r.status, worker=r.worker_id, created=r.created_at) for r in tasks.itertuples()}
    next_id = int(tasks["id"].max())
    for r in reqs.sort_values(["requested_at", "request_id"]).itertuples():
        if r.action == "approve":
            tid = None if pd.isna(r.target_id) else int(r.target_id)
            if tid in present:
                next_id += 1
                state[next_id] = dict(status="ready", worker=None, created=r.requested_at)
                del present[tid]
        elif r.action == "dispatch":
            ready = [(v["created"], k) for k, v in state.items() if v["status"] == "ready"]
            if ready:
                _, k = heapq.nsmallest(1, ready)[0]
                state[k]["status"], state[k]["worker"] = "assigned", r.worker_id
        elif r.action == "complete":
            tid = None if pd.isna(r.target_id) else int(r.target_id)
            if tid in state:
                state[tid]["status"] = "completed"
    return {k: (v["status"], v["worker"]) for k, v in state.items()}


def test_apply_task_requests_equals_sequential_loop(spark, sf001):
    import os

    for d in (sf001, os.path.join(os.path.dirname(sf001), "odd")):
        t = Tables(spark, d)
        want = _sequential(t.suggestions.toPandas(), t.tasks.toPandas(), t.task_requests.toPandas())
        got = {r["id"]: (r["status"], r["worker_id"]) for r in workflow.apply_task_requests(spark, d).collect()}
        assert got == want


def test_apply_task_requests_in_small_chunks(spark, sf001):
    from velocast.operators import tasks as ops

    t = Tables(spark, sf001)
    want = _sequential(t.suggestions.toPandas(), t.tasks.toPandas(), t.task_requests.toPandas())
    _, after, _ = ops.apply_task_requests(t.suggestions, t.tasks, t.task_requests, chunk=97)
    got = {r["id"]: (r["status"], r["worker_id"]) for r in after.collect()}
    assert got == want


def test_approve_twice_finds_nothing(spark, sf001):
    out = workflow.approve_suggestions(spark, sf001).toPandas()
    approved = out[out.outcome == "approved"]
    assert approved.suggestion_id.is_unique
    assert approved.task_id.is_unique


def test_no_task_dispatched_twice(spark, sf001):
    for job in (workflow.dispatch_fifo, workflow.dispatch_priority):
        out = job(spark, sf001).toPandas()
        ids = out.task_id.dropna()
        assert ids.is_unique


def test_station_suggestion_approval_equals_plain_loop(spark, sf001, store):
    t = Tables(spark, sf001)
    sugg = t.suggestions.toPandas()
    reqs = t.task_requests.toPandas()
    pending = {r.id: r for r in sugg.itertuples() if r.status == "pending" and r.qty > 0}
    number = t.tasks.toPandas().id.max()
    want = []
    for q in reqs[reqs.action == "approve"].sort_values(["requested_at", "request_id"]).itertuples():
        r = pending.pop(q.target_id, None)
        if r is not None:
            number += 1
            station = (r.to_station_id, "ADD_BIKES") if r.to_station_id is not None else (r.from_station_id, "REMOVE_BIKES")
            want.append((number, r.id, *station, r.qty, "ready", q.requested_at))
    got = workflow.approve_station_suggestions(spark, sf001, store)
    assert got.columns == ["task_id", "suggestion_id", "station_id", "task_type", "bikes_count", "status", "approved_at"]
    assert sorted(map(tuple, got.collect())) == want
    approved = store.read("suggestions").where("status = 'approved'").join(got.select("suggestion_id", "approved_at"), "approved_at")
    assert approved.where("id = suggestion_id").count() == len(want)
    assert store.read("suggestions").count() == len(sugg)
    assert store.read("tasks").where("status = 'ready'").join(got.select("task_id"), F.col("id") == F.col("task_id")).count() == len(want)
    # The next run works on what this one stored, and finds nothing left to approve.
    assert workflow.approve_station_suggestions(spark, sf001, store).count() == 0


def test_task_metrics_by_station_and_hour(spark, sf001):
    from velocast.operators import tasks as ops

    t = Tables(spark, sf001).tasks
    total = t.count()
    for by in ("station", "hour"):
        m = ops.task_metrics(t, by)
        assert m.agg({"tasks": "sum"}).first()[0] == total


def test_dedup_appends_new_pending_suggestions(spark, sf001, store):
    added = workflow.suggestion_dedup(spark, sf001, store).count()
    after = store.read("suggestions")
    before = Tables(spark, sf001).suggestions
    assert after.count() == before.count() + added
    new = after.join(before.select("id"), "id", "left_anti")
    assert new.where("status = 'pending'").count() == added
    assert after.select("id").distinct().count() == after.count()


def test_violating_rows_are_quarantined_per_table(spark, sf001, store):
    from velocast.plans import reporting

    v = reporting.constraint_violations(spark, sf001, store).toPandas()
    for table in ("station", "station_status", "trip_history", "tasks"):
        q = store.read(f"quarantine_{table}")
        assert q.count() == v[v.table_name == table].row_key.nunique()
