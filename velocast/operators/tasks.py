"""Suggestion approval, task dispatch and completion, applied to request tables.

A request table holds one row per workflow call. Each step returns the
outcome per request and the next state of the tables. Ordering ("the i-th
dispatch gets the i-th ready task") uses distributed global row numbers, so
no step funnels the tables through one task.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velocast.functions.text import strip_ws
from velocast.functions.time import ts_lit
from velocast.operators.ranking import with_row_number
from velocast.sources.store import cut_lineage, reuse

TASK_COLUMNS = [
    "id", "suggestion_id", "from_station_id", "to_station_id", "qty", "reason", "priority",
    "status", "worker_id", "created_at", "assigned_at", "completed_at", "notes",
]
# The pandas step below runs on executors; shipping it by value means
# executors need only pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Urgency of task priorities, most urgent first; anything else ranks last.
PRIORITY_ORDER = ["critical", "high", "medium", "low"]


def _ordered(requests: DataFrame, action: str) -> DataFrame:
    return requests.where(F.col("action") == action)


def priority_rank(col: str = "priority"):
    c = F.col(col)
    r = F.when(c == PRIORITY_ORDER[0], F.lit(1))
    for i, p in enumerate(PRIORITY_ORDER[1:], start=2):
        r = r.when(c == p, F.lit(i))
    return r.otherwise(F.lit(len(PRIORITY_ORDER) + 1))


def _max_task_id(tasks: DataFrame) -> int:
    return tasks.agg(F.max("id").alias("m")).first()["m"] or 0


def approve_suggestions(suggestions: DataFrame, tasks: DataFrame, requests: DataFrame):
    """Approve requests in (requested_at, request_id) order.

    Returns (outcomes, tasks_after, suggestions_after). The first approval of
    a present suggestion creates a ready task numbered after the current
    maximum id; repeats and unknown ids are ``not_found``.
    """
    ap = _ordered(requests, "approve").select("request_id", "target_id", "requested_at")
    first = ap.groupBy("target_id").agg(F.min(F.struct("requested_at", "request_id")).alias("f")).select(
        "target_id", F.col("f.request_id").alias("request_id")
    )
    sug = suggestions.select(
        F.col("id").alias("target_id"), "from_station_id", "to_station_id", "qty", "reason", "priority"
    )
    won = first.join(sug, "target_id").join(ap.select("request_id", "requested_at"), "request_id")
    base = _max_task_id(tasks)
    won = with_row_number(won, [F.col("requested_at"), F.col("request_id")], "_n").withColumn(
        "task_id", F.col("_n") + F.lit(base)
    )
    outcomes = ap.join(
        won.select("request_id", "task_id", "from_station_id", "to_station_id", "qty"), "request_id", "left"
    ).select(
        "request_id", F.col("target_id").alias("suggestion_id"),
        F.when(F.col("task_id").isNotNull(), "approved").otherwise("not_found").alias("outcome"),
        "task_id", "from_station_id", "to_station_id", "qty",
    )
    new_tasks = _ready_tasks(won.withColumnsRenamed({"target_id": "suggestion_id", "requested_at": "approved_at"}))
    tasks_after = tasks.select(*TASK_COLUMNS).unionByName(new_tasks)
    sugg_after = suggestions.join(won.select(F.col("target_id").alias("id")), "id", "left_anti")
    return outcomes, tasks_after, sugg_after


def _dispatch(tasks: DataFrame, requests: DataFrame, task_order: list, stamp: bool):
    req = _ordered(requests, "dispatch").select("request_id", "worker_id", "requested_at")
    req = with_row_number(req, [F.col("requested_at"), F.col("request_id")], "_n")
    ready = tasks.where(F.col("status") == "ready").select("id", "priority", "created_at")
    ready = with_row_number(ready, task_order, "_n")
    pairs = req.join(ready.select("_n", F.col("id").alias("task_id"), "priority"), "_n", "left")
    outcomes = pairs.select(
        "request_id", "worker_id", "task_id", "priority",
        F.when(F.col("task_id").isNotNull(), "assigned").otherwise("no_task").alias("outcome"),
        F.when(F.col("task_id").isNotNull(), F.col("requested_at")).alias("assigned_at"),
    )
    got = outcomes.where(F.col("task_id").isNotNull()).select(
        F.col("task_id").alias("id"), F.col("worker_id").alias("_w"), F.col("assigned_at").alias("_at")
    )
    t = tasks.select(*TASK_COLUMNS).join(got, "id", "left")
    hit = F.col("_w").isNotNull() | F.col("_at").isNotNull()
    tasks_after = t.select(
        *[
            F.when(hit, F.lit("assigned")).otherwise(F.col("status")).alias("status") if c == "status"
            else F.when(hit, F.col("_w")).otherwise(F.col("worker_id")).alias("worker_id") if c == "worker_id"
            else (F.when(hit, F.col("_at")).otherwise(F.col("assigned_at")).alias("assigned_at")
                  if (c == "assigned_at" and stamp) else F.col(c))
            for c in TASK_COLUMNS
        ]
    )
    return outcomes, tasks_after


def dispatch_fifo(tasks: DataFrame, requests: DataFrame):
    """The i-th dispatch request gets the i-th ready task by (created_at, id)."""
    o, t = _dispatch(tasks, requests, [F.col("created_at"), F.col("id")], stamp=False)
    return o.select("request_id", "worker_id", "task_id", "outcome"), t


def dispatch_priority(tasks: DataFrame, requests: DataFrame):
    """As FIFO, with ready tasks ordered by priority rank first; stamps assigned_at."""
    o, t = _dispatch(
        tasks, requests, [priority_rank().alias("_pr"), F.col("created_at"), F.col("id")], stamp=True
    )
    return o.select("request_id", "worker_id", "task_id", "priority", "outcome", "assigned_at"), t


def complete_tasks(tasks: DataFrame, requests: DataFrame, strict: bool = False):
    """Mark named tasks completed, whatever their status (``strict`` needs assigned)."""
    cp = _ordered(requests, "complete").select("request_id", F.col("target_id").alias("task_id"))
    t = tasks.select(F.col("id").alias("task_id"), "worker_id", "status")
    x = cp.join(t, "task_id", "left")
    ok = F.col("status").isNotNull() & (F.lit(not strict) | (F.col("status") == "assigned"))
    outcomes = x.select(
        "request_id", "task_id",
        F.when(ok, "completed").when(F.col("status").isNotNull(), "refused").otherwise("not_found").alias("outcome"),
        F.when(F.col("status").isNotNull(), F.col("worker_id")).alias("worker_id"),
    )
    done = outcomes.where(F.col("outcome") == "completed").select(F.col("task_id").alias("id")).distinct()
    tasks_after = tasks.select(*TASK_COLUMNS).join(done.withColumn("_c", F.lit(True)), "id", "left").select(
        *[F.when(F.col("_c"), F.lit("completed")).otherwise(F.col("status")).alias("status") if c == "status"
          else F.col(c) for c in TASK_COLUMNS]
    )
    return outcomes, tasks_after


_SIM_SCHEMA = T.StructType([
    T.StructField("pos", T.LongType()), T.StructField("task_id", T.LongType()),
    T.StructField("worker_id", T.StringType()),
])


def _simulate_dispatch(pdf: pd.DataFrame) -> pd.DataFrame:
    """Sequential dispatch over one bounded chunk of requests.

    Input rows are either pool items (kind 'pool': task_id, created_at) or
    events in order (kind 'add' for an approval, 'remove' for a completion,
    'dispatch'). Returns (pos, task_id, worker_id) for dispatches that got a task.
    """
    import heapq

    heap: list = []
    gone: set = set()
    for r in pdf[pdf["kind"] == "pool"].itertuples():
        heapq.heappush(heap, (r.created_at, r.task_id))
    out = []
    ev = pdf[pdf["kind"] != "pool"].sort_values("pos")
    for r in ev.itertuples():
        if r.kind == "add":
            heapq.heappush(heap, (r.created_at, r.task_id))
        elif r.kind == "remove":
            gone.add(r.task_id)
        elif r.kind == "dispatch":
            while heap and heap[0][1] in gone:
                heapq.heappop(heap)
            if heap:
                _, tid = heapq.heappop(heap)
                gone.add(tid)
                out.append((r.pos, tid, r.worker_id))
    return pd.DataFrame(out, columns=["pos", "task_id", "worker_id"])


def apply_task_requests(suggestions: DataFrame, tasks: DataFrame, requests: DataFrame, chunk: int = 100_000):
    """Apply approve, dispatch and complete requests one at a time, in order.

    Approvals and completions do not depend on each other's order except
    through existence, which joins decide for all requests at once. Only the
    dispatch queue is truly sequential: each dispatch takes the ready task
    with the least (created_at, id) at that moment. Requests are cut into
    chunks of at most ``chunk``; a chunk needs only the head of the ready
    queue (one item per dispatch or completion in it) plus the tasks its
    approvals create, so each sequential step handles a bounded number of
    rows, and chunks run one after another.

    Returns (outcomes, tasks_after, suggestions_after).
    """
    spark = tasks.sparkSession
    req = with_row_number(
        requests.select("request_id", "action", "target_id", "worker_id", "requested_at"),
        [F.col("requested_at"), F.col("request_id")], "pos",
    )
    # Approvals: the first approve of a present suggestion wins.
    ap_out, tasks_all, sugg_after = approve_suggestions(suggestions, tasks, req.drop("pos"))
    created = ap_out.where(F.col("outcome") == "approved").join(req.select("request_id", "pos"), "request_id").select(
        "task_id", F.col("pos").alias("born")
    )
    tasks_all = cut_lineage(tasks_all.join(created.withColumnRenamed("task_id", "id"), "id", "left"))
    # Completions: the target must exist when the request is applied.
    cp = req.where(F.col("action") == "complete").select("request_id", "pos", F.col("target_id").alias("id"))
    cp = cp.join(tasks_all.select("id", "born"), "id").where(F.col("born").isNull() | (F.col("born") < F.col("pos")))
    first_done = cp.groupBy("id").agg(F.min("pos").alias("done_at"))
    # Dispatch queue, chunk by chunk.
    n = req.agg(F.max("pos").alias("m")).first()["m"] or 0
    chunks = [spark.createDataFrame([], _SIM_SCHEMA)]
    taken = spark.createDataFrame([], T.StructType([T.StructField("id", T.LongType())]))
    base = tasks_all.join(first_done, "id", "left")
    lo = 1
    while lo <= n:
        hi = lo + chunk - 1
        ev = req.where(F.col("pos").between(lo, hi))
        n_ev = ev.where(F.col("action").isin("dispatch", "complete")).count()
        pool = (
            base.where((F.col("status") == "ready") & (F.col("born").isNull() | (F.col("born") < lo)))
            .where(F.col("done_at").isNull() | (F.col("done_at") >= lo))
            .join(taken, "id", "left_anti")
            .orderBy("created_at", "id").limit(max(n_ev, 1))
            .select(F.lit("pool").alias("kind"), F.lit(0).cast("long").alias("pos"),
                    F.col("id").alias("task_id"), "created_at", F.lit(None).cast("string").alias("worker_id"))
        )
        adds = base.where(F.col("born").between(lo, hi)).select(
            F.lit("add").alias("kind"), F.col("born").alias("pos"), F.col("id").alias("task_id"),
            "created_at", F.lit(None).cast("string").alias("worker_id"),
        )
        removes = base.where(F.col("done_at").between(lo, hi)).select(
            F.lit("remove").alias("kind"), F.col("done_at").alias("pos"), F.col("id").alias("task_id"),
            F.lit(None).cast("timestamp_ntz").alias("created_at"), F.lit(None).cast("string").alias("worker_id"),
        )
        disp = ev.where(F.col("action") == "dispatch").select(
            F.lit("dispatch").alias("kind"), "pos", F.lit(None).cast("long").alias("task_id"),
            F.lit(None).cast("timestamp_ntz").alias("created_at"), "worker_id",
        )
        step = pool.unionByName(adds).unionByName(removes).unionByName(disp)
        got = cut_lineage(
            step.withColumn("_chunk", F.lit(lo)).groupBy("_chunk").applyInPandas(
                lambda p: _simulate_dispatch(p.drop(columns=["_chunk"])), _SIM_SCHEMA
            )
        )
        chunks.append(got)
        taken = taken.unionByName(got.select(F.col("task_id").alias("id")))
        lo = hi + 1
    assigned = chunks[0]
    for got in chunks[1:]:
        assigned = assigned.unionByName(got)
    a = assigned.select(F.col("task_id").alias("id"), F.col("worker_id").alias("_w"), F.col("pos").alias("_ap"))
    t = base.join(a, "id", "left")
    status = (
        F.when(F.col("done_at").isNotNull(), F.lit("completed"))
        .when(F.col("_ap").isNotNull(), F.lit("assigned"))
        .otherwise(F.col("status"))
    )
    tasks_after = t.select(
        *[status.alias("status") if c == "status"
          else F.when(F.col("_ap").isNotNull(), F.col("_w")).otherwise(F.col("worker_id")).alias("worker_id")
          if c == "worker_id" else F.col(c) for c in TASK_COLUMNS]
    )
    disp_out = req.where(F.col("action") == "dispatch").join(
        assigned.select("pos", "task_id"), "pos", "left"
    ).select("request_id", "task_id", F.when(F.col("task_id").isNotNull(), "assigned").otherwise("no_task").alias("outcome"))
    cp_all = req.where(F.col("action") == "complete").join(cp.select("request_id", F.lit(True).alias("_ok")), "request_id", "left")
    cp_out = cp_all.select(
        "request_id", F.col("target_id").alias("task_id"),
        F.when(F.col("_ok"), "completed").otherwise("not_found").alias("outcome"),
    )
    outcomes = ap_out.select("request_id", "task_id", "outcome").unionByName(disp_out).unionByName(cp_out)
    return outcomes, tasks_after, sugg_after


def approval_audit(suggestions: DataFrame, tasks: DataFrame) -> DataFrame:
    """Each suggestion some task names, stacked with those tasks."""
    named = tasks.where(F.col("suggestion_id").isNotNull())
    s = suggestions.join(named.select(F.col("suggestion_id").alias("id")), "id", "left_semi")
    t = named.join(suggestions.select(F.col("id").alias("suggestion_id")), "suggestion_id", "left_semi")
    return s.select(
        F.col("id").alias("suggestion_id"), F.lit("suggestion").alias("record_type"),
        F.col("id").alias("record_id"), "status", F.col("created_at").alias("at"),
    ).unionByName(t.select(
        "suggestion_id", F.lit("task").alias("record_type"), F.col("id").alias("record_id"),
        "status", F.col("created_at").alias("at"),
    ))


def worker_claims(tasks: DataFrame, as_of, minutes: int = 1, min_claims: int = 2) -> DataFrame:
    """Workers assigned at least ``min_claims`` tasks in the last ``minutes``."""
    lo = ts_lit(as_of) - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(minutes))
    x = tasks.where(F.col("assigned_at").between(lo, ts_lit(as_of)))
    g = x.groupBy("worker_id").agg(
        F.count(F.lit(1)).alias("claims"), F.sort_array(F.collect_list("id")).alias("task_ids")
    )
    return g.where(F.col("claims") >= min_claims)


def task_metrics(tasks: DataFrame, by: str = "worker") -> DataFrame:
    """Tasks, bikes moved, completion rate, mean wait and service minutes per group.

    ``by`` is ``worker`` (worker id trimmed and lower-cased, tasks without a
    worker left out), ``station`` (the destination station) or ``hour``
    (the clock hour the task was created).
    """
    from velocast.functions.time import hour_floor

    keys = {
        "worker": F.lower(strip_ws(F.col("worker_id"))).alias("worker"),
        "station": F.col("to_station_id").alias("station"),
        "hour": hour_floor("created_at").alias("hour"),
    }
    if by not in keys:
        raise ValueError(f"by must be one of {sorted(keys)}")
    done = F.col("status") == "completed"
    wait = F.timestamp_diff("MICROSECOND", F.col("created_at"), F.col("assigned_at")) / 6e7
    serv = F.timestamp_diff("MICROSECOND", F.col("assigned_at"), F.col("completed_at")) / 6e7
    src = tasks.where(F.col("worker_id").isNotNull()) if by == "worker" else tasks
    g = src.groupBy(keys[by]).agg(
        F.count(F.lit(1)).alias("tasks"),
        F.count_if(done).alias("completed"),
        F.coalesce(F.sum(F.when(done, F.col("qty"))), F.lit(0)).cast("long").alias("bikes_moved"),
        F.avg(wait).alias("mean_wait_min"),
        F.avg(F.when(done, serv)).alias("mean_service_min"),
    )
    return g.select(
        by, "tasks", "completed", "bikes_moved",
        (F.col("completed") / F.col("tasks")).alias("completion_rate"), "mean_wait_min", "mean_service_min",
    )


def suggestion_dedup(moves: DataFrame, suggestions: DataFrame, tasks: DataFrame, as_of) -> DataFrame:
    """Moves whose (from, to) has no pending suggestion and no unfinished task."""
    keys = ["from_station_id", "to_station_id"]
    open_s = suggestions.where(F.col("status") == "pending").select(*keys)
    open_t = tasks.where(F.col("status").isin("ready", "assigned")).select(*keys)
    return moves.join(open_s, keys, "left_anti").join(open_t, keys, "left_anti").select(
        *keys, F.col("bikes_to_move").cast("int").alias("qty"), ts_lit(as_of).alias("created_at")
    )


def new_suggestions(suggestions: DataFrame, added: DataFrame) -> DataFrame:
    """``added`` moves as pending rows to append to the suggestions table.

    New ids follow the current maximum in (from, to) order; the reason names
    the move.
    """
    base = suggestions.agg(F.max("id").alias("m")).first()["m"] or 0
    ranked = with_row_number(added, [F.col("from_station_id"), F.col("to_station_id")], "_n")
    new = ranked.select(
        (F.col("_n") + F.lit(base)).alias("id"), "from_station_id", "to_station_id", "qty",
        F.format_string("move %d bikes from %s to %s", F.col("qty"), F.col("from_station_id"),
                        F.col("to_station_id")).alias("reason"),
        F.lit(None).cast("string").alias("priority"), F.lit("pending").alias("status"), "created_at",
        F.lit(None).cast("timestamp_ntz").alias("approved_at"),
    )
    return new.select(*suggestions.columns)


def inventory_apply_moves(inventory: DataFrame, tasks: DataFrame, as_of, hours: int = 24) -> DataFrame:
    """Apply the net moves that were completed in the last hours."""
    lo = ts_lit(as_of) - F.make_dt_interval(F.lit(0), F.lit(hours))
    done = tasks.where(
        (F.col("status") == "completed") & (F.col("completed_at") > lo) & (F.col("completed_at") <= ts_lit(as_of))
    )
    return apply_moves(inventory, done)


def apply_moves(inventory: DataFrame, done: DataFrame) -> DataFrame:
    """Apply the net bikes of completed moves; the whole batch is refused if any station breaks bounds."""
    legs = done.select(
        F.explode(F.array(
            F.struct(F.col("to_station_id").alias("station_id"), F.col("qty").cast("long").alias("d")),
            F.struct(F.col("from_station_id").alias("station_id"), (-F.col("qty")).cast("long").alias("d")),
        )).alias("l")
    ).select("l.*")
    delta = legs.groupBy("station_id").agg(F.sum("d").alias("delta"))
    x = inventory.join(delta, "station_id", "left").withColumn("delta", F.coalesce("delta", F.lit(0)).cast("long"))
    x = x.withColumn("new_bikes", (F.coalesce("current_bikes", F.lit(0)) + F.col("delta")).cast("long"))
    oob = (F.col("new_bikes") < 0) | F.coalesce(F.col("new_bikes") > F.col("capacity"), F.lit(False))
    x = x.withColumn("out_of_bounds", oob)
    x = reuse(x)
    bad = x.agg(F.max(F.col("out_of_bounds").cast("int")).alias("b")).first()["b"] or 0
    applied = F.lit(bad == 0)
    return x.select(
        "station_id", "delta", "new_bikes", "out_of_bounds", applied.alias("applied"),
        (F.col("new_bikes") if bad == 0 else F.col("current_bikes")).cast("long").alias("current_bikes"),
    )


def approve_station_suggestions(suggestions: DataFrame, tasks: DataFrame, requests: DataFrame):
    """Approve pending one-station suggestions into tasks that add or remove bikes.

    A move is read as its ``to`` station's need for bikes, or without one as its
    ``from`` station's surplus. The first approve request of a pending suggestion
    with a positive quantity approves it; the suggestion stays, marked as approved.

    Returns (new tasks by station, tasks_after, suggestions_after).
    """
    first = _ordered(requests, "approve").groupBy(F.col("target_id").alias("id")).agg(
        F.min(F.struct("requested_at", "request_id")).alias("r")
    )
    won = suggestions.where("status = 'pending' AND qty > 0").join(first, "id")
    base = _max_task_id(tasks)
    won = with_row_number(won, [F.col("r.requested_at"), F.col("r.request_id")], "_n").select(
        (F.col("_n") + base).alias("task_id"), F.col("id").alias("suggestion_id"), "from_station_id", "to_station_id", "qty",
        "reason", "priority", F.col("r.requested_at").alias("approved_at"),
    )
    new = won.select(
        "task_id", "suggestion_id", F.coalesce("to_station_id", "from_station_id").alias("station_id"),
        F.when(F.col("to_station_id").isNotNull(), "ADD_BIKES").otherwise("REMOVE_BIKES").alias("task_type"),
        F.col("qty").alias("bikes_count"), F.lit("ready").alias("status"), "approved_at",
    )
    approved = won.select(F.col("suggestion_id").alias("id"), F.col("approved_at").alias("_at"))
    marked = suggestions.join(approved, "id", "left").withColumns({
        "status": F.when(F.col("_at").isNotNull(), "approved").otherwise(F.col("status")), "approved_at": F.coalesce("_at", "approved_at"),
    })
    return new, tasks.select(*TASK_COLUMNS).unionByName(_ready_tasks(won)), marked.select(*suggestions.columns)


def ready_tasks(tasks: DataFrame, suggestions: DataFrame, as_of) -> DataFrame:
    """Suggestions approved at one time as new rows of the task table, numbered in order of their ids."""
    numbered = with_row_number(suggestions.drop("approved_at"), [F.col("id")], "_n")
    return _ready_tasks(numbered.select(
        "*", (F.col("_n") + _max_task_id(tasks)).alias("task_id"), F.col("id").alias("suggestion_id"), ts_lit(as_of).alias("approved_at")
    ))


def _ready_tasks(won: DataFrame) -> DataFrame:
    """Approved suggestions as rows of the task table, created when they were approved."""
    given = {
        "id": F.col("task_id"), "status": F.lit("ready"), "created_at": F.col("approved_at"),
        "worker_id": F.lit(None).cast("string"), "notes": F.lit(None).cast("string"),
        "assigned_at": F.lit(None).cast("timestamp_ntz"), "completed_at": F.lit(None).cast("timestamp_ntz"),
    }
    return won.select(*[given.get(c, F.col(c)).alias(c) for c in TASK_COLUMNS])
