"""Approval, dispatch and completion jobs over request tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocast.functions.time import AS_OF
from velocast.operators import tasks as ops
from velocast.plans.common import current_tables, job_store, open_tables
from velocast.plans.forecasting import _forecasts, jobs_from_forecasts
from velocast.sources.store import TableStore, cut_lineage, reuse


def _store(spark, tables_dir, job, store):
    return store or job_store(spark, tables_dir, job)


def approve_suggestions(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    t = current_tables(spark, tables_dir, store)
    outcomes, tasks_after, sugg_after = ops.approve_suggestions(t.suggestions, t.tasks, t.task_requests)
    st = _store(spark, tables_dir, "approve_suggestions", store)
    st.write("tasks", tasks_after)
    st.write("suggestions", sugg_after)
    return outcomes


def dispatch_fifo(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    t = current_tables(spark, tables_dir, store)
    outcomes, tasks_after = ops.dispatch_fifo(t.tasks, t.task_requests)
    _store(spark, tables_dir, "dispatch_fifo", store).write("tasks", tasks_after)
    return outcomes


def dispatch_priority(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    t = current_tables(spark, tables_dir, store)
    outcomes, tasks_after = ops.dispatch_priority(t.tasks, t.task_requests)
    _store(spark, tables_dir, "dispatch_priority", store).write("tasks", tasks_after)
    return outcomes


def complete_tasks(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    t = current_tables(spark, tables_dir, store)
    outcomes, tasks_after = ops.complete_tasks(t.tasks, t.task_requests)
    _store(spark, tables_dir, "complete_tasks", store).write("tasks", tasks_after)
    return outcomes


def store_inventory(st: TableStore, inventory: DataFrame, moved: DataFrame) -> None:
    """Write the inventory that applied moves lead to; a refused batch writes nothing."""
    if moved.where("applied").limit(1).count() > 0:
        bikes = moved.select("station_id", F.col("current_bikes").cast("int").alias("current_bikes"))
        st.write("station_inventory", inventory.drop("current_bikes").join(bikes, "station_id").select(*inventory.columns))


def apply_task_requests(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Apply every request in arrival order; returns the final task table.

    Outcomes are recorded per request. The inputs are read from the given
    folder each time, so a rerun after a stop applies each request once.
    """
    t = current_tables(spark, tables_dir, store)
    outcomes, tasks_after, sugg_after = ops.apply_task_requests(t.suggestions, t.tasks, t.task_requests)
    st = _store(spark, tables_dir, "apply_task_requests", store)
    st.write("request_outcomes", outcomes)
    st.write("suggestions", sugg_after)
    written = st.write("tasks", tasks_after)
    return written.select(
        "id", "suggestion_id", "from_station_id", "to_station_id", "qty", "status", "worker_id"
    )


def approve_station_suggestions(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Approve one-station suggestions; stores the approved suggestions and the tasks made from them."""
    t = current_tables(spark, tables_dir, store)
    new, tasks_after, sugg_after = ops.approve_station_suggestions(t.suggestions, t.tasks, t.task_requests)
    new = cut_lineage(new)
    st = _store(spark, tables_dir, "approve_station_suggestions", store)
    st.write("tasks", tasks_after)
    st.write("suggestions", sugg_after)
    return new


def approval_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return ops.approval_audit(t.suggestions, t.tasks)


def worker_claims(spark: SparkSession, tables_dir: str, minutes: int = 1) -> DataFrame:
    return ops.worker_claims(open_tables(spark, tables_dir).tasks, AS_OF, minutes)


def task_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.task_metrics(open_tables(spark, tables_dir).tasks)


def task_metrics_by_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Task throughput per destination station: where crews spend their work."""
    return ops.task_metrics(open_tables(spark, tables_dir).tasks, by="station")


def suggestion_dedup(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """New jobs become suggestions unless the pair already has open work."""
    t = current_tables(spark, tables_dir, store)
    jobs = jobs_from_forecasts(_forecasts(t), t.station, t.station_inventory)
    added = ops.suggestion_dedup(jobs, t.suggestions, t.tasks, AS_OF)
    st = _store(spark, tables_dir, "suggestion_dedup", store)
    added = reuse(added)
    st.write("suggestions", t.suggestions.unionByName(ops.new_suggestions(t.suggestions, added)))
    return added


def inventory_apply_moves(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    t = current_tables(spark, tables_dir, store)
    out = ops.inventory_apply_moves(t.station_inventory, t.tasks, AS_OF)
    st = _store(spark, tables_dir, "inventory_apply_moves", store)
    st.write("out_of_bounds", out.where("out_of_bounds"))
    store_inventory(st, t.station_inventory, out)
    return out
