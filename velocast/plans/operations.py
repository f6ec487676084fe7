"""The whole chain from the live feed to moved bikes, over one set of tables.

Each stage reads what the one before it wrote. Both jobs start from the tables in
the folder they are given; with a store they go on from the tables it holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocast.functions.time import AS_OF, ts_lit
from velocast.operators import forecast, matching, tasks
from velocast.plans import profile as profiles
from velocast.plans.common import current_tables, job_store
from velocast.plans.workflow import store_inventory
from velocast.sources.store import TableStore, cut_lineage
from velocast.sources.tables import Tables
from velocast.streaming.jobs import flatten_feed


def refresh_inventory(inventory: DataFrame, station: DataFrame, entries: DataFrame) -> DataFrame:
    """The inventory with each known station's newest feed entry, where that is later.

    Entries without a count or a report time don't count; of equal times the last
    snapshot does. Capacities stay, and a station without a row gets one with the
    registry's capacity.
    """
    usable = entries.where("num_bikes_available IS NOT NULL AND last_reported IS NOT NULL")
    newest = usable.groupBy("station_id").agg(
        F.max(F.struct("last_reported", "snapshot_id", "num_bikes_available")).alias("e")
    ).join(station.select("station_id", F.col("capacity").alias("docks")), "station_id")
    x = inventory.withColumn("known", F.lit(True)).join(newest, "station_id", "full_outer")
    later = F.col("e").isNotNull() & (F.col("last_reported").isNull() | (F.col("e.last_reported") > F.col("last_reported")))
    return x.select(
        "station_id", F.when(later, F.col("e.num_bikes_available")).otherwise(F.col("current_bikes")).alias("current_bikes"),
        F.when(F.col("known"), F.col("capacity")).otherwise(F.col("docks")).alias("capacity"),
        F.when(later, F.col("e.last_reported")).otherwise(F.col("last_reported")).alias("last_reported"),
    )


def _suggest(t: Tables, st: TableStore, max_distance_m: float) -> DataFrame:
    """Refresh the inventory, forecast, allocate, and store the moves that are not yet open; returns these."""
    entries = flatten_feed(t.status_feed.dropDuplicates(["snapshot_id"]))
    inventory = st.write("station_inventory", refresh_inventory(t.station_inventory, t.station, entries))
    f = cut_lineage(forecast.run_forecast(inventory, t.station, profiles.demand_profile(t)))
    history = st.read("forecast_station_status", f.where(F.lit(False)))
    st.write("forecast_station_status", forecast.forecast_upsert(history, f))
    located = t.station.where("lat IS NOT NULL AND lon IS NOT NULL").select("station_id", "lat", "lon")
    own = f.join(located, "station_id").join(inventory.select("station_id", "capacity"), "station_id")
    sources, sinks = matching.split_roles(own)
    moves = matching.allocate_within(sources, sinks, max_distance_m)
    added = cut_lineage(tasks.new_suggestions(t.suggestions, tasks.suggestion_dedup(moves, t.suggestions, t.tasks, AS_OF)))
    st.write("suggestions", t.suggestions.unionByName(added))
    return added


def live_rebalance_cycle(
    spark: SparkSession, tables_dir: str, store: TableStore | None = None, max_distance_m: float = 5000.0
) -> DataFrame:
    """Turn landed feed snapshots into new move suggestions."""
    st = store or job_store(spark, tables_dir, "live_rebalance_cycle")
    added = _suggest(current_tables(spark, tables_dir, store), st, max_distance_m)
    return added.select("id", "from_station_id", "to_station_id", "qty", "created_at")


def run_operations_chain(
    spark: SparkSession, tables_dir: str, store: TableStore | None = None, max_distance_m: float = 5000.0
) -> DataFrame:
    """Suggest, approve, dispatch and complete moves, then update the inventory.

    The suggestions made are approved at once; dispatch and complete requests are
    applied to all tasks, and an outcome is kept for each. Requests with an outcome in
    the store are not applied again. Returns the tasks that are new or have changed.
    """
    st = store or job_store(spark, tables_dir, "run_operations_chain")
    t = current_tables(spark, tables_dir, store)
    before, older = t.tasks, t.suggestions
    added = _suggest(t, st, max_distance_m)
    # Approval turns a suggestion into a task and takes it off the list.
    st.write("suggestions", older)
    made = tasks.ready_tasks(before, added, AS_OF)
    requests = t.task_requests
    handled = st.read("request_outcomes") if store else None
    if handled is not None:
        requests = requests.join(handled.select("request_id"), "request_id", "left_anti")
    dispatched, after = tasks.dispatch_fifo(cut_lineage(before.select(*tasks.TASK_COLUMNS).unionByName(made)), requests)
    completed, after = tasks.complete_tasks(cut_lineage(after), requests)
    outcomes = dispatched.select("request_id", "task_id", "outcome").unionByName(completed.select("request_id", "task_id", "outcome"))
    outcomes = cut_lineage(outcomes)
    after = st.write("tasks", after)
    former = before.select("id", F.col("status").alias("former"))
    changed = after.join(former, "id", "left").where(~F.col("status").eqNullSafe(F.col("former")))
    inventory = st.read("station_inventory")
    moved = cut_lineage(tasks.apply_moves(inventory, changed.where("status = 'completed'")))
    st.write("out_of_bounds", moved.where("out_of_bounds"))
    store_inventory(st, inventory, moved)
    st.write("request_outcomes", outcomes if handled is None else handled.unionByName(outcomes))
    return changed.select("id", "suggestion_id", "from_station_id", "to_station_id", "qty", "status", "worker_id")
