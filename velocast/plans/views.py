"""Derived tables that reports read instead of computing them again.

A view is stored under the state of the files it was computed from, so a report
never reads one that is out of date: after its sources change, the next report or
refresh computes and stores it anew.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velocast.functions.time import AS_OF
from velocast.operators import flows, status
from velocast.plans import profile as profiles
from velocast.plans.common import job_store
from velocast.sources.store import TableStore
from velocast.sources.tables import Tables

# Each view's source tables and what it holds.
VIEWS = {
    "station_flows": (["trip_history"], lambda t: flows.station_flows_hourly(t.trip_history, AS_OF)),
    "imbalance_scores": (["station", "station_status"], lambda t: status.imbalance_scores(t.station, t.station_status)),
    "station_15min_demand": (["trip_history"], profiles.demand_profile),
}


def _source_state(t: Tables, tables: list[str]) -> str:
    """A name for the present state of all files of the given tables."""
    files = reduce(DataFrame.unionByName, [profiles.list_files(t, name) for name in tables])
    seen = files.agg(F.count("*"), F.sum(F.xxhash64(*profiles.FILE).cast("decimal(38,0)"))).first()
    return f"{seen[0]}_{seen[1] or 0}".replace("-", "m")


def stored_view(t: Tables, name: str, store: TableStore | None = None) -> DataFrame:
    """A derived table, computed only if none is stored for the present source files."""
    sources, compute = VIEWS[name]
    store = store or job_store(t.spark, t.root, "views")
    stored = f"{name}/{_source_state(t, sources)}"
    found = store.read(stored)
    return store.write(stored, compute(t)) if found is None else found
