"""The demand profile, kept up to date file by file.

Counting every stored trip again for each forecast would read the whole trip
history several times an hour. Here the slot counts of all trips are stored with
the list of files they came from. A run lists the files, reads those that are new
or have changed, adds their counts, and takes away the counts of files that are
gone. Without a change it reads only the totals, a row per station and slot.
"""

from __future__ import annotations

import datetime as dt
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velocast.operators import demand
from velocast.plans.common import job_store, log
from velocast.sources.store import TableStore
from velocast.sources.tables import Tables, table_path, table_schema

# What tells one state of a file from another.
FILE = ["file", "size", "modified"]
FILES_SCHEMA = "file string, size long, modified timestamp, batch string, first_day date, last_day date, totals long"
COUNTS_SCHEMA = "station_id string, day_of_week int, hour_of_day int, quarter_hour int, arrivals long, departures long"


class SlotTotals(NamedTuple):
    """Arrivals and departures per station and slot, and the dates the trips span."""

    counts: DataFrame
    first_day: dt.date | None
    last_day: dt.date | None


def list_files(t: Tables, name: str) -> DataFrame:
    """Every file of a table; only the file list is read."""
    files = t.spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
    return files.load(table_path(t.spark, t.root, name)).select(
        "path", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size"),
        F.col("_metadata.file_modification_time").alias("modified"),
    )


def _update(t: Tables, store: TableStore, files: DataFrame, known: DataFrame, fresh: list[str]) -> DataFrame:
    """Bring the totals up to date with the files; returns the new file list.

    Counts are stored per file and batch, then the totals, then the file list
    that names both. Only the last write counts, so a run that stops halfway
    leaves the former totals in use.
    """
    batch = uuid.uuid4().hex
    former = known.agg(F.max("totals")).first()[0]
    parts = [] if former is None else [store.read_version("slot_totals", former)]
    spans = t.spark.createDataFrame([], "file string, first_day date, last_day date")
    if fresh:
        trips = t.spark.read.schema(table_schema("trip_history")).parquet(*fresh)
        trips = trips.select("*", F.col("_metadata.file_path").alias("file"))
        store.append("slot_counts", demand.slot_counts(trips, "file").withColumn("batch", F.lit(batch)))
        parts.append(store.read_all("slot_counts").where(F.col("batch") == batch))
        spans = demand.day_span(trips, "file")
    if former is not None:
        gone = known.join(files, FILE, "left_anti").select("file", "batch")
        taken = store.read_all("slot_counts").join(gone, ["file", "batch"], "left_semi")
        parts.append(taken.withColumns({"arrivals": -F.col("arrivals"), "departures": -F.col("departures")}))
    rows = t.spark.createDataFrame([], COUNTS_SCHEMA)
    for part in parts:
        rows = rows.unionByName(part.select(*rows.columns))
    totals = rows.groupBy(*demand.SLOT_KEYS).agg(F.sum("arrivals").alias("arrivals"), F.sum("departures").alias("departures"))
    store.write("slot_totals", totals.where("arrivals > 0 OR departures > 0"))
    added = files.join(known, FILE, "left_anti").join(spans, "file", "left").withColumn("batch", F.lit(batch))
    kept = known.join(files, FILE, "left_semi").drop("totals")
    listed = kept.unionByName(added.select(*kept.columns)).withColumn("totals", F.lit(store.latest_version("slot_totals")).cast("long"))
    return store.write("trip_files", listed)


def slot_totals(t: Tables, store: TableStore | None = None) -> SlotTotals:
    """Slot counts of the whole trip history, reading only trip files that changed since the last run."""
    store = store or job_store(t.spark, t.root, "slot_totals")
    files = list_files(t, "trip_history")
    known = store.read("trip_files", t.spark.createDataFrame([], FILES_SCHEMA))
    changes = files.join(known, FILE, "full_outer").where("path IS NULL OR totals IS NULL").select("path").collect()
    if changes:
        fresh = [row.path for row in changes if row.path is not None]
        log.info("demand profile: %s trip files to read, %s gone or replaced", len(fresh), len(changes) - len(fresh))
        known = _update(t, store, files, known, fresh)
    state = known.agg(F.max("totals").alias("v"), F.min("first_day").alias("a"), F.max("last_day").alias("b")).first()
    if state.v is None:
        return SlotTotals(t.spark.createDataFrame([], COUNTS_SCHEMA), None, None)
    return SlotTotals(store.read_version("slot_totals", state.v), state.a, state.b)


def demand_profile(t: Tables, store: TableStore | None = None) -> DataFrame:
    """The weekly 15-minute profile that forecasts read, from the stored counts."""
    return demand.profile_of(slot_totals(t, store).counts)


def demand_profile_per_week(t: Tables, store: TableStore | None = None) -> DataFrame:
    """The typical-week profile, from the stored counts."""
    return demand.weekly_profile_of(*slot_totals(t, store))
