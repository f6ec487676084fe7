"""Named Parquet tables under one folder.

A job receives a folder and reads the tables it needs by name. Reads are lazy
and select only the needed columns, so Parquet scans prune columns and take
pushed-down filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from velocast.sources.store import TableStore, file_system

# Tables the jobs know, with the columns each one is read with.
TABLE_COLUMNS = {
    "station": [
        "station_id", "station_name", "lat", "lon", "capacity", "created_at", "updated_at",
    ],
    "station_inventory": ["station_id", "current_bikes", "capacity", "last_reported"],
    "trip_history": [
        "ride_id", "start_station_id", "end_station_id", "started_at", "ended_at",
        "rideable_type", "member_casual", "duration", "bike_id",
    ],
    "station_status": [
        "id", "station_id", "num_bikes_available", "num_docks_available", "last_reported",
        "ts", "is_installed", "is_renting", "is_returning",
    ],
    "suggestions": [
        "id", "from_station_id", "to_station_id", "qty", "reason", "priority", "status",
        "created_at", "approved_at",
    ],
    "tasks": [
        "id", "suggestion_id", "from_station_id", "to_station_id", "qty", "reason", "priority",
        "status", "worker_id", "created_at", "assigned_at", "completed_at", "notes",
    ],
    "task_requests": ["request_id", "action", "target_id", "worker_id", "requested_at"],
    "status_feed": ["snapshot_id", "last_updated", "ttl", "version", "data"],
}


_TS = "timestamp_ntz"
# Declared types of the project's tables. Reading with a declared schema
# skips schema inference, and a column missing from a file reads as NULL.
TABLE_TYPES = {
    "station": ["string", "string", "double", "double", "int", _TS, _TS],
    "station_inventory": ["string", "int", "int", _TS],
    "trip_history": ["string", "string", "string", _TS, _TS, "string", "string", "double", "string"],
    "station_status": ["bigint", "string", "int", "int", _TS, _TS, "boolean", "boolean", "boolean"],
    "suggestions": ["bigint", "string", "string", "int", "string", "string", "string", _TS, _TS],
    "tasks": [
        "bigint", "bigint", "string", "string", "int", "string", "string", "string", "string", _TS, _TS, _TS,
        "string",
    ],
    "task_requests": ["bigint", "string", "bigint", "string", _TS],
}
# Landed trip CSV rows: file, line and every cell as text.
TRIP_CSV_CELLS = [
    "ride_id", "rideable_type", "started_at", "ended_at", "start_station_name", "start_station_id",
    "start_station_code", "end_station_name", "end_station_id", "end_station_code", "start_lat", "start_lng",
    "start_latitude", "start_longitude", "end_lat", "end_lng", "end_latitude", "end_longitude", "member_casual",
]


# Tables that jobs store whole; trips are appended in batches instead.
REWRITTEN = {"station", "station_inventory", "suggestions", "tasks"}


def table_schema(name: str) -> T.StructType | str | None:
    """The declared schema of a known table (a StructType or DDL text), or None."""
    if name == "trip_csv":
        return T.StructType(
            [T.StructField("source_file", T.StringType()), T.StructField("line_no", T.LongType())]
            + [T.StructField(c, T.StringType()) for c in TRIP_CSV_CELLS]
        )
    if name == "status_feed":
        from velocast.streaming.jobs import FEED_SCHEMA

        return FEED_SCHEMA
    if name not in TABLE_TYPES:
        return None
    return ", ".join(f"{c} {t}" for c, t in zip(TABLE_COLUMNS[name], TABLE_TYPES[name]))


def table_path(spark: SparkSession, root: str, name: str) -> str:
    """``<root>/<name>`` when only that exists, else ``<root>/<name>.parquet``."""
    plain = f"{root.rstrip('/')}/{name}"
    (fs, named), (_, folder) = file_system(spark, f"{plain}.parquet"), file_system(spark, plain)
    return plain if fs.exists(folder) and not fs.exists(named) else f"{plain}.parquet"


class Tables:
    """Lazy access to the project's tables in one folder.

    With a store, the tables that workflow jobs rewrite are read from there
    instead, as the last job to use it left them.
    """

    def __init__(self, spark: SparkSession, root: str, store: TableStore | None = None):
        self.spark = spark
        self.root = root
        self.store = store
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            kept = self.store.read(name) if self.store and name in REWRITTEN else None
            if kept is not None:
                self._cache[name] = kept
                return kept
            schema = table_schema(name)
            reader = self.spark.read if schema is None else self.spark.read.schema(schema)
            self._cache[name] = reader.parquet(table_path(self.spark, self.root, name))
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self[name]
