"""Streaming twins of the batch jobs: feed flattening, inventory state,
trip ingest, 15-minute flows and forecast refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velocast.functions.time import AS_OF, as_instant, from_epoch_seconds, instant_to_wall, ts_lit
from velocast.operators import forecast, trips
from velocast.operators.demand import movements
from velocast.plans import profile as profiles
from velocast.plans.common import job_store, open_tables
from velocast.plans.forecasting import jobs_from_forecasts
from velocast.sources.store import TableStore, cut_lineage, file_system
from velocast.sources.tables import table_path

# GBFS station_status snapshot as landed: counts and flags per station,
# times in epoch seconds.
FEED_SCHEMA = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("last_updated", T.LongType()),
    T.StructField("ttl", T.IntegerType()),
    T.StructField("version", T.StringType()),
    T.StructField("data", T.StructType([
        T.StructField("stations", T.ArrayType(T.StructType([
            T.StructField("station_id", T.StringType()),
            T.StructField("num_bikes_available", T.IntegerType()),
            T.StructField("num_docks_available", T.IntegerType()),
            T.StructField("is_installed", T.BooleanType()),
            T.StructField("is_renting", T.BooleanType()),
            T.StructField("is_returning", T.BooleanType()),
            T.StructField("last_reported", T.LongType()),
        ]))),
    ])),
])


def landing_path(spark: SparkSession, tables_dir: str, name: str) -> str:
    """A stream source path for landed files of ``name``.

    A folder is read as it fills. A single file ``<dir>/<name>.parquet`` is
    given as a one-file glob, because file streams list folders or glob
    patterns, not plain files.
    """
    path = table_path(spark, tables_dir, name)
    return f"{path[:-1]}[t]" if path.endswith(".parquet") else path


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    q = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def _epoch_ntz(c) -> F.Column:
    """Epoch seconds read as wall-clock time; NULL or 0 gives NULL."""
    return F.when(c.isNotNull() & (c != 0), from_epoch_seconds(c))


def flatten_feed(snapshots: DataFrame) -> DataFrame:
    """One row per station entry of each snapshot."""
    return snapshots.select(
        "snapshot_id", F.col("last_updated"), F.explode("data.stations").alias("s")
    ).select(
        "snapshot_id", F.col("s.station_id").alias("station_id"),
        F.col("s.num_bikes_available").alias("num_bikes_available"),
        F.col("s.num_docks_available").alias("num_docks_available"),
        F.col("s.is_installed").alias("is_installed"), F.col("s.is_renting").alias("is_renting"),
        F.col("s.is_returning").alias("is_returning"),
        _epoch_ntz(F.col("s.last_reported")).alias("last_reported"),
        _epoch_ntz(F.col("last_updated")).alias("feed_updated"),
    )


def stream_status_feed(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Flatten landed feed snapshots into status rows, each snapshot once."""
    st = store or job_store(spark, tables_dir, "stream_status_feed")
    src = spark.readStream.schema(FEED_SCHEMA).parquet(landing_path(spark, tables_dir, "status_feed"))

    def handle(batch: DataFrame, epoch: int) -> None:
        snaps = batch.dropDuplicates(["snapshot_id"])
        seen = st.read_all("feed_status", None)
        if seen is not None:
            snaps = trips.not_stored(cut_lineage(snaps), seen, ["snapshot_id"])
        st.append("feed_status", flatten_feed(snaps))

    _run(src, handle, st.path("_checkpoints/status_feed"))
    out = st.read_all("feed_status", None)
    return out if out is not None else flatten_feed(spark.createDataFrame([], FEED_SCHEMA))


def _status_schema(spark: SparkSession, tables_dir: str) -> T.StructType:
    return open_tables(spark, tables_dir).station_status.schema


def latest_state(obs: DataFrame) -> DataFrame:
    """Per station, the observation with the greatest (last_reported, id)."""
    key = F.struct(F.col("last_reported").isNotNull(), F.col("last_reported"), F.col("source_id"))
    return obs.groupBy("station_id").agg(
        F.max_by(F.struct("current_bikes", "docks", "last_reported", "source_id"), key).alias("r")
    ).select("station_id", "r.*")


def stream_inventory(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Keep each station's newest state; an older report never replaces a newer one."""
    st = store or job_store(spark, tables_dir, "stream_inventory")
    src = spark.readStream.schema(_status_schema(spark, tables_dir)).parquet(landing_path(spark, tables_dir, "station_status"))

    def handle(batch: DataFrame, epoch: int) -> None:
        obs = batch.select(
            "station_id", F.col("num_bikes_available").alias("current_bikes"),
            F.col("num_docks_available").alias("docks"), "last_reported", F.col("id").alias("source_id"),
        )
        old = st.read("inventory_state", None)
        merged = latest_state(obs if old is None else old.unionByName(obs))
        st.write("inventory_state", merged)

    _run(src, handle, st.path("_checkpoints/inventory"))
    return st.read("inventory_state")


def _land(st: TableStore, station: DataFrame, stored: DataFrame, raw: DataFrame) -> None:
    """Apply one batch of landed rows: stations first, then rejects and new rides.

    A batch that is applied again adds nothing.
    """
    st.write("station", trips.station_upsert(st.read("station", station), trips.stations_per_file(raw)))
    new, rejected = trips.land_trips(raw, stored, _landed(st, stored))
    known = st.read_all("trip_rejects", rejected.where(F.lit(False)))
    st.append("trip_rejects", trips.not_stored(cut_lineage(rejected), known, trips.PLACE))
    st.append("landed_trips", new)


def _landed(st: TableStore, stored: DataFrame) -> DataFrame:
    """Landed copies of rides so far, each with its file and line."""
    none = stored.where(F.lit(False)).select(
        "*", F.lit(None).cast("string").alias("source_file"), F.lit(None).cast("long").alias("line_no")
    )
    return st.read_all("landed_trips", none)


def stream_trip_ingest(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Load trip rows as files land: stations first, rejects quarantined, no duplicates.

    Of a ride's copies the first in file order counts, whichever landed first.
    """
    t = open_tables(spark, tables_dir)
    st = store or job_store(spark, tables_dir, "stream_trip_ingest")
    stored = t.trip_history.select(*trips.STORED_TRIP_COLUMNS)
    src = spark.readStream.schema(t["trip_csv"].schema).parquet(landing_path(spark, tables_dir, "trip_csv"))
    _run(src, lambda batch, epoch: _land(st, t.station, stored, batch), st.path("_checkpoints/trips"))
    return stored.unionByName(trips.first_copies(_landed(st, stored)))


def stream_trip_files(
    spark: SparkSession, csv_dir: str, tables_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Load headed trip CSV files as they land in ``csv_dir``.

    Each micro-batch holds whole files; their records become landed rows (each
    file's header matched by name) and go through the same steps as
    :func:`stream_trip_ingest`. Returns the whole trip store.
    """
    from velocast.sources.trip_files import csv_source, scan_files

    t = open_tables(spark, tables_dir)
    st = store or job_store(spark, tables_dir, "stream_trip_files")
    stored = t.trip_history.select(*trips.STORED_TRIP_COLUMNS)
    # The stream only names the files; their lines are then read in splits.
    files = spark.readStream.format("binaryFile").schema("path string, modificationTime timestamp, length long, content binary")
    src = files.load(csv_source(csv_dir)).select("path")

    def land(batch: DataFrame, epoch: int) -> None:
        paths = [row.path for row in batch.collect()]
        if paths:
            _land(st, t.station, stored, scan_files(spark, paths))

    _run(src, land, st.path("_checkpoints/trip_files"))
    return stored.unionByName(trips.first_copies(_landed(st, stored)))


FLOW_SCHEMA = "station_id string, window_start timestamp_ntz, window_end timestamp_ntz, departures long, arrivals long"


def _flow_rows(counts: DataFrame) -> DataFrame:
    """Counts per station and window, columns (station_id, w, departures, arrivals), with wall-clock times."""
    return counts.select(
        "station_id", instant_to_wall("w.start").alias("window_start"), instant_to_wall("w.end").alias("window_end"),
        "departures", "arrivals",
    )


def stream_flow_15min(
    spark: SparkSession, tables_dir: str, store: TableStore | None = None, lateness: str = "25 hours"
) -> DataFrame:
    """Tumbling 15-minute departures and arrivals per station, with a watermark.

    Each window is written once, as final, when the watermark passes it; events
    later than the watermark are ignored. Windows still open when the input ends are
    read from the stream's own state, with their counts so far, so nothing is
    written for them until they are final.
    """
    st = store or job_store(spark, tables_dir, "stream_flow_15min")
    schema = open_tables(spark, tables_dir).trip_history.schema
    src = spark.readStream.schema(schema).parquet(landing_path(spark, tables_dir, "trip_history"))
    # The state names a count after its function; a sum tells the two sides apart there.
    counts = (
        movements(src).withColumn("event_time", as_instant("at")).withWatermark("event_time", lateness)
        .groupBy("station_id", F.window("event_time", "15 minutes").alias("w"))
        .agg(F.count_if(~F.col("is_arrival")).alias("departures"), F.sum(F.col("is_arrival").cast("long")).alias("arrivals"))
    )
    final, checkpoint = st.path("flow_15min"), st.path("_checkpoints/flow")
    q = (
        _flow_rows(counts).writeStream.outputMode("append").format("parquet").option("path", final)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    q.awaitTermination()
    closed = spark.read.schema(FLOW_SCHEMA).parquet(final)
    fs, state = file_system(spark, f"{checkpoint}/state")
    if not fs.exists(state):
        return closed
    open_windows = spark.read.format("statestore").load(checkpoint).select(
        "key.station_id", F.col("key.window").alias("w"), F.col("value.count").alias("departures"), F.col("value.sum").alias("arrivals")
    )
    return closed.unionByName(_flow_rows(open_windows))


def merge_inventory(inventory: DataFrame, obs: DataFrame) -> DataFrame:
    """Newer observations replace bikes and report time; capacity stays.

    ``report_id`` keeps which observation a row holds, so of reports at one
    time the greatest id wins even when they come in different batches.
    """
    key = F.struct(F.col("last_reported"), F.col("id"))
    newest = obs.where(F.col("last_reported").isNotNull()).groupBy("station_id").agg(
        F.max_by(F.struct("num_bikes_available", "last_reported", "id"), key).alias("o")
    )
    held = F.col("report_id") if "report_id" in inventory.columns else F.lit(None).cast("long")
    x = inventory.withColumn("report_id", held).join(newest, "station_id", "left")
    later = (F.col("o.last_reported") > F.col("last_reported")) | (
        (F.col("o.last_reported") == F.col("last_reported")) & (F.col("o.id") > F.col("report_id"))
    )
    newer = F.col("o").isNotNull() & (F.col("last_reported").isNull() | later)
    return x.select(
        "station_id",
        F.when(newer, F.col("o.num_bikes_available")).otherwise(F.col("current_bikes")).alias("current_bikes"),
        "capacity",
        F.when(newer, F.col("o.last_reported")).otherwise(F.col("last_reported")).alias("last_reported"),
        F.when(newer, F.col("o.id")).otherwise(F.col("report_id")).alias("report_id"),
    )


def stream_forecast(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Refresh inventory, forecasts and jobs whenever status observations arrive."""
    t = open_tables(spark, tables_dir)
    st = store or job_store(spark, tables_dir, "stream_forecast")
    # Stored once a run, so batches do not scan the trips again.
    profile = st.write("station_15min_demand", profiles.demand_profile(t))
    src = spark.readStream.schema(_status_schema(spark, tables_dir)).parquet(landing_path(spark, tables_dir, "station_status"))

    def handle(batch: DataFrame, epoch: int) -> None:
        inv = st.read("station_inventory", t.station_inventory)
        inv = st.write("station_inventory", merge_inventory(inv, batch))
        f = forecast.run_forecast(inv, t.station, profile)
        old = st.read("forecast_station_status", f.where(F.lit(False)))
        history = st.write("forecast_station_status", forecast.forecast_upsert(old, f))
        st.write("rebalancing_jobs", jobs_from_forecasts(history, t.station, inv, AS_OF))

    _run(src, handle, st.path("_checkpoints/forecast"))
    jobs = st.read("rebalancing_jobs", None)
    if jobs is None:
        inv = t.station_inventory
        f = forecast.run_forecast(inv, t.station, profile)
        jobs = jobs_from_forecasts(f, t.station, inv, AS_OF)
    return jobs.where(F.col("created_at") == ts_lit(AS_OF))
