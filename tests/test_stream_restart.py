"""Streams resumed from their checkpoints after more files land."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from velocast.operators.demand import movements
from velocast.sources.tables import Tables
from velocast.streaming import jobs


def _stage(spark, sf001, tmp_path):
    """A table folder whose trip_csv is a landing folder, filled in two steps."""
    root = tmp_path / "tables"
    t = Tables(spark, sf001)
    for name in ("station", "trip_history", "station_inventory"):
        t[name].write.parquet(str(root / name))
    raw = t["trip_csv"]
    files = sorted(r[0] for r in raw.select("source_file").distinct().collect())
    cut = files[len(files) // 2]
    first, second = raw.where(F.col("source_file") < cut), raw.where(F.col("source_file") >= cut)
    return str(root), first, second


def test_replayed_trip_batches_change_no_stored_table(spark, sf001, store, monkeypatch):
    def stored_rows():
        return {n: store.read_all(n).count() for n in ("trip_rejects", "landed_trips")} | {"station": store.read("station").count()}

    jobs.stream_trip_ingest(spark, sf001, store)
    before = stored_rows()
    run = jobs._run
    monkeypatch.setattr(jobs, "_run", lambda stream, handler, checkpoint: run(stream, handler, f"{checkpoint}-again"))
    jobs.stream_trip_ingest(spark, sf001, store)
    assert stored_rows() == before


def test_same_time_report_with_greater_id_wins_across_batches(spark):
    inventory = spark.sql("SELECT 's' station_id, 1 current_bikes, 9 capacity, TIMESTAMP_NTZ '2025-01-01 00:00:00' last_reported")
    for report, bikes in ((5, 3), (4, 2), (6, 4), (6, 4)):
        inventory = jobs.merge_inventory(inventory, spark.sql(
            f"SELECT {report}L id, 's' station_id, {bikes} num_bikes_available, TIMESTAMP_NTZ '2025-01-02 00:00:00' last_reported"
        ))
        assert inventory.first()["current_bikes"] == max(3, bikes)


def test_inventory_state_resumes_with_late_older_reports(spark, sf001, tmp_path, store):
    root = tmp_path / "tables"
    s = Tables(spark, sf001).station_status
    # Newer reports land first, older ones later: the older ones must not win.
    cut = s.approxQuantile("id", [0.5], 0.0)[0]
    s.where(F.col("id") >= cut).write.parquet(str(root / "station_status"))
    jobs.stream_inventory(spark, str(root), store)
    s.where(F.col("id") < cut).write.mode("append").parquet(str(root / "station_status"))
    got = jobs.stream_inventory(spark, str(root), store)
    want = s.groupBy("station_id").agg(
        F.max_by("id", F.struct(F.col("last_reported").isNotNull(), "last_reported", "id")).alias("source_id")
    )
    assert got.select("station_id", "source_id").exceptAll(want).count() == 0
    assert got.count() == want.count()


def test_flow_windows_are_written_once_as_final(spark, sf0001, tmp_path, store):
    """Trips land in three steps; only events far behind those seen before may be missing."""
    root = tmp_path / "tables"
    trips = Tables(spark, sf0001).trip_history
    days = [dt.datetime(2025, 5, 4), dt.datetime(2025, 6, 1), dt.datetime(2025, 7, 1), dt.datetime(2026, 1, 1)]
    final = 0
    for low, high in zip(days, days[1:]):
        part = trips.where((F.col("started_at") >= F.lit(low)) & (F.col("started_at") < F.lit(high)))
        part.coalesce(1).write.mode("append").parquet(str(root / "trip_history"))
        got = jobs.stream_flow_15min(spark, str(root), store)
        closed = spark.read.parquet(store.path("flow_15min"))
        assert closed.select("station_id", "window_start").distinct().count() == closed.count() > final
        final = closed.count()
    # A trip's end may lie behind the watermark of an earlier step; none does so far behind here.
    seen = trips.where(F.col("started_at") >= F.lit(days[0]))
    m = movements(seen).groupBy("station_id", F.window(F.col("at").cast("timestamp"), "15 minutes").alias("w")).agg(
        F.count_if(~F.col("is_arrival")).alias("departures"), F.count_if(F.col("is_arrival")).alias("arrivals")
    ).select("station_id", F.col("w.start").cast("timestamp_ntz").alias("window_start"), "departures", "arrivals")
    assert got.count() == m.count() and got.select(*m.columns).exceptAll(m).count() == 0
    assert final < got.count()


def test_flow_stream_without_trips(spark, sf0001, tmp_path, store):
    (tmp_path / "trip_history").mkdir()
    assert jobs.stream_flow_15min(spark, str(tmp_path), store).count() == 0
