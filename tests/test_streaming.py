"""Streams equal their batch twins on the sf0.01 tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from velocast.operators import demand
from velocast.sources.tables import Tables
from velocast.streaming import jobs


def test_status_feed_equals_batch_flattening(spark, sf001, store):
    got = jobs.stream_status_feed(spark, sf001, store)
    batch = jobs.flatten_feed(Tables(spark, sf001).status_feed.dropDuplicates(["snapshot_id"]))
    assert got.count() == batch.count()
    assert got.exceptAll(batch).count() == 0
    again = jobs.stream_status_feed(spark, sf001, store)
    assert again.count() == batch.count()


def test_inventory_state_equals_latest_per_station(spark, sf001, store):
    got = jobs.stream_inventory(spark, sf001, store)
    s = Tables(spark, sf001).station_status
    want = s.groupBy("station_id").agg(
        F.max_by("id", F.struct(F.col("last_reported").isNotNull(), "last_reported", "id")).alias("source_id")
    )
    assert got.select("station_id", "source_id").exceptAll(want).count() == 0
    assert got.count() == want.count()


def test_flow_windows_match_batch_counts(spark, sf001, store):
    got = jobs.stream_flow_15min(spark, sf001, store)
    m = demand.movements(Tables(spark, sf001).trip_history)
    want = m.groupBy("station_id", F.window(F.col("at").cast("timestamp"), "15 minutes").alias("w")).agg(
        F.count_if(~F.col("is_arrival")).alias("departures"), F.count_if(F.col("is_arrival")).alias("arrivals")
    ).select("station_id", F.col("w.start").cast("timestamp_ntz").alias("window_start"), "departures", "arrivals")
    # One batch holds everything here, so no event is behind the watermark.
    assert got.select(*want.columns).exceptAll(want).count() == 0
    assert got.count() == want.count()
