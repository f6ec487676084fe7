"""Round trips, batch twins and held-out checks for jobs without reference SQL."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from velocast.operators import demand, forecast, models, status
from velocast.plans import analytics, forecasting, views
from velocast.plans.common import open_tables
from velocast.streaming import jobs


def test_reports_read_views_until_their_sources_change(spark, sf0001, tmp_path, store, monkeypatch):
    t = open_tables(spark, sf0001)
    for name in ("station", "station_status"):
        t[name].write.parquet(str(tmp_path / name))
    here = open_tables(spark, str(tmp_path))
    first = views.stored_view(here, "imbalance_scores", store)
    sources, compute = views.VIEWS["imbalance_scores"]
    monkeypatch.setitem(views.VIEWS, "imbalance_scores", (sources, None))
    # Nothing changed, so the stored rows are read and nothing is computed.
    assert views.stored_view(here, "imbalance_scores", store).exceptAll(first).count() == 0
    monkeypatch.setitem(views.VIEWS, "imbalance_scores", (sources, compute))
    newest = t.station_status.orderBy(F.desc("last_reported")).limit(1)
    newest.withColumns({"id": F.col("id") + 10**9, "num_bikes_available": F.lit(0), "num_docks_available": F.lit(9),
                        "last_reported": F.col("last_reported") + F.expr("INTERVAL 1 MINUTE"), "is_installed": F.lit(True)}).write.mode(
        "append").parquet(str(tmp_path / "station_status"))
    here = open_tables(spark, str(tmp_path))
    again = views.stored_view(here, "imbalance_scores", store)
    assert again.exceptAll(status.imbalance_scores(here.station, here.station_status)).count() == 0
    assert again.exceptAll(first).count() == 1


def test_stream_forecast_equals_batch_on_merged_inventory(spark, sf001, store):
    got = jobs.stream_forecast(spark, sf001, store)
    t = open_tables(spark, sf001)
    merged = jobs.merge_inventory(t.station_inventory, t.station_status)
    f = forecast.run_forecast(merged, t.station, demand.demand_profile(t.trip_history))
    want = forecasting.jobs_from_forecasts(f, t.station, merged)
    cols = ["from_station_id", "to_station_id", "bikes_to_move", "priority", "forecast_ts"]
    assert got.select(*cols).exceptAll(want.select(*cols)).count() == 0
    assert got.count() == want.count()


def test_metre_plan_numbers_greedy_moves(spark, sf001, store):
    plan = forecasting.rebalance_plan_metres(spark, sf001, store).toPandas()
    moves = forecasting.greedy_allocation(spark, sf001).toPandas()
    assert len(plan) == len(moves)
    plan = plan.sort_values(["from_station_id", "to_station_id"])
    assert list(plan.job_id) == list(range(1, len(plan) + 1))
    assert (plan.bikes_to_move > 0).all()


def test_learned_flow_beats_profile_and_no_change_on_held_out_time(spark, sf001):
    errors = analytics.learned_flow_errors(spark, sf001)
    assert errors["learned_flow"] < errors["no_change"] < errors["profile_flow"]


def test_flow_cells_count_empty_windows(spark, sf001):
    t = open_tables(spark, sf001)
    since, until = dt.date(2025, 6, 2), dt.date(2025, 6, 13)
    cells = models.flow_cells(t.trip_history, t.station, since, until)
    assert cells.count() == t.station.count() * 168
    total = cells.agg(F.sum("windows"), F.sum("departures"), F.sum("squares")).first()
    m = demand.movements(t.trip_history).where((F.col("at") >= F.lit(since)) & (F.col("at") < F.lit(until))).join(t.station, "station_id", "left_semi")
    net = m.groupBy("station_id", F.window(F.col("at").cast("timestamp"), "15 minutes")).agg(F.sum(F.when(F.col("is_arrival"), 1).otherwise(-1)).alias("n"))
    assert tuple(total) == (t.station.count() * 11 * 96, m.where("NOT is_arrival").count(), net.agg(F.sum(F.col("n") ** 2)).first()[0])
