"""Running a job again over the same input leaves its stored tables unchanged."""

from __future__ import annotations

from velocast.plans import forecasting


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_rebalance_rerun_gives_same_forecasts_and_jobs(spark, sf001, store):
    jobs1 = _rows(forecasting.rebalance_next_15min(spark, sf001, store))
    hist1 = _rows(store.read("forecast_station_status"))
    jobs2 = _rows(forecasting.rebalance_next_15min(spark, sf001, store))
    hist2 = _rows(store.read("forecast_station_status"))
    assert jobs1 == jobs2 and hist1 == hist2
    assert len({(r[0], r[1]) for r in hist2}) == len(hist2)
