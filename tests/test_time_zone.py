"""Wall-clock results do not depend on the session time zone."""

from __future__ import annotations

from velocast.plans import analytics, reporting
from velocast.sources.tables import Tables
from velocast.streaming import jobs


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_jobs_agree_across_session_time_zones(spark, sf001, store):
    def run():
        return {
            "flows": _rows(reporting.station_flows_hourly(spark, sf001, store)),
            "stockout": _rows(reporting.stockout_rate_hourly(spark, sf001)),
            "accuracy": _rows(analytics.forecast_accuracy(spark, sf001)),
            "feed": _rows(jobs.flatten_feed(Tables(spark, sf001).status_feed)),
        }

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = run()
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert run() == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
