"""Approximate and learned queries against their accuracy bounds on sf0.01."""

from __future__ import annotations

import numpy as np
import pandas as pd

from velocast.plans import analytics
from velocast.sources.tables import Tables


def _auc(labels: np.ndarray, scores: np.ndarray) -> float:
    order = np.argsort(scores, kind="mergesort")
    ranks = np.empty(len(scores))
    s = scores[order]
    i = 0
    while i < len(s):
        j = i
        while j + 1 < len(s) and s[j + 1] == s[i]:
            j += 1
        ranks[order[i:j + 1]] = (i + j) / 2 + 1
        i = j + 1
    pos = labels == 1
    n1, n0 = pos.sum(), (~pos).sum()
    return (ranks[pos].sum() - n1 * (n1 + 1) / 2) / (n1 * n0)


def test_stockout_model_ranks_well(spark, sf001):
    scored = analytics.stockout_risk_model(spark, sf001)
    # Scoring reads the stored examples and does not join the status history again.
    assert "Join" not in scored._jdf.queryExecution().optimizedPlan().toString()
    got = scored.toPandas()
    assert got["probability"].between(0, 1).all()
    assert got["label"].nunique() == 2
    assert _auc(got["label"].to_numpy(), got["probability"].to_numpy()) >= 0.70


def _durations(spark, sf001) -> pd.DataFrame:
    th = Tables(spark, sf001).trip_history.toPandas()
    th = th[th.started_at.notna() & th.ended_at.notna() & (th.ended_at > th.started_at)]
    th["m"] = (th.ended_at - th.started_at).dt.total_seconds() / 60
    return th


def test_quantiles_within_one_percent_rank(spark, sf001):
    th = _durations(spark, sf001)
    for r in analytics.trip_duration_quantiles(spark, sf001).collect():
        grp = th[th.rideable_type.isna()] if r["rideable_type"] is None else th[th.rideable_type == r["rideable_type"]]
        assert r["trip_count"] == len(grp)
        vals = np.sort(grp["m"].to_numpy())
        for q, v in ((0.5, r["p50_minutes"]), (0.9, r["p90_minutes"]), (0.99, r["p99_minutes"])):
            share = np.searchsorted(vals, v + 1e-9, side="right") / len(vals)
            assert q - 0.01 <= share <= q + 0.01 or len(vals) < 100


def test_distinct_bikes_within_five_percent(spark, sf001):
    th = Tables(spark, sf001).trip_history.toPandas()
    th = th[th.start_station_id.notna()]
    exact = th.groupby("start_station_id").bike_id.nunique()
    trips = th.groupby("start_station_id").size()
    for r in analytics.distinct_bikes_per_station(spark, sf001).collect():
        assert r["trips"] == trips[r["station_id"]]
        e = exact[r["station_id"]]
        assert abs(r["distinct_bikes"] - e) <= 0.05 * e


def test_top_routes_within_bounds(spark, sf001):
    th = Tables(spark, sf001).trip_history.toPandas()
    th = th[th.start_station_id.notna() & th.end_station_id.notna()]
    counts = th.groupby(["start_station_id", "end_station_id"]).size().sort_values(ascending=False)
    n, c20 = len(th), counts.iloc[min(19, len(counts) - 1)]
    got = analytics.top_routes_approx(spark, sf001).collect()
    assert len(got) == min(20, len(counts))
    keys = {(r["start_station_id"], r["end_station_id"]) for r in got}
    for r in got:
        exact = counts[(r["start_station_id"], r["end_station_id"])]
        assert abs(r["trip_count"] - exact) <= 0.001 * n
        assert exact >= c20 - 0.002 * n
    for k, v in counts.items():
        if v > c20 + 0.002 * n:
            assert k in keys
