"""The stored demand profile follows the trip files, reading only those that changed."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from velocast.operators import demand
from velocast.plans import profile
from velocast.sources.tables import Tables, table_schema


def _rows(df):
    return sorted(map(tuple, df.select(*demand.PROFILE_COLUMNS).collect()), key=str)


@pytest.fixture()
def tables(spark, tmp_path):
    return Tables(spark, str(tmp_path))


def _write(spark, folder, name, seed, rows=200):
    """A made-up trip file."""
    rng = random.Random(seed)

    def at():
        return rng.choice([None, dt.datetime(2025, 5, 4) + dt.timedelta(minutes=rng.randrange(20_000 + 900 * seed))])

    def station():
        return rng.choice(["A", "B", "C", None])

    trips = [(f"{seed}-{i}", station(), station(), at(), at(), None, None, None, None) for i in range(rows)]
    path = folder / "trip_history" / f"{name}.parquet"
    spark.createDataFrame(trips, table_schema("trip_history")).toPandas().to_parquet(path, coerce_timestamps="us")


def _same_as_full_build(tables, store):
    tables = Tables(tables.spark, tables.root)
    assert _rows(profile.demand_profile(tables, store)) == _rows(demand.demand_profile(tables.trip_history))
    assert _rows(profile.demand_profile_per_week(tables, store)) == _rows(demand.demand_profile_per_week(tables.trip_history))


def test_follows_added_changed_and_removed_files(spark, tmp_path, tables, store):
    (tmp_path / "trip_history").mkdir()
    _write(spark, tmp_path, "a", 1)
    _write(spark, tmp_path, "b", 2)
    _same_as_full_build(tables, store)
    _write(spark, tmp_path, "c", 5)
    _same_as_full_build(tables, store)
    # Only the new file was counted: one batch for the first two, one for the third.
    batches = store.read_all("slot_counts").groupBy("batch").agg(F.countDistinct("file").alias("files")).collect()
    assert sorted(b.files for b in batches) == [1, 2]
    _write(spark, tmp_path, "b", 3, rows=150)
    _same_as_full_build(tables, store)
    (tmp_path / "trip_history" / "c.parquet").unlink()
    _write(spark, tmp_path, "d", 4, rows=0)
    _same_as_full_build(tables, store)
    version = store.latest_version("slot_totals")
    _same_as_full_build(tables, store)
    assert store.latest_version("slot_totals") == version
    for name in "abd":
        (tmp_path / "trip_history" / f"{name}.parquet").unlink()
    assert profile.demand_profile(Tables(spark, tables.root), store).count() == 0


def test_a_run_that_stops_before_its_last_write_changes_nothing(spark, tmp_path, tables, store, monkeypatch):
    (tmp_path / "trip_history").mkdir()
    _write(spark, tmp_path, "a", 1)
    _same_as_full_build(tables, store)
    _write(spark, tmp_path, "b", 2)
    write = store.write

    def stop_at_file_list(name, df, **options):
        if name == "trip_files":
            raise RuntimeError("stopped")
        return write(name, df, **options)

    monkeypatch.setattr(store, "write", stop_at_file_list)
    with pytest.raises(RuntimeError):
        profile.demand_profile(tables, store)
    monkeypatch.undo()
    _same_as_full_build(tables, store)


def test_whole_tables(spark, store):
    for folder in ("sf0.01", "odd"):
        tables = Tables(spark, f"{data_root()}/{folder}")
        assert _rows(profile.demand_profile(tables, None)) == _rows(demand.demand_profile(tables.trip_history))
