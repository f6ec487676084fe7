"""Bike moves between stations that no trip explains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velocast.functions.time import seconds_between
from velocast.operators.ranking import with_previous


def bike_relocations(trips: DataFrame) -> DataFrame:
    """Station pairs between which bikes were moved without a ride.

    A bike that ends one trip at a station and starts its next trip at another was
    moved in between. Every trip with a bike and a start time counts as a bike's next
    trip, usable or not; ids are compared exactly.
    """
    x = trips.where("bike_id IS NOT NULL AND started_at IS NOT NULL").select(
        "bike_id", "started_at", "ride_id", "ended_at", "start_station_id", "end_station_id"
    )
    # Equal trip times are ordered by ride; the further columns only make repeated rides land the same way each run.
    moved = with_previous(x, x.columns, ["bike_id", "end_station_id", "ended_at"], "before").where(
        "before.bike_id = bike_id AND before.end_station_id <> start_station_id AND before.ended_at <= started_at"
    )
    return moved.groupBy(
        F.col("before.end_station_id").alias("from_station_id"), F.col("start_station_id").alias("to_station_id")
    ).agg(
        F.count("*").alias("moves"), F.count_distinct("bike_id").alias("bikes"),
        (F.avg(seconds_between(F.col("before.ended_at"), F.col("started_at"))) / 3600).alias("mean_gap_hours"),
    )
