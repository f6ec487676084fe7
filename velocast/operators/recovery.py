"""Station ids for landed trips that came with coordinates only."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velocast.functions.geo import haversine_m, unit_cube_cell
from velocast.operators import trips
from velocast.sources.store import broadcast_within

CELL = ["cx", "cy", "cz"]


def with_nearest_station(points: DataFrame, station: DataFrame, lat: str, lon: str, within_m: float, name: str) -> DataFrame:
    """Add ``name``: the station nearest to each point, the least id on ties, or NULL if none is in range.

    Stations are listed by the cells of a 3-D grid around them, whose side is the
    range, so each point meets the stations of one cell's list. Points are not
    grouped: lists of bounded size are sent to them.
    """
    located = station.where("lat IS NOT NULL AND lon IS NOT NULL").select(
        "station_id", "lat", "lon", *unit_cube_cell("lat", "lon", within_m)
    )
    shifts = F.explode(F.array(*[F.struct(*[F.lit(d).alias(c) for d, c in zip(s, CELL)]) for s in product((-1, 0, 1), repeat=3)]))
    around = located.withColumn("s", shifts).select(
        *[(F.col(c) + F.col(f"s.{c}")).alias(c) for c in CELL], F.struct("station_id", "lat", "lon").alias("at")
    )
    lists = around.groupBy(*CELL).agg(F.collect_list("at").alias("_near"))
    lists = broadcast_within(lists, 27 * station.count())

    def measured(at: Column) -> Column:
        return F.struct(haversine_m(lat, lon, at["lat"], at["lon"]).alias("m"), at["station_id"].alias("id"))

    nearest = F.array_min(F.transform("_near", measured))
    x = points.select("*", *unit_cube_cell(lat, lon, within_m)).join(lists, CELL, "left")
    return x.withColumn(name, F.when(nearest["m"] <= within_m, nearest["id"])).drop("_near", *CELL)


def fill_station_ids(resolved: DataFrame, station: DataFrame, within_m: float = 250.0) -> DataFrame:
    """Set each missing station id to the nearest station's, and flag it in start_recovered or end_recovered."""
    x = resolved
    for end in ("start", "end"):
        x = with_nearest_station(x, station, f"{end}_lat", f"{end}_lng", within_m, "_found")
        own = F.col(f"{end}_station_id")
        x = x.withColumns({
            f"{end}_recovered": own.isNull() & F.col("_found").isNotNull(), f"{end}_station_id": F.coalesce(own, "_found"),
        }).drop("_found")
    return x


def recover_rejected_trips(
    resolved: DataFrame, stored: DataFrame, station: DataFrame, within_m: float = 250.0
) -> tuple[DataFrame, DataFrame]:
    """(recovered rides, rows still rejected) of landed rows that lack only a station id.

    Rides that are stored or that landed whole in another row are left out; of a
    ride's recovered copies the first in file order counts.
    """
    accepted, rejected = trips.trip_clean(resolved, resolved=True)
    whole = rejected.where("ride_id IS NOT NULL").drop("reason")
    filled = fill_station_ids(whole, station, within_m).withColumn("reason", trips.reject_reason())
    rides = trips.first_copies(filled.where("reason IS NULL"), keep=["start_recovered", "end_recovered"])
    known = stored.select("ride_id").unionByName(accepted.select("ride_id"))
    left = filled.where("reason IS NOT NULL").drop("start_recovered", "end_recovered")
    still = rejected.where("ride_id IS NULL").unionByName(left)
    return rides.join(known, "ride_id", "left_anti"), still
