"""Landed trip rows to stored trips and stations.

Landed rows carry every cell as a string, in one of several header layouts.
Resolution picks each field from its first usable alias, strips white space,
types times and coordinates, and keeps a reason for every rejected row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velocast.functions.text import blank_to_null, strip_ws
from velocast.functions.time import AS_OF, parse_trip_timestamp, ts_lit
from velocast.sources.store import broadcast_within, cut_lineage

STORED_TRIP_COLUMNS = [
    "ride_id", "start_station_id", "end_station_id", "started_at", "ended_at", "rideable_type", "member_casual",
]
STATION_COLUMNS = ["station_id", "station_name", "lat", "lon", "capacity"]


def _cell(df: DataFrame, name: str) -> Column:
    return F.col(name) if name in df.columns else F.lit(None).cast("string")


def _first_nonempty(*cols: Column) -> Column:
    return F.coalesce(*[blank_to_null(strip_ws(c)) for c in cols])


def _coord(df: DataFrame, *names: str) -> Column:
    return F.coalesce(*[strip_ws(_cell(df, n)).try_cast("double") for n in names])


def resolve_trip_rows(raw: DataFrame) -> DataFrame:
    """One typed row per landed row, with header aliases resolved.

    Ids come from ``*_station_id``, else ``*_station_code`` when the first is
    empty or absent. Coordinates from ``*_lat``/``*_lng``, else
    ``*_latitude``/``*_longitude``; a cell that is not a number is missing.
    """
    return raw.select(
        "source_file", "line_no",
        blank_to_null(strip_ws(_cell(raw, "ride_id"))).alias("ride_id"),
        _first_nonempty(_cell(raw, "start_station_id"), _cell(raw, "start_station_code")).alias("start_station_id"),
        _first_nonempty(_cell(raw, "end_station_id"), _cell(raw, "end_station_code")).alias("end_station_id"),
        parse_trip_timestamp(_cell(raw, "started_at")).alias("started_at"),
        parse_trip_timestamp(_cell(raw, "ended_at")).alias("ended_at"),
        blank_to_null(_cell(raw, "rideable_type")).alias("rideable_type"),
        blank_to_null(_cell(raw, "member_casual")).alias("member_casual"),
        blank_to_null(strip_ws(_cell(raw, "start_station_name"))).alias("start_station_name"),
        blank_to_null(strip_ws(_cell(raw, "end_station_name"))).alias("end_station_name"),
        _coord(raw, "start_lat", "start_latitude").alias("start_lat"),
        _coord(raw, "start_lng", "start_longitude").alias("start_lng"),
        _coord(raw, "end_lat", "end_latitude").alias("end_lat"),
        _coord(raw, "end_lng", "end_longitude").alias("end_lng"),
    )


def reject_reason() -> Column:
    return (
        F.when(F.col("ride_id").isNull(), "missing ride_id")
        .when(F.col("start_station_id").isNull(), "missing start station id")
        .when(F.col("end_station_id").isNull(), "missing end station id")
    )


def trip_clean(raw: DataFrame, resolved: bool = False) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) resolved rows; rejected ones carry ``reason``."""
    r = (raw if resolved else resolve_trip_rows(raw)).withColumn("reason", reject_reason())
    return r.where(F.col("reason").isNull()).drop("reason"), r.where(F.col("reason").isNotNull())


PLACE = ["source_file", "line_no"]


def first_copies(accepted: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The first row per ride_id in file order (source_file, line_no).

    ``min`` over a struct led by the order keys is a partial aggregate, so
    repeated rides collapse on the map side before the shuffle. The
    columns to ``keep`` stay as well.
    """
    payload = [c for c in STORED_TRIP_COLUMNS if c != "ride_id"]
    more = [c for c in keep if c not in PLACE]
    best = accepted.groupBy("ride_id").agg(F.min(F.struct(*PLACE, *payload, *more)).alias("f"))
    return best.select("ride_id", *[F.col(f"f.{c}").alias(c) for c in [*payload, *keep]])


def not_stored(new: DataFrame, stored: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``new`` whose keys ``stored`` lacks.

    The few new keys go to the large stored table, not the other way round, so
    it is scanned in place. ``new`` is read three times: pass a saved table.
    """
    rows = new.count()
    hits = stored.select(*keys).join(broadcast_within(new.select(*keys), rows), keys, "left_semi").distinct()
    return new.join(broadcast_within(hits, rows), keys, "left_anti").select(*new.columns)


def load_trips(raw: DataFrame, stored: DataFrame, resolved: bool = False) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(new trips, whole trip store after the load, rejected rows).

    A ride already stored keeps its stored row, so loading the same files
    again adds nothing. ``resolved`` says ``raw`` already went through
    :func:`resolve_trip_rows`.
    """
    accepted, rejected = trip_clean(raw, resolved)
    new = not_stored(cut_lineage(first_copies(accepted)), stored, ["ride_id"]).select(*STORED_TRIP_COLUMNS)
    return new, stored.select(*STORED_TRIP_COLUMNS).unionByName(new), rejected


def land_trips(raw: DataFrame, stored: DataFrame, landed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows to add to ``landed``, rejected rows) for files that may arrive in any order.

    ``landed`` keeps each ride's file and line. A copy is added when no stored
    trip has its ride and no landed copy precedes it in file order;
    :func:`first_copies` of ``landed`` are then the rides.
    """
    accepted, rejected = trip_clean(raw)
    copies = not_stored(cut_lineage(first_copies(accepted, keep=PLACE)), stored, ["ride_id"])
    copies = cut_lineage(copies)
    rows = copies.count()
    before = (
        landed.join(broadcast_within(copies.select("ride_id"), rows), "ride_id", "left_semi")
        .groupBy("ride_id").agg(F.min(F.struct(*PLACE)).alias("_before"))
    )
    first = F.col("_before").isNull() | (F.struct(*PLACE) < F.col("_before"))
    return copies.join(broadcast_within(before, rows), "ride_id", "left").where(first).drop("_before"), rejected


def stations_per_file(raw: DataFrame, resolved: bool = False) -> DataFrame:
    """Per (file, station): last non-missing name, lat and lon in line order.

    A row's end counts after its start. Rows lacking either station id are
    skipped.
    """
    r = (raw if resolved else resolve_trip_rows(raw)).where(F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull())
    ends = r.select(
        "source_file",
        F.explode(F.array(
            F.struct(
                F.col("start_station_id").alias("station_id"), F.col("start_station_name").alias("name"),
                F.col("start_lat").alias("lat"), F.col("start_lng").alias("lon"),
                (F.col("line_no") * 2).alias("o"),
            ),
            F.struct(
                F.col("end_station_id").alias("station_id"), F.col("end_station_name").alias("name"),
                F.col("end_lat").alias("lat"), F.col("end_lng").alias("lon"),
                (F.col("line_no") * 2 + 1).alias("o"),
            ),
        )).alias("e"),
    ).select("source_file", "e.*")

    def last(c: str) -> Column:
        return F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("o"))).alias(c)

    return ends.groupBy("source_file", "station_id").agg(last("name"), last("lat"), last("lon"))


def station_upsert(station: DataFrame, per_file: DataFrame, as_of=AS_OF) -> DataFrame:
    """Apply files in ascending name order as upserts into the registry.

    The name is replaced from the last file naming the station, even by NULL;
    the point only from the last file that gave both lat and lon. New
    stations get NULL capacity and ``as_of`` as their creation time; stations
    in no file keep their row.
    """
    has_point = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    seen = per_file.groupBy("station_id").agg(
        F.max_by(F.col("name"), F.col("source_file")).alias("new_name"),
        F.max_by(F.struct("lat", "lon"), F.when(has_point, F.col("source_file"))).alias("pt"),
    )
    cols = station.columns
    seen = seen.withColumn("_f", F.lit(True))
    x = station.join(seen, "station_id", "full_outer")
    out = []
    for c in cols:
        if c == "station_name":
            out.append(F.when(F.col("_f"), F.col("new_name")).otherwise(F.col(c)).alias(c))
        elif c == "lat":
            out.append(F.when(F.col("pt").isNotNull(), F.col("pt.lat")).otherwise(F.col(c)).alias(c))
        elif c == "lon":
            out.append(F.when(F.col("pt").isNotNull(), F.col("pt.lon")).otherwise(F.col(c)).alias(c))
        elif c == "created_at":
            out.append(F.coalesce(c, ts_lit(as_of)).alias(c))
        else:
            out.append(F.col(c))
    return x.select(*out)


def station_delete_cascade(station: DataFrame, inventory: DataFrame, trips: DataFrame, doomed: DataFrame):
    """Delete ``doomed`` stations unless trips refer to them.

    Returns (report, station_after, inventory_after, deleted_ids).
    """
    d = doomed.select("station_id").distinct()
    refs = trips.select(
        F.explode(F.array_distinct(F.array("start_station_id", "end_station_id"))).alias("station_id")
    ).where(F.col("station_id").isNotNull())
    ref_counts = refs.join(d, "station_id", "left_semi").groupBy("station_id").agg(
        F.count(F.lit(1)).alias("referencing_trips")
    )
    inv_rows = inventory.join(d, "station_id", "left_semi").groupBy("station_id").agg(F.count(F.lit(1)).alias("_inv"))
    rep = d.join(ref_counts, "station_id", "left").join(inv_rows, "station_id", "left").select(
        "station_id",
        F.when(F.coalesce("referencing_trips", F.lit(0)) > 0, "refused").otherwise("deleted").alias("outcome"),
        F.coalesce("referencing_trips", F.lit(0)).cast("long").alias("referencing_trips"),
        F.when(F.coalesce("referencing_trips", F.lit(0)) > 0, F.lit(0))
        .otherwise(F.coalesce("_inv", F.lit(0))).cast("long").alias("inventory_rows_deleted"),
    )
    deleted = rep.where(F.col("outcome") == "deleted").select("station_id")
    return (
        rep,
        station.join(deleted, "station_id", "left_anti"),
        inventory.join(deleted, "station_id", "left_anti"),
        deleted,
    )


def null_endpoints(suggestions: DataFrame, deleted: DataFrame) -> DataFrame:
    """Suggestion endpoints naming a deleted station become NULL."""
    gone = deleted.select(F.col("station_id").alias("_g")).distinct()
    a = gone.select(F.col("_g").alias("_gf"))
    b = gone.select(F.col("_g").alias("_gt"))
    x = suggestions.join(a, suggestions.from_station_id == a._gf, "left").join(b, F.col("to_station_id") == b._gt, "left")
    return x.select(
        *[F.when(F.col("_gf").isNotNull(), F.lit(None).cast("string")).otherwise(F.col(c)).alias(c)
          if c == "from_station_id"
          else F.when(F.col("_gt").isNotNull(), F.lit(None).cast("string")).otherwise(F.col(c)).alias(c)
          if c == "to_station_id" else F.col(c) for c in suggestions.columns]
    )


def station_update(station: DataFrame, inventory: DataFrame, as_of) -> DataFrame:
    """Set capacity from observed inventory capacity where it differs; stamp updated_at."""
    inv = inventory.where(F.col("capacity").isNotNull()).groupBy("station_id").agg(
        F.max("capacity").alias("_cap")
    )
    x = station.join(inv, "station_id", "left")
    changed = F.col("_cap").isNotNull() & ~F.col("capacity").eqNullSafe(F.col("_cap"))
    return x.select(
        *[F.when(changed, F.col("_cap")).otherwise(F.col(c)).alias(c) if c == "capacity"
          else F.when(changed, ts_lit(as_of)).otherwise(F.col(c)).alias(c) if c == "updated_at"
          else F.col(c) for c in station.columns],
        changed.alias("changed"),
    )
