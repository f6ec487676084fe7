"""Headed CSV files in several layouts (rides and stations made up for the test)."""

from __future__ import annotations

import datetime as dt
import random
import uuid

import pytest

from velocast.operators import trips
from velocast.sources.trip_files import landed_rows, scan_trip_csv

A = (
    "ride_id,rideable_type,started_at,ended_at,start_station_name,start_station_id,end_station_name,"
    "end_station_id,start_lat,start_lng,end_lat,end_lng,member_casual\n"
    'R1,classic_bike,2025-06-03 07:45:12,2025-06-03 08:00:00,"Elm St, North",S1,Oak,S2,40.1,-80.1,40.2,-80.2,member\n'
    "R2,electric_bike,2025-09-30 23:49:41-0700,junk,Elm,S1 ,Oak,S2,,,n/a,-80.2,casual\n"
    "\n"
    "R3,classic_bike,2025-06-03 09:00:00,2025-06-03 09:10:00,Elm,,Oak,S2,1,1,1,1,member\n"
)
B = (
    "MEMBER_CASUAL,Ride_Id,START_STATION_CODE,End_Station_Code,Started_At,Ended_At,start_latitude,start_longitude\n"
    "casual,R1,S9,S8,2025-06-04 07:00:00,2025-06-04 07:30:00,1,2\n"
    "member, R4\t,S3,S1,2025-06-04T10:00:00.250,2025-06-04 10:20:00,40.3,-80.3\n"
)
C = (
    "ride_id,start_station_id,start_station_code,end_station_id,end_station_code,started_at,ended_at\n"
    "R5,,S4,S1,,2025-06-05 10:00:00,2025-06-05 10:05:00\n"
)


def _write(tmp_path):
    d = tmp_path / "landing"
    d.mkdir()
    (d / "a.csv").write_text(A)
    (d / "b.csv").write_text(B)
    (d / "c.csv").write_text(C)
    (d / "notes.txt").write_text("not a trip file\n")
    return str(d)


def test_scan_maps_cells_by_header_name(spark, tmp_path):
    rows = {(r["source_file"].rsplit("/", 1)[-1], r["line_no"]): r for r in scan_trip_csv(spark, _write(tmp_path)).collect()}
    assert sorted(rows) == [("a.csv", 2), ("a.csv", 3), ("a.csv", 5), ("b.csv", 2), ("b.csv", 3), ("c.csv", 2)]
    a2 = rows[("a.csv", 2)]
    assert a2["start_station_name"] == "Elm St, North" and a2["start_station_code"] is None
    assert rows[("a.csv", 5)]["start_station_id"] == ""
    b3 = rows[("b.csv", 3)]
    assert (b3["ride_id"], b3["start_station_code"], b3["member_casual"]) == (" R4\t", "S3", "member")
    assert b3["start_station_id"] is None and b3["start_latitude"] == "40.3"
    assert rows[("c.csv", 2)]["start_station_id"] == ""


def test_loaded_files_follow_the_load_rules(spark, tmp_path):
    raw = scan_trip_csv(spark, _write(tmp_path))
    stored = spark.createDataFrame([], ", ".join(f"{c} string" if c not in ("started_at", "ended_at")
                                                 else f"{c} timestamp_ntz" for c in trips.STORED_TRIP_COLUMNS))
    new, _, rejected = trips.load_trips(raw, stored)
    got = {r["ride_id"]: r for r in new.collect()}
    assert sorted(got) == ["R1", "R2", "R4", "R5"]
    assert got["R1"]["start_station_id"] == "S1" and got["R1"]["member_casual"] == "member"
    assert got["R2"]["started_at"] == dt.datetime(2025, 10, 1, 6, 49, 41) and got["R2"]["ended_at"] is None
    assert got["R4"]["started_at"] == dt.datetime(2025, 6, 4, 10, 0, 0, 250000)
    assert got["R5"]["start_station_id"] == "S4"
    assert [r["reason"] for r in rejected.collect()] == ["missing start station id"]


def test_quotes_line_breaks_wide_files_and_short_records(spark):
    more = ",".join(f"extra{i}" for i in range(70))
    text = (
        f'{more}, Ride_ID ,member_casual\r\n{"x," * 70}"R ""1""","a\r\nb, c"\r\n\r\n'
        f'{"x," * 70}R2\r\n{"x," * 70}R3,,surplus'
    )
    files = spark.createDataFrame([("f.csv", text), ("empty.csv", ""), ("header.csv", "ride_id\n")], "path string, content string")
    rows = [(r.source_file, r.line_no, r.ride_id, r.member_casual, r.started_at) for r in landed_rows(files).collect()]
    assert rows == [("f.csv", 2, 'R "1"', "a\r\nb, c", None), ("f.csv", 5, "R2", None, None), ("f.csv", 6, "R3", "", None)]


def test_folder_without_files(spark, tmp_path):
    with pytest.warns(UserWarning, match="no CSV files"):
        assert scan_trip_csv(spark, str(tmp_path)).count() == 0


def test_a_lone_carriage_return_is_part_of_its_cell(spark):
    text = 'ride_id,member_casual\r\nR1,a\rb\r\n"R\r2",c\r\n\r\nR3,\r\n'
    rows = landed_rows(spark.createDataFrame([("f.csv", text)], "path string, content string")).collect()
    assert [(r.line_no, r.ride_id, r.member_casual) for r in rows] == [(2, "R1", "a\rb"), (3, "R\r2", "c"), (5, "R3", "")]


def test_files_read_in_splits_equal_files_read_whole(spark, tmp_path):
    """Made-up files cut every few hundred bytes, often within quotes, some of them longer than a split."""
    rng = random.Random(8)
    cells = ["x", "", "a b", '"c, d"', '"say ""hi"""', '"two\nlines"', '"' + "long\r\n,line " * 90 + '"', "lone\rreturn"]
    contents = {}
    for name, count, end in (("a", 400, "\n"), ("b", 300, "\r\n"), ("c", 3, "\n"), ("d", 0, "\n")):
        lines = ["END_station_name,ride_id , other,start_station_name"]
        for i in range(count):
            weights = [9, 3, 9, 5, 5, 3, 1, 3]
            lines.append(",".join([rng.choices(cells, weights)[0], f"R{i}", *rng.choices(cells, weights, k=rng.randrange(4))]))
            lines += [""] * (rng.random() < 0.1)
        contents[name] = end.join(lines) + end * (name != "b")
        (tmp_path / f"{name}.csv").write_bytes(contents[name].encode())

    def rows(df):
        return sorted((r.source_file.rsplit("/", 1)[-1], *tuple(r)[1:]) for r in df.na.fill("<null>").collect())

    want = rows(landed_rows(spark.createDataFrame([(f"{n}.csv", c) for n, c in contents.items()], "path string, content string")))
    assert len(want) == 703
    options = {"spark.sql.files.maxPartitionBytes": "700", "spark.sql.files.openCostInBytes": "1"}
    for key, value in options.items():
        spark.conf.set(key, value)
    try:
        found = scan_trip_csv(spark, str(tmp_path))
        assert found.rdd.getNumPartitions() > 20
        assert rows(found) == want
    finally:
        for key in options:
            spark.conf.unset(key)
