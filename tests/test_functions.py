"""Column expressions on small rows built here (values made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from velocast.functions.time import parse_trip_timestamp, slot_columns
from velocast.operators.status import status_classify


def test_trip_timestamp_layouts(spark):
    cells = [
        ("2025-09-30 23:49:41-0700", dt.datetime(2025, 10, 1, 6, 49, 41)),
        ("2025-06-03 07:45:12", dt.datetime(2025, 6, 3, 7, 45, 12)),
        ("2025-06-03T07:45:12.123", dt.datetime(2025, 6, 3, 7, 45, 12, 123000)),
        ("2025-06-03 07:45:12.5+00:00", dt.datetime(2025, 6, 3, 7, 45, 12, 500000)),
        ("2025-06-03 07:45:12+02:30", dt.datetime(2025, 6, 3, 5, 15, 12)),
        (" 2025-06-03 07:45:12 ", None),
        ("junk", None), ("2025", None), ("06/14/2025 08:15", None), ("", None), (None, None),
        ("NULL", None), ("2025-02-30 10:00:00", None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cells], "c string")
    got = [r[0] for r in df.select(parse_trip_timestamp("c")).collect()]
    assert got == [w for _, w in cells]


def test_slots_start_on_sunday(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2025, 5, 3, 23, 59),), (dt.datetime(2025, 5, 4, 0, 15),)], "t timestamp_ntz"
    )
    got = [tuple(r) for r in df.select(*slot_columns("t")).collect()]
    assert got == [(6, 23, 3), (0, 0, 1)]


def test_card_labels(spark):
    rows = [(2, 20), (4, 20), (16, 20), (18, 20), (0, 20), (5, 0), (None, 20), (1, 27), (10, 21), (25, 31)]
    df = spark.createDataFrame(rows, "a int, c int")
    s, k = status_classify(F.col("a"), F.col("c"))
    got = [tuple(r) for r in df.select(s, k).collect()]
    assert got == [
        ("critical", "empty"), ("warning", "empty"), ("warning", "full"), ("critical", "full"),
        ("critical", "empty"), ("balanced", "null"), ("critical", "empty"), ("critical", "empty"),
        ("balanced", "null"), ("warning", "full"),
    ]
