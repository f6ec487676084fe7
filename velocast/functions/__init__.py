"""Column expressions shared by the operators.

Everything here returns a ``pyspark.sql.Column`` built from built-in
functions, so it stays inside whole-stage code generation.
"""

from velocast.functions.geo import haversine_m, planar_deg, unit_cube_cell
from velocast.functions.numeric import pct, round_half_up
from velocast.functions.text import blank_to_null, strip_ws
from velocast.functions.time import (
    AS_OF,
    day_name,
    hour_floor,
    parse_trip_timestamp,
    seconds_between,
    slot_columns,
)

__all__ = [
    "AS_OF",
    "blank_to_null",
    "day_name",
    "haversine_m",
    "hour_floor",
    "parse_trip_timestamp",
    "pct",
    "planar_deg",
    "round_half_up",
    "seconds_between",
    "slot_columns",
    "strip_ws",
    "unit_cube_cell",
]
