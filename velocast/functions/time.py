"""Time expressions: 15-minute slots, hour bins, durations and trip time parsing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The moment "now" stands for in every report; passing it explicitly keeps
# results reproducible instead of depending on the wall clock.
AS_OF = dt.datetime(2025, 7, 27, 0, 0, 0)

# Day names indexed by day_of_week, where 0 is Sunday.
DAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]

# A trip time cell: date, space or T, time, optional fraction, optional
# offset written as +HHMM or +HH:MM.
TRIP_TS_SHAPE = r"^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d+)?(([+-])(\d{2}):?(\d{2}))?\z"


def ts_lit(value: dt.datetime) -> Column:
    """A timestamp_ntz literal, built from text so no time zone is applied."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


# Wall-clock arithmetic below never passes through the session time zone, so
# results are the same under any spark.sql.session.timeZone and across DST.
EPOCH = dt.datetime(1970, 1, 1)


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00 to a timestamp_ntz wall-clock time."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_diff("MICROSECOND", ts_lit(EPOCH), c)


def from_epoch_seconds(secs: Column | str) -> Column:
    """1970-01-01 00:00 plus a number of seconds, as timestamp_ntz."""
    c = F.col(secs) if isinstance(secs, str) else secs
    return ts_lit(EPOCH) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), c.cast("decimal(18,6)"))


def as_instant(ts: Column | str) -> Column:
    """A zoned timestamp whose UTC reading equals the wall-clock time (for watermarks)."""
    return F.timestamp_micros(epoch_micros(ts))


def instant_to_wall(ts: Column | str) -> Column:
    """Inverse of :func:`as_instant`."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return from_epoch_seconds(F.unix_micros(c) / F.lit(1_000_000))


def slot_columns(ts: Column | str, prefix: str = "") -> list[Column]:
    """day_of_week (0 = Sunday), hour_of_day and quarter_hour of a timestamp."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return [
        (F.dayofweek(c) - 1).alias(f"{prefix}day_of_week"),
        F.hour(c).alias(f"{prefix}hour_of_day"),
        F.floor(F.minute(c) / 15).cast("int").alias(f"{prefix}quarter_hour"),
    ]


def hour_floor(ts: Column | str) -> Column:
    """Truncate to the clock hour, keeping timestamp_ntz."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.make_timestamp_ntz(
        F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0)
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """(end - start) in seconds with the microsecond fraction kept."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("MICROSECOND", s, e) / F.lit(1e6)


def day_name(dow: Column | str) -> Column:
    c = F.col(dow) if isinstance(dow, str) else dow
    return F.element_at(F.array(*[F.lit(n) for n in DAY_NAMES]), c + 1)


def parse_trip_timestamp(cell: Column | str) -> Column:
    """Type a trip time cell.

    Accepted: ``YYYY-MM-DD HH:MM:SS`` (or ``T``), an optional fraction and an
    optional offset. Offsets are shifted to UTC. Any other cell, including
    padded times, bare years and US dates, gives NULL so the row is kept with a missing time.
    """
    s = F.col(cell) if isinstance(cell, str) else cell
    ok = s.rlike(TRIP_TS_SHAPE)
    # The shape fixes the first 19 characters; the rest is fraction and offset.
    base = F.concat(F.substring(s, 1, 10), F.lit(" "), F.substring(s, 12, 8))
    rest = F.substring(s, 20, 64)
    frac = F.substring(F.regexp_extract(rest, r"^(\.\d+)", 1), 1, 7)
    off = F.regexp_extract(rest, r"([+-]\d{2}:?\d{2})$", 1)
    local = F.concat(base, frac).try_cast("timestamp_ntz")
    digits = F.regexp_replace(off, ":", "")
    off_min = F.substring(digits, 2, 2).try_cast("int") * 60 + F.substring(digits, 4, 2).try_cast("int")
    sign = F.when(F.substring(digits, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    shifted = local - F.make_dt_interval(F.lit(0), F.lit(0), sign * off_min, F.lit(0))
    return F.when(ok, F.when(off != "", shifted).otherwise(local))
