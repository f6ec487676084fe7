"""Reference SQL (DuckDB dialect) for planning and recovery jobs."""

from velocast.sql import DEMAND_PROFILE_PER_WEEK, HAVERSINE, PAST_FORECASTS, RESOLVED_TRIP_ROWS

UNMET_DEMAND = f"""
WITH p AS ({DEMAND_PROFILE_PER_WEEK}),
r AS (
  SELECT * FROM station_status QUALIFY row_number() OVER (PARTITION BY station_id, last_reported ORDER BY id DESC) = 1
), h AS (
  SELECT station_id, num_bikes_available <= 0 AS is_empty, COALESCE(num_docks_available = 0, false) AS is_full, last_reported AS a,
         least(last_reported + INTERVAL 15 MINUTE,
               COALESCE(lead(last_reported) OVER (PARTITION BY station_id ORDER BY last_reported),
                        last_reported + INTERVAL 15 MINUTE)) AS b
    FROM r
), cut AS (
  SELECT station_id, is_empty, is_full, greatest(a, q) AS a, least(b, q + INTERVAL 15 MINUTE) AS b
    FROM h, range(time_bucket(INTERVAL 15 MINUTE, a), b, INTERVAL 15 MINUTE) t(q)
), m AS (SELECT *, epoch_us(b - a) / 6e7 AS minutes FROM cut)
SELECT m.station_id, sum(minutes) AS observed_minutes, sum(minutes * is_empty::INT) AS empty_minutes,
       sum(minutes * is_full::INT) AS full_minutes,
       sum(minutes * is_empty::INT * COALESCE(avg_departures_15m, 0) / 15) AS lost_pickups,
       sum(minutes * is_full::INT * COALESCE(avg_arrivals_15m, 0) / 15) AS lost_returns
  FROM m LEFT JOIN p ON p.station_id = m.station_id AND day_of_week = dayofweek(a) AND hour_of_day = hour(a)
       AND quarter_hour = minute(a) // 15
 GROUP BY 1
"""

START_OF_DAY_LEVELS = f"""
WITH p AS ({DEMAND_PROFILE_PER_WEEK}),
slots AS (
  SELECT station.station_id, capacity, d::INT AS day_of_week, s, COALESCE(avg_net_flow_15m, 0) AS net
    FROM station, range(7) a(d), range(96) b(s)
    LEFT JOIN p ON p.station_id = station.station_id AND p.day_of_week = d AND hour_of_day * 4 + quarter_hour = s
   WHERE capacity > 0
), run AS (SELECT *, sum(net) OVER (PARTITION BY station_id, day_of_week ORDER BY s) AS total FROM slots),
e AS (
  SELECT station_id, day_of_week, any_value(capacity) AS capacity, least(0, min(total)) AS lo, greatest(0, max(total)) AS hi
    FROM run GROUP BY 1, 2
)
SELECT station_id, day_of_week, round(lo, 4) AS lowest, round(hi, 4) AS highest,
       round(greatest(0, least(capacity, (capacity - lo - hi) / 2)), 4) AS start_bikes
  FROM e
"""

BIKE_RELOCATIONS = """
WITH x AS (
  SELECT *, lag(end_station_id) OVER w AS from_station_id, lag(ended_at) OVER w AS left_at
    FROM trip_history WHERE bike_id IS NOT NULL AND started_at IS NOT NULL
  WINDOW w AS (PARTITION BY bike_id ORDER BY started_at, ride_id)
)
SELECT from_station_id, start_station_id AS to_station_id, count(*) AS moves, count(DISTINCT bike_id) AS bikes,
       avg(epoch_us(started_at - left_at) / 3.6e9) AS mean_gap_hours
  FROM x WHERE from_station_id <> start_station_id AND left_at <= started_at
 GROUP BY 1, 2
"""

RISK_THRESHOLD_BACKTEST = f"""
WITH pairs AS ({PAST_FORECASTS}),
judged AS (
  SELECT 'empty_soon' AS risk, t::INT AS threshold, raw <= t AS warned, next_bikes <= 0 AS event FROM pairs, range(11) g(t)
  UNION ALL
  SELECT 'full_soon', t::INT, COALESCE(raw >= capacity - t, false), COALESCE(next_docks = 0, false) FROM pairs, range(11) g(t)
)
SELECT risk, threshold, count(*) AS pairs, count_if(warned)::BIGINT AS warnings, count_if(event)::BIGINT AS events,
       count_if(warned AND event)::BIGINT AS hits,
       count_if(warned AND event) / nullif(count_if(warned), 0) AS precision,
       count_if(warned AND event) / nullif(count_if(event), 0) AS recall
  FROM judged GROUP BY 1, 2
"""

_NEAREST = """(
  SELECT arg_min(s.station_id, (d, s.station_id)) FROM (
    SELECT station_id, {distance} AS d FROM station WHERE lat IS NOT NULL AND lon IS NOT NULL
  ) s WHERE d <= 250)"""


def _nearest(end: str) -> str:
    distance = HAVERSINE.format(la1=f"c.{end}_lat", lo1=f"c.{end}_lng", la2="lat", lo2="lon")
    return _NEAREST.format(distance=distance)


RECOVER_REJECTED_TRIPS = f"""
WITH r AS ({RESOLVED_TRIP_ROWS}),
c AS (SELECT * FROM r WHERE ride_id IS NOT NULL AND (start_station_id IS NULL OR end_station_id IS NULL)),
f AS (
  SELECT ride_id, source_file, line_no, started_at, ended_at, rideable_type, member_casual,
         COALESCE(start_station_id, {_nearest('start')}) AS start_station_id,
         COALESCE(end_station_id, {_nearest('end')}) AS end_station_id,
         start_station_id IS NULL AS start_recovered, end_station_id IS NULL AS end_recovered
    FROM c
)
SELECT ride_id, start_station_id, end_station_id, started_at, ended_at, rideable_type, member_casual, start_recovered, end_recovered
  FROM f
 WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL
   AND ride_id NOT IN (SELECT ride_id FROM trip_history)
   AND ride_id NOT IN (
     SELECT ride_id FROM r WHERE ride_id IS NOT NULL AND start_station_id IS NOT NULL AND end_station_id IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY source_file, line_no) = 1
"""

PLANNING_SQL: dict[str, str] = {
    "unmet_demand": UNMET_DEMAND,
    "start_of_day_levels": START_OF_DAY_LEVELS,
    "bike_relocations": BIKE_RELOCATIONS,
    "risk_threshold_backtest": RISK_THRESHOLD_BACKTEST,
}
