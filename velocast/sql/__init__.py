"""Reference SQL (DuckDB dialect) stating what queries return.

Each constant is named for what it computes and reads the project's tables
as views under their own names. Tests run them over the same Parquet files
and compare with the Spark jobs. They are written the plain way (correlated
subqueries, cross joins, windows over everything), which is what makes
them a good check and a poor plan at scale.
"""

AS_OF = "TIMESTAMP '2025-07-27 00:00:00'"

HAVERSINE = (
    "(2 * 6371000 * asin(sqrt(power(sin(radians({la2} - {la1}) / 2), 2) + cos(radians({la1})) * "
    "cos(radians({la2})) * power(sin(radians({lo2} - {lo1}) / 2), 2))))"
)

DEMAND_PROFILE = """
WITH m AS (
  SELECT start_station_id AS station_id, started_at AS m_at, 0 AS arr FROM trip_history
   WHERE start_station_id IS NOT NULL AND started_at IS NOT NULL
  UNION ALL
  SELECT end_station_id, ended_at, 1 FROM trip_history
   WHERE end_station_id IS NOT NULL AND ended_at IS NOT NULL
), c AS (
  SELECT station_id, dayofweek(m_at) AS dw, hour(m_at) AS hh, minute(m_at) // 15 AS qq,
         sum(arr) AS a, sum(1 - arr) AS d
    FROM m GROUP BY ALL
)
SELECT station_id, dw::INT AS day_of_week, hh::INT AS hour_of_day, qq::INT AS quarter_hour,
       a / k AS avg_arrivals_15m, d / k AS avg_departures_15m, (a - d) / k AS avg_net_flow_15m
  FROM (SELECT *, ((a > 0)::INT + (d > 0)::INT)::DOUBLE AS k FROM c)
"""

FORECASTS = f"""
WITH p AS ({DEMAND_PROFILE}),
pts AS (
  SELECT i.*, dayofweek(last_reported) AS dw, hour(last_reported) AS hh, minute(last_reported) // 15 AS qq
    FROM station_inventory i
   WHERE last_reported IS NOT NULL AND station_id IN (SELECT station_id FROM station)
),
f AS (
  SELECT pts.*, COALESCE(
    (SELECT avg_net_flow_15m FROM p WHERE p.station_id = pts.station_id AND p.day_of_week = dw
        AND p.hour_of_day = hh AND p.quarter_hour = qq),
    (SELECT avg(avg_net_flow_15m) FROM p WHERE p.station_id = pts.station_id AND p.day_of_week = dw
        AND p.hour_of_day = hh),
    (SELECT avg(avg_net_flow_15m) FROM p WHERE p.station_id = pts.station_id AND p.hour_of_day = hh
        AND p.quarter_hour = qq),
    (SELECT avg(avg_net_flow_15m) FROM p WHERE p.station_id = pts.station_id),
    0) AS flow
  FROM pts
),
r AS (SELECT *, round(current_bikes + flow) AS raw FROM f)
SELECT station_id, last_reported AS forecast_ts,
       greatest(0, least(capacity, raw))::INT AS predicted_bikes_15m,
       CASE WHEN raw <= 2 THEN 'empty_soon' WHEN raw >= capacity - 3 THEN 'full_soon' ELSE 'balanced' END
         AS risk_status,
       flow AS expected_net_flow, current_bikes, capacity
  FROM r
"""

RUN_FORECAST = f"SELECT station_id, forecast_ts, predicted_bikes_15m, risk_status FROM ({FORECASTS})"

_ROLES = f"""
fc AS ({FORECASTS}),
snap AS (
  SELECT fc.station_id, fc.forecast_ts, fc.predicted_bikes_15m AS p, fc.risk_status AS risk,
         s.lat, s.lon, i.capacity, round(i.capacity * 0.5)::INT AS target
    FROM fc JOIN station s USING (station_id) JOIN station_inventory i USING (station_id)
   WHERE fc.forecast_ts = (SELECT max(forecast_ts) FROM fc) AND s.lat IS NOT NULL AND s.lon IS NOT NULL
),
src AS (
  SELECT station_id, lat, lon, p - target AS available,
         CASE WHEN risk = 'full_soon' THEN 1 ELSE 2 END AS pr
    FROM snap WHERE p > target AND risk <> 'empty_soon'
),
snk AS (
  SELECT station_id, lat, lon, target - p AS needed, capacity, p,
         CASE WHEN risk = 'empty_soon' THEN 1 ELSE 2 END AS pr, risk
    FROM snap WHERE p < target AND risk <> 'full_soon'
)
"""

BUILD_SUGGESTIONS = f"""
WITH {_ROLES},
pairs AS (
  SELECT src.station_id AS f, snk.station_id AS t, least(available, needed) AS mv, snk.pr,
         {HAVERSINE.format(la1='src.lat', lo1='src.lon', la2='snk.lat', lo2='snk.lon')} AS dm,
         row_number() OVER (PARTITION BY src.station_id ORDER BY snk.pr,
           sqrt(power(snk.lat - src.lat, 2) + power(snk.lon - src.lon, 2)), snk.station_id) AS rn
    FROM src CROSS JOIN snk WHERE src.station_id <> snk.station_id
)
SELECT row_number() OVER (ORDER BY f, t) AS job_id, f AS from_station_id, t AS to_station_id,
       mv::INT AS bikes_to_move, dm AS distance_m, pr AS priority,
       (SELECT max(forecast_ts) FROM fc) AS forecast_ts, {AS_OF} AS created_at
  FROM pairs WHERE rn = 1 AND mv > 0
"""

RADIUS_PAIRS_M = f"""
WITH {_ROLES}
SELECT * FROM (
  SELECT src.station_id AS from_station_id, snk.station_id AS to_station_id,
         {HAVERSINE.format(la1='src.lat', lo1='src.lon', la2='snk.lat', lo2='snk.lon')} AS distance_m,
         src.pr AS source_priority, snk.pr AS sink_priority, available, needed,
         least(available, needed)::INT AS move_count
    FROM src CROSS JOIN snk WHERE src.station_id <> snk.station_id)
 WHERE distance_m <= 5000
"""

NEAREST_SOURCE_SUGGESTIONS_KEYS = f"""
WITH {_ROLES},
pairs AS (
  SELECT src.station_id AS f, snk.station_id AS t, src.pr AS spr,
         {HAVERSINE.format(la1='src.lat', lo1='src.lon', la2='snk.lat', lo2='snk.lon')} AS dm,
         least(available, needed)::INT AS qty
    FROM src CROSS JOIN snk WHERE src.station_id <> snk.station_id AND snk.risk = 'empty_soon'
)
SELECT t AS to_station_id, f AS from_station_id, qty, dm AS distance_m FROM (
  SELECT *, row_number() OVER (PARTITION BY t ORDER BY spr, dm, f) AS rn FROM pairs WHERE dm <= 5000)
 WHERE rn = 1
"""

RISK_COUNTS = f"SELECT risk_status, count(*)::BIGINT AS forecasts FROM ({FORECASTS}) GROUP BY 1"

TIME_TO_STOCKOUT = f"""
SELECT station_id, current_bikes, capacity, expected_net_flow,
       CASE WHEN current_bikes IS NULL OR capacity IS NULL THEN NULL
            WHEN expected_net_flow < 0 THEN greatest(0, current_bikes / (-expected_net_flow) * 15)
            WHEN expected_net_flow > 0 THEN greatest(0, (capacity - current_bikes) / expected_net_flow * 15)
       END AS minutes_to_stockout,
       CASE WHEN expected_net_flow < 0 THEN 'empty' WHEN expected_net_flow > 0 THEN 'full' ELSE 'none' END
         AS direction
  FROM ({FORECASTS})
"""

STATION_CARDS = """
WITH l AS (
  SELECT station_id, num_bikes_available FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY ts DESC NULLS LAST, id DESC) AS rn
      FROM station_status WHERE station_id IN (SELECT station_id FROM station))
   WHERE rn = 1
), x AS (
  SELECT s.station_id, s.station_name, s.lat, s.lon, COALESCE(s.capacity, 0) AS cap,
         COALESCE(l.num_bikes_available, 0) AS av
    FROM station s LEFT JOIN l USING (station_id)
)
SELECT station_id AS id, station_name AS name, lat, lon AS lng, cap::INT AS capacity, av::INT AS available,
       CASE WHEN cap <= 0 THEN 'balanced' WHEN av / cap <= 0.1 THEN 'critical' WHEN av / cap >= 0.9 THEN 'critical'
            WHEN av / cap <= 0.2 THEN 'warning' WHEN av / cap >= 0.8 THEN 'warning' ELSE 'balanced' END AS status,
       CASE WHEN cap <= 0 THEN 'null' WHEN av / cap <= 0.1 THEN 'empty' WHEN av / cap >= 0.9 THEN 'full'
            WHEN av / cap <= 0.2 THEN 'empty' WHEN av / cap >= 0.8 THEN 'full' ELSE 'null' END AS type
  FROM x
"""

LATEST_STATUS = """
SELECT station_id, id, num_bikes_available, num_docks_available, last_reported, ts, is_installed, is_renting,
       is_returning
  FROM (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY ts DESC NULLS LAST, id DESC) AS rn
          FROM station_status)
 WHERE rn = 1
"""

RECENT_TRIPS = """
SELECT ride_id, start_station_id, end_station_id, started_at, ended_at,
       (epoch_us(ended_at) - epoch_us(started_at)) / 60e6 AS duration_minutes, rideable_type, member_casual
  FROM trip_history WHERE started_at IS NOT NULL AND ended_at IS NOT NULL
 ORDER BY started_at DESC, ride_id LIMIT 5
"""

DURATION_BY_RIDEABLE = """
SELECT rideable_type, count(*)::BIGINT AS trip_count,
       round(avg((epoch_us(ended_at) - epoch_us(started_at))::DECIMAL(38, 6) / 60000000), 1)::DOUBLE
         AS avg_duration_minutes,
       round(min((epoch_us(ended_at) - epoch_us(started_at))::DECIMAL(38, 6) / 60000000), 1)::DOUBLE
         AS min_duration_minutes,
       round(max((epoch_us(ended_at) - epoch_us(started_at))::DECIMAL(38, 6) / 60000000), 1)::DOUBLE
         AS max_duration_minutes
  FROM trip_history WHERE started_at IS NOT NULL AND ended_at IS NOT NULL AND ended_at > started_at
 GROUP BY 1
"""

BUSIEST_STATIONS = """
WITH e AS (
  SELECT start_station_id AS station_id FROM trip_history WHERE start_station_id IS NOT NULL
  UNION ALL SELECT end_station_id FROM trip_history WHERE end_station_id IS NOT NULL
)
SELECT station_id, station_name, count(*)::BIGINT AS total_trips
  FROM e JOIN station USING (station_id) GROUP BY 1, 2 ORDER BY 3 DESC, 1 LIMIT 5
"""

FULLEST_STATIONS = """
SELECT i.station_id, s.station_name, i.current_bikes, i.capacity,
       round(100.0 * i.current_bikes / i.capacity, 1)::DOUBLE AS fill_percentage, i.last_reported
  FROM station_inventory i JOIN station s USING (station_id)
 WHERE i.capacity <> 0 AND i.current_bikes IS NOT NULL
 ORDER BY fill_percentage DESC, i.station_id LIMIT 5
"""

STATION_FLOWS_HOURLY = f"""
WITH m AS (
  SELECT start_station_id AS station_id, date_trunc('hour', started_at) AS time_bin, 1 AS o, 0 AS i
    FROM trip_history WHERE start_station_id IS NOT NULL AND started_at >= {AS_OF} - INTERVAL 30 DAY
  UNION ALL
  SELECT end_station_id, date_trunc('hour', ended_at), 0, 1
    FROM trip_history WHERE end_station_id IS NOT NULL AND ended_at >= {AS_OF} - INTERVAL 30 DAY
)
SELECT station_id, time_bin, sum(o)::BIGINT AS outflow_count, sum(i)::BIGINT AS inflow_count,
       (sum(i) - sum(o))::BIGINT AS net_flow
  FROM m GROUP BY 1, 2
"""

ROLLING_OUTFLOW = f"""
WITH g AS (
  SELECT start_station_id AS station_id, date_trunc('hour', started_at) AS hour, count(*)::BIGINT AS outflow_count,
         round(avg(duration) / 60, 2) AS avg_duration_mins
    FROM trip_history
   WHERE started_at >= {AS_OF} - INTERVAL 7 DAY AND start_station_id IN (SELECT station_id FROM station)
   GROUP BY 1, 2
)
SELECT g.station_id, s.station_name, hour, outflow_count, avg_duration_mins,
       avg(outflow_count) OVER (PARTITION BY g.station_id ORDER BY hour ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
         AS rolling_avg_3hr
  FROM g JOIN station s USING (station_id)
"""

QUALITY_CHECKS = f"""
WITH p AS ({DEMAND_PROFILE}), fc AS ({FORECASTS}), q AS (
SELECT 'station_geometry' AS "check", count(*)::BIGINT AS checked,
       count(*) FILTER (WHERE lat IS NULL OR lon IS NULL)::BIGINT AS failing, 'FAIL' AS kind FROM station
UNION ALL
SELECT 'trip_endpoints', count(*), count(*) FILTER (WHERE start_station_id IS NULL OR end_station_id IS NULL),
       'WARNING' FROM trip_history
UNION ALL
SELECT 'trip_timestamps', count(*) FILTER (WHERE started_at IS NOT NULL AND ended_at IS NOT NULL),
       count(*) FILTER (WHERE started_at >= ended_at), 'FAIL' FROM trip_history
UNION ALL
SELECT 'inventory_bounds', count(*), count(*) FILTER (WHERE current_bikes > capacity OR current_bikes < 0), 'FAIL'
  FROM station_inventory
UNION ALL
SELECT 'forecast_bounds', count(*),
       count(*) FILTER (WHERE fc.predicted_bikes_15m > i.capacity OR fc.predicted_bikes_15m < 0), 'FAIL'
  FROM fc JOIN station_inventory i USING (station_id)
UNION ALL
SELECT 'orphan_demand', count(*), count(*) FILTER (WHERE station_id NOT IN (SELECT station_id FROM station)), 'FAIL'
  FROM p
)
SELECT "check", checked::BIGINT AS checked, failing::BIGINT AS failing,
       CASE WHEN failing = 0 THEN '✓ PASS' WHEN kind = 'WARNING' THEN '⚠ WARNING' ELSE '✗ FAIL' END AS status
  FROM q
"""

CHECK_TRIP_DURATION = """
SELECT ride_id, duration AS stored_duration,
       (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS computed_duration,
       CASE WHEN abs(duration - (epoch_us(ended_at) - epoch_us(started_at)) / 1e6) < 1 THEN 'PASS' ELSE 'FAIL' END
         AS status
  FROM trip_history
"""

MOVEMENT_BY_HOUR = """
WITH h AS (SELECT range::INT AS hour_of_day FROM range(24)),
p AS (SELECT hour(started_at) AS h, count(*) AS n FROM trip_history WHERE started_at IS NOT NULL GROUP BY 1),
r AS (SELECT hour(ended_at) AS h, count(*) AS n FROM trip_history WHERE ended_at IS NOT NULL GROUP BY 1)
SELECT hour_of_day, COALESCE(p.n, 0)::BIGINT AS pickups, COALESCE(r.n, 0)::BIGINT AS returns
  FROM h LEFT JOIN p ON p.h = hour_of_day LEFT JOIN r ON r.h = hour_of_day
"""

TABLE_PROFILE = """
SELECT 'station' AS table_name, count(*)::BIGINT AS row_count, min(created_at) AS earliest, max(created_at) AS latest
  FROM station
UNION ALL SELECT 'station_inventory', count(*), min(last_reported), max(last_reported) FROM station_inventory
UNION ALL SELECT 'station_status', count(*), min(last_reported), max(last_reported) FROM station_status
UNION ALL SELECT 'trip_history', count(*), min(started_at), max(started_at) FROM trip_history
UNION ALL SELECT 'suggestions', count(*), min(created_at), max(created_at) FROM suggestions
UNION ALL SELECT 'tasks', count(*), min(created_at), max(created_at) FROM tasks
"""

IMBALANCE_SCORES = """
WITH l AS (
  SELECT * FROM (
    SELECT st.*, row_number() OVER (PARTITION BY st.station_id ORDER BY last_reported DESC, id DESC) AS rn
      FROM station_status st WHERE is_installed AND station_id IN (SELECT station_id FROM station))
   WHERE rn = 1
)
SELECT l.station_id, s.station_name, l.num_bikes_available, l.num_docks_available, s.capacity,
       CASE WHEN s.capacity <> 0 THEN round(100.0 * l.num_bikes_available / s.capacity, 2)::DOUBLE END
         AS utilization_rate,
       CASE WHEN l.num_bikes_available < 0.15 * s.capacity THEN 'CRITICAL'
            WHEN l.num_bikes_available < 0.30 * s.capacity THEN 'HIGH'
            WHEN l.num_bikes_available > 0.85 * s.capacity THEN 'OVERFULL' ELSE 'NORMAL' END AS urgency_level,
       l.last_reported AS last_updated
  FROM l JOIN station s USING (station_id)
"""

DISPATCH_FIFO = """
WITH r AS (
  SELECT request_id, worker_id, row_number() OVER (ORDER BY requested_at, request_id) AS n
    FROM task_requests WHERE action = 'dispatch'
), t AS (
  SELECT id, row_number() OVER (ORDER BY created_at, id) AS n FROM tasks WHERE status = 'ready'
)
SELECT request_id, worker_id, t.id AS task_id, CASE WHEN t.id IS NULL THEN 'no_task' ELSE 'assigned' END AS outcome
  FROM r LEFT JOIN t USING (n)
"""

COMPLETE_TASKS = """
SELECT r.request_id, r.target_id AS task_id,
       CASE WHEN t.id IS NULL THEN 'not_found' ELSE 'completed' END AS outcome, t.worker_id
  FROM task_requests r LEFT JOIN tasks t ON t.id = r.target_id
 WHERE r.action = 'complete'
"""

STOCKOUT_RATE_HOURLY = """
WITH l AS (
  SELECT hour, station_id, num_bikes_available AS b, num_docks_available AS d FROM (
    SELECT *, date_trunc('hour', last_reported) AS hour,
           row_number() OVER (PARTITION BY station_id, date_trunc('hour', last_reported)
                              ORDER BY last_reported DESC, id DESC) AS rn
      FROM station_status WHERE last_reported IS NOT NULL)
   WHERE rn = 1
), h AS (
  SELECT hour, count(*)::BIGINT AS reporting,
         count(*) FILTER (WHERE COALESCE(b <= 0, false) OR COALESCE(d = 0, false))::BIGINT AS stocked_out
    FROM l GROUP BY 1
)
SELECT a.hour, a.reporting, a.stocked_out, 100.0 * a.stocked_out / a.reporting AS rate_pct,
       100.0 * a.stocked_out / a.reporting - 100.0 * p.stocked_out / p.reporting AS change_pct,
       100.0 * a.stocked_out / a.reporting > 5 AS above_target
  FROM h a LEFT JOIN h p ON p.hour = a.hour - INTERVAL 1 HOUR
"""


LATEST_STATUS_WITH_TIES = """
WITH j AS (SELECT st.*, s.station_name, s.capacity FROM station_status st JOIN station s USING (station_id)),
m AS (SELECT station_id, max(last_reported) AS mx FROM j GROUP BY 1)
SELECT id, j.station_id, station_name, capacity, num_bikes_available, num_docks_available, last_reported
  FROM j JOIN m ON j.station_id = m.station_id AND j.last_reported = m.mx
 WHERE is_installed
"""

STATIONS_NEEDING_ATTENTION = """
WITH l AS (
  SELECT * FROM (
    SELECT st.*, row_number() OVER (PARTITION BY station_id ORDER BY last_reported DESC, id DESC) AS rn
      FROM station_status st WHERE station_id IN (SELECT station_id FROM station))
   WHERE rn = 1
), a AS (
  SELECT to_station_id AS station_id, count(*)::BIGINT AS n, string_agg(status, ', ' ORDER BY status) AS sts
    FROM tasks WHERE status IN ('ready', 'assigned') GROUP BY 1
), x AS (
  SELECT s.station_id, s.station_name, s.capacity, l.num_bikes_available, l.num_docks_available,
         CASE WHEN l.num_bikes_available < 0.2 * s.capacity THEN 'CRITICALLY LOW'
              WHEN l.num_bikes_available > 0.8 * s.capacity THEN 'CRITICALLY HIGH' ELSE 'BALANCED' END AS status,
         COALESCE(a.n, 0)::BIGINT AS active_tasks, a.sts AS task_statuses
    FROM station s JOIN l USING (station_id) LEFT JOIN a USING (station_id)
)
SELECT * FROM x WHERE active_tasks > 0 OR status <> 'BALANCED'
"""

DISPATCH_PRIORITY = """
WITH r AS (
  SELECT request_id, worker_id, requested_at, row_number() OVER (ORDER BY requested_at, request_id) AS n
    FROM task_requests WHERE action = 'dispatch'
), t AS (
  SELECT id, priority, row_number() OVER (ORDER BY CASE priority WHEN 'critical' THEN 1 WHEN 'high' THEN 2
         WHEN 'medium' THEN 3 WHEN 'low' THEN 4 ELSE 5 END, created_at, id) AS n
    FROM tasks WHERE status = 'ready'
)
SELECT request_id, worker_id, t.id AS task_id, t.priority,
       CASE WHEN t.id IS NULL THEN 'no_task' ELSE 'assigned' END AS outcome,
       CASE WHEN t.id IS NOT NULL THEN requested_at END AS assigned_at
  FROM r LEFT JOIN t USING (n)
"""

APPROVE_SUGGESTIONS = """
WITH r AS (
  SELECT request_id, target_id, requested_at,
         row_number() OVER (PARTITION BY target_id ORDER BY requested_at, request_id) AS k
    FROM task_requests WHERE action = 'approve'
), w AS (
  SELECT r.request_id, r.target_id, r.requested_at, s.from_station_id, s.to_station_id, s.qty
    FROM r JOIN suggestions s ON s.id = r.target_id WHERE r.k = 1
), n AS (
  SELECT w.*, (SELECT max(id) FROM tasks) + row_number() OVER (ORDER BY requested_at, request_id) AS task_id FROM w
)
SELECT r.request_id, r.target_id AS suggestion_id,
       CASE WHEN n.task_id IS NULL THEN 'not_found' ELSE 'approved' END AS outcome,
       n.task_id, n.from_station_id, n.to_station_id, n.qty
  FROM (SELECT * FROM task_requests WHERE action = 'approve') r LEFT JOIN n USING (request_id)
"""

ROLLING_FLOW = f"""
WITH d AS (
  SELECT start_station_id AS station_id, date_trunc('hour', started_at) AS hour, count(*)::BIGINT AS departures
    FROM trip_history WHERE started_at >= {AS_OF} - INTERVAL 7 DAY AND start_station_id IS NOT NULL GROUP BY 1, 2
), a AS (
  SELECT end_station_id AS station_id, date_trunc('hour', ended_at) AS hour, count(*)::BIGINT AS arrivals
    FROM trip_history WHERE ended_at >= {AS_OF} - INTERVAL 7 DAY AND end_station_id IS NOT NULL GROUP BY 1, 2
)
SELECT d.station_id, s.station_name, d.hour, departures, COALESCE(arrivals, 0)::BIGINT AS arrivals,
       (COALESCE(arrivals, 0) - departures)::BIGINT AS net_flow,
       avg(departures) OVER (PARTITION BY d.station_id ORDER BY d.hour ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)
         AS rolling_avg_outflow_4hr
  FROM d JOIN station s USING (station_id) LEFT JOIN a USING (station_id, hour)
"""

PEAK_DEMAND_REPORT = f"""
SELECT station_id, day_of_week,
       ['Sunday', 'Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday'][day_of_week + 1] AS day_name,
       hour_of_day::VARCHAR || ':' || (quarter_hour * 15)::VARCHAR AS time_slot,
       round(avg_arrivals_15m, 2) AS avg_arrivals, round(avg_departures_15m, 2) AS avg_departures,
       round(avg_net_flow_15m, 2) AS avg_net_flow
  FROM ({DEMAND_PROFILE}) WHERE hour_of_day BETWEEN 7 AND 9
"""

WEEKDAY_DEMAND_BY_STATION = f"""
SELECT s.station_name, count(*)::BIGINT AS pattern_count, avg(p.avg_net_flow_15m) AS avg_net_flow
  FROM ({DEMAND_PROFILE}) p JOIN station s USING (station_id) WHERE p.day_of_week = 1 GROUP BY 1
"""

RISK_SUMMARY = f"""
WITH fc AS ({FORECASTS})
SELECT fc.risk_status, count(*)::BIGINT AS stations, round(avg(i.capacity), 0)::DOUBLE AS avg_capacity,
       round(avg(fc.predicted_bikes_15m), 1)::DOUBLE AS avg_predicted
  FROM fc JOIN station_inventory i USING (station_id)
 WHERE fc.forecast_ts = (SELECT max(forecast_ts) FROM fc) GROUP BY 1
"""

LATEST_FORECAST_PER_STATION = f"""
WITH fc AS ({FORECASTS}),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY forecast_ts DESC) AS rn FROM fc)
       WHERE rn = 1)
SELECT l.station_id, l.forecast_ts, l.predicted_bikes_15m, l.risk_status, i.capacity,
       round(i.capacity * 0.5)::INT AS target, s.lat, s.lon
  FROM l JOIN station s USING (station_id) JOIN station_inventory i USING (station_id)
"""

TASK_METRICS = """
SELECT lower(trim(worker_id, ' \t')) AS worker, count(*)::BIGINT AS tasks,
       count(*) FILTER (WHERE status = 'completed')::BIGINT AS completed,
       COALESCE(sum(qty) FILTER (WHERE status = 'completed'), 0)::BIGINT AS bikes_moved,
       count(*) FILTER (WHERE status = 'completed') / count(*) AS completion_rate,
       avg((epoch_us(assigned_at) - epoch_us(created_at)) / 6e7) AS mean_wait_min,
       avg((epoch_us(completed_at) - epoch_us(assigned_at)) / 6e7) FILTER (WHERE status = 'completed')
         AS mean_service_min
  FROM tasks WHERE worker_id IS NOT NULL GROUP BY 1
"""

APPROVAL_AUDIT = """
WITH s AS (SELECT * FROM suggestions WHERE id IN (SELECT suggestion_id FROM tasks))
SELECT id AS suggestion_id, 'suggestion' AS record_type, id AS record_id, status, created_at AS at FROM s
UNION ALL
SELECT t.suggestion_id, 'task', t.id, t.status, t.created_at FROM tasks t WHERE t.suggestion_id IN (SELECT id FROM s)
"""

TRIPS_IN_ID_SET = """
SELECT * FROM trip_history
 WHERE ride_id IN (SELECT regexp_replace(ride_id, '^\\s+|\\s+$', '', 'g') FROM trip_csv
                    WHERE regexp_replace(ride_id, '^\\s+|\\s+$', '', 'g') <> '')
"""

DEMAND_PROFILE_PER_WEEK = """
WITH m AS (
  SELECT start_station_id AS station_id, started_at AS m_at, 0 AS arr FROM trip_history
   WHERE start_station_id IS NOT NULL AND started_at IS NOT NULL
  UNION ALL
  SELECT end_station_id, ended_at, 1 FROM trip_history WHERE end_station_id IS NOT NULL AND ended_at IS NOT NULL
), span AS (
  SELECT least(min(started_at::DATE), min(ended_at::DATE)) AS d0,
         greatest(max(started_at::DATE), max(ended_at::DATE)) AS d1 FROM trip_history
), w AS (
  SELECT dayofweek(d) AS dw, count(*) AS n FROM span, range(d0, d1 + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d) GROUP BY 1
), c AS (
  SELECT station_id, dayofweek(m_at) AS dw, hour(m_at) AS hh, minute(m_at) // 15 AS qq,
         sum(arr) AS a, sum(1 - arr) AS d FROM m GROUP BY ALL
)
SELECT station_id, c.dw::INT AS day_of_week, hh::INT AS hour_of_day, qq::INT AS quarter_hour,
       a / n AS avg_arrivals_15m, d / n AS avg_departures_15m, (a - d) / n AS avg_net_flow_15m
  FROM c JOIN w USING (dw)
"""


_STRIP = "nullif(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '')"
_TS_SHAPE = "'^\\d{{4}}-\\d{{2}}-\\d{{2}}[ T]\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d+)?([+-]\\d{{2}}:?\\d{{2}})?$'"


def _parse_ts(c: str) -> str:
    x = f"trim({c})"
    base = f"try_cast(replace(substr({x}, 1, 19), 'T', ' ') || substr(regexp_extract(substr({x}, 20), '^(\\.\\d+)', 1), 1, 7) AS TIMESTAMP)"
    off = f"regexp_extract({x}, '([+-]\\d{{2}}):?(\\d{{2}})$', 1)"
    mins = f"(CASE WHEN {off} = '' THEN 0 ELSE (substr({off}, 1, 1) || '1')::INT * (substr({off}, 2, 2)::INT * 60 + regexp_extract({x}, '(\\d{{2}})$', 1)::INT) END)"
    return f"CASE WHEN regexp_matches({x}, {_TS_SHAPE.format()}) THEN {base} - {mins} * INTERVAL 1 MINUTE END"


RESOLVED_TRIP_ROWS = f"""
SELECT source_file, line_no,
       {_STRIP.format(c='ride_id')} AS ride_id,
       COALESCE({_STRIP.format(c='start_station_id')}, {_STRIP.format(c='start_station_code')}) AS start_station_id,
       COALESCE({_STRIP.format(c='end_station_id')}, {_STRIP.format(c='end_station_code')}) AS end_station_id,
       {_parse_ts('started_at')} AS started_at, {_parse_ts('ended_at')} AS ended_at,
       nullif(rideable_type, '') AS rideable_type, nullif(member_casual, '') AS member_casual,
       {_STRIP.format(c='start_station_name')} AS start_station_name,
       {_STRIP.format(c='end_station_name')} AS end_station_name,
       COALESCE(TRY_CAST(trim(start_lat) AS DOUBLE), TRY_CAST(trim(start_latitude) AS DOUBLE)) AS start_lat,
       COALESCE(TRY_CAST(trim(start_lng) AS DOUBLE), TRY_CAST(trim(start_longitude) AS DOUBLE)) AS start_lng,
       COALESCE(TRY_CAST(trim(end_lat) AS DOUBLE), TRY_CAST(trim(end_latitude) AS DOUBLE)) AS end_lat,
       COALESCE(TRY_CAST(trim(end_lng) AS DOUBLE), TRY_CAST(trim(end_longitude) AS DOUBLE)) AS end_lng
  FROM trip_csv
"""

LOAD_TRIPS = f"""
WITH r AS ({RESOLVED_TRIP_ROWS}),
ok AS (SELECT * FROM r WHERE ride_id IS NOT NULL AND start_station_id IS NOT NULL AND end_station_id IS NOT NULL),
first AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ride_id ORDER BY source_file, line_no) AS k FROM ok)
   WHERE k = 1 AND ride_id NOT IN (SELECT ride_id FROM trip_history)
)
SELECT ride_id, start_station_id, end_station_id, started_at, ended_at, rideable_type, member_casual
  FROM trip_history
UNION ALL
SELECT ride_id, start_station_id, end_station_id, started_at, ended_at, rideable_type, member_casual FROM first
"""

POPULATE_STATIONS = f"""
WITH r AS (SELECT * FROM ({RESOLVED_TRIP_ROWS}) WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL),
ends AS (
  SELECT source_file, start_station_id AS sid, start_station_name AS nm, start_lat AS la, start_lng AS lo,
         line_no * 2 AS o FROM r
  UNION ALL
  SELECT source_file, end_station_id, end_station_name, end_lat, end_lng, line_no * 2 + 1 FROM r
),
pf AS (
  SELECT source_file, sid,
         (SELECT nm FROM ends e2 WHERE e2.source_file = e.source_file AND e2.sid = e.sid AND nm IS NOT NULL
           ORDER BY o DESC LIMIT 1) AS nm,
         (SELECT la FROM ends e2 WHERE e2.source_file = e.source_file AND e2.sid = e.sid AND la IS NOT NULL
           ORDER BY o DESC LIMIT 1) AS la,
         (SELECT lo FROM ends e2 WHERE e2.source_file = e.source_file AND e2.sid = e.sid AND lo IS NOT NULL
           ORDER BY o DESC LIMIT 1) AS lo
    FROM (SELECT DISTINCT source_file, sid FROM ends) e
),
n AS (SELECT sid, nm FROM (SELECT *, row_number() OVER (PARTITION BY sid ORDER BY source_file DESC) AS k FROM pf)
       WHERE k = 1),
p AS (SELECT sid, la, lo FROM (SELECT *, row_number() OVER (PARTITION BY sid ORDER BY source_file DESC) AS k
                                FROM pf WHERE la IS NOT NULL AND lo IS NOT NULL) WHERE k = 1)
SELECT COALESCE(st.station_id, n.sid) AS station_id,
       CASE WHEN n.sid IS NOT NULL THEN n.nm ELSE st.station_name END AS station_name,
       CASE WHEN p.sid IS NOT NULL THEN p.la ELSE st.lat END AS lat,
       CASE WHEN p.sid IS NOT NULL THEN p.lo ELSE st.lon END AS lon,
       st.capacity
  FROM station st FULL OUTER JOIN n ON st.station_id = n.sid
  LEFT JOIN p ON p.sid = COALESCE(st.station_id, n.sid)
"""

INGEST_RUN = f"""
WITH r AS ({RESOLVED_TRIP_ROWS}),
ok AS (SELECT * FROM r WHERE ride_id IS NOT NULL AND start_station_id IS NOT NULL AND end_station_id IS NOT NULL),
loaded AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ride_id ORDER BY source_file, line_no) AS k
                            FROM ok) WHERE k = 1)
SELECT * FROM ({DEMAND_PROFILE.replace("trip_history", "loaded")})
"""

RECENT_STATUS = """
SELECT st.id, s.station_name AS name, num_bikes_available, num_docks_available, last_reported
  FROM station_status st JOIN station s USING (station_id) ORDER BY last_reported DESC, id DESC LIMIT 10
"""

RECENT_STATUS_COUNT = f"""
SELECT count(*)::BIGINT AS total_records,
       CASE WHEN count(*) > 0 THEN 'PASS: Join query executed' ELSE 'FAIL: No records returned' END AS test_result
  FROM station_status st JOIN station s USING (station_id) WHERE last_reported >= {AS_OF} - INTERVAL 7 DAY
"""

STATUS_HISTORY = f"""
SELECT * FROM station_status
 WHERE station_id = 'NV-A1' AND last_reported >= {AS_OF} - INTERVAL 24 HOUR
"""

STATION_COORDINATES = """
SELECT station_id, station_name, lon AS longitude, lat AS latitude FROM station
 WHERE lat IS NOT NULL AND lon IS NOT NULL
"""

NEAREST_STATIONS = f"""
SELECT station_id, station_name, {HAVERSINE.format(la1='40.44', lo1='-79.99', la2='lat', lo2='lon')} AS distance_meters
  FROM station WHERE lat IS NOT NULL AND lon IS NOT NULL
 ORDER BY sqrt(power(lon + 79.99, 2) + power(lat - 40.44, 2)), station_id LIMIT 5
"""

TRIPS_BY_STATION = "SELECT * FROM trip_history WHERE start_station_id = (SELECT min(station_id) FROM station)"

TRIPS_IN_RANGE = f"""
SELECT * FROM trip_history WHERE started_at BETWEEN {AS_OF} - INTERVAL 30 DAY AND {AS_OF}
"""

TRIP_BY_ID = "SELECT * FROM trip_history WHERE ride_id = (SELECT min(ride_id) FROM trip_history)"

DASHBOARD_COUNTS = f"""
SELECT (SELECT count(*) FROM ({STATION_CARDS}) WHERE status = 'critical')::BIGINT AS critical_stations,
       (SELECT count(*) FROM tasks WHERE status IS DISTINCT FROM 'completed')::BIGINT AS open_tasks
"""

WORKER_CLAIMS = f"""
SELECT worker_id, count(*)::BIGINT AS claims, list_sort(list(id))::VARCHAR AS task_ids
  FROM tasks WHERE assigned_at BETWEEN {AS_OF} - INTERVAL 1 MINUTE AND {AS_OF}
 GROUP BY 1 HAVING count(*) >= 2
"""

LATEST_UTILIZATION = """
WITH l AS (
  SELECT * FROM (
    SELECT st.*, row_number() OVER (PARTITION BY st.station_id ORDER BY last_reported DESC, id DESC) AS rn
      FROM station_status st WHERE is_installed AND station_id IN (SELECT station_id FROM station))
   WHERE rn = 1
)
SELECT l.station_id, s.station_name, s.capacity, l.num_bikes_available, l.num_docks_available,
       CASE WHEN s.capacity <> 0 THEN round(100.0 * l.num_bikes_available / s.capacity, 2)::DOUBLE END
         AS utilization_pct,
       CASE WHEN s.lat IS NOT NULL THEN 'POINT(' || s.lon::VARCHAR || ' ' || s.lat::VARCHAR || ')' END AS location,
       l.last_reported, l.is_renting, l.is_returning
  FROM l JOIN station s USING (station_id)
"""

STATION_UPDATE = f"""
SELECT s.station_id, COALESCE(CASE WHEN i.capacity <> s.capacity THEN i.capacity END, s.capacity) AS capacity,
       CASE WHEN i.capacity <> s.capacity THEN {AS_OF} ELSE s.updated_at END AS updated_at,
       COALESCE(i.capacity <> s.capacity, false) AS changed
  FROM station s LEFT JOIN station_inventory i ON i.station_id = s.station_id AND i.capacity IS NOT NULL
"""

INVENTORY_APPLY_MOVES = f"""
WITH d AS (
  SELECT station_id, sum(q)::BIGINT AS delta FROM (
    SELECT to_station_id AS station_id, qty AS q FROM tasks
     WHERE status = 'completed' AND completed_at > {AS_OF} - INTERVAL 24 HOUR AND completed_at <= {AS_OF}
    UNION ALL
    SELECT from_station_id, -qty FROM tasks
     WHERE status = 'completed' AND completed_at > {AS_OF} - INTERVAL 24 HOUR AND completed_at <= {AS_OF})
   GROUP BY 1
), x AS (
  SELECT i.station_id, COALESCE(d.delta, 0)::BIGINT AS delta,
         (COALESCE(i.current_bikes, 0) + COALESCE(d.delta, 0))::BIGINT AS new_bikes, i.capacity, i.current_bikes
    FROM station_inventory i LEFT JOIN d USING (station_id)
), y AS (
  SELECT *, new_bikes < 0 OR COALESCE(new_bikes > capacity, false) AS out_of_bounds FROM x
)
SELECT station_id, delta, new_bikes, out_of_bounds,
       NOT (SELECT bool_or(out_of_bounds) FROM y) AS applied,
       (CASE WHEN (SELECT bool_or(out_of_bounds) FROM y) THEN current_bikes ELSE new_bikes END)::BIGINT
         AS current_bikes
  FROM y
"""

FORECAST_CHANGE_REPORT = f"""
SELECT fc.station_id, s.station_name, i.current_bikes, fc.predicted_bikes_15m,
       (fc.predicted_bikes_15m - i.current_bikes)::INT AS change, fc.risk_status, fc.forecast_ts
  FROM ({FORECASTS}) fc JOIN station s USING (station_id) JOIN station_inventory i USING (station_id)
 ORDER BY fc.forecast_ts DESC, fc.station_id LIMIT 10
"""

JOBS_REPORT = f"""
WITH j AS ({BUILD_SUGGESTIONS})
SELECT job_id, a.station_name AS from_station_name, b.station_name AS to_station_name, bikes_to_move,
       round(distance_m) AS distance_m, priority
  FROM j LEFT JOIN station a ON a.station_id = j.from_station_id LEFT JOIN station b ON b.station_id = j.to_station_id
 ORDER BY priority, j.distance_m, job_id LIMIT 10
"""

CONSTRAINT_VIOLATIONS = """
WITH v AS (
  SELECT 'station' AS t, station_id AS k, 'capacity_positive' AS r FROM station WHERE capacity <= 0
  UNION ALL SELECT 'station', station_id, 'lat_range' FROM station WHERE NOT lat BETWEEN -90 AND 90
  UNION ALL SELECT 'station', station_id, 'lon_range' FROM station WHERE NOT lon BETWEEN -180 AND 180
  UNION ALL SELECT 'station_inventory', station_id, 'station_fk' FROM station_inventory
             WHERE station_id NOT IN (SELECT station_id FROM station)
  UNION ALL SELECT 'station_status', id::VARCHAR, 'station_fk' FROM station_status
             WHERE station_id NOT IN (SELECT station_id FROM station)
  UNION ALL SELECT 'station_status', id::VARCHAR, 'bikes_nonnegative' FROM station_status WHERE num_bikes_available < 0
  UNION ALL SELECT 'station_status', id::VARCHAR, 'docks_not_null' FROM station_status WHERE num_docks_available IS NULL
  UNION ALL SELECT 'station_status', id::VARCHAR, 'docks_nonnegative' FROM station_status WHERE num_docks_available < 0
  UNION ALL SELECT 'trip_history', ride_id, 'start_fk' FROM trip_history
             WHERE start_station_id NOT IN (SELECT station_id FROM station)
  UNION ALL SELECT 'trip_history', ride_id, 'end_fk' FROM trip_history
             WHERE end_station_id NOT IN (SELECT station_id FROM station)
  UNION ALL SELECT 'trip_history', ride_id, 'end_after_start' FROM trip_history WHERE NOT ended_at > started_at
  UNION ALL SELECT 'trip_history', ride_id, 'duration_positive' FROM trip_history WHERE NOT duration > 0
  UNION ALL SELECT 'suggestions', id::VARCHAR, 'qty_positive' FROM suggestions WHERE NOT qty > 0
  UNION ALL SELECT 'suggestions', id::VARCHAR, 'distinct_ends' FROM suggestions WHERE from_station_id = to_station_id
  UNION ALL SELECT 'tasks', id::VARCHAR, 'qty_positive' FROM tasks WHERE NOT qty > 0
  UNION ALL SELECT 'tasks', id::VARCHAR, 'status_enum' FROM tasks WHERE status NOT IN ('ready', 'assigned', 'completed')
  UNION ALL SELECT 'tasks', id::VARCHAR, 'priority_enum' FROM tasks
             WHERE priority NOT IN ('critical', 'high', 'medium', 'low')
)
SELECT t AS table_name, k AS row_key, r AS rule FROM v
"""

ROLLING_FLOW_FULL = f"""
WITH h AS ({STATION_FLOWS_HOURLY})
SELECT h.station_id, s.station_name, time_bin AS hour, outflow_count AS departures, inflow_count AS arrivals,
       (inflow_count - outflow_count)::BIGINT AS net_flow,
       avg(outflow_count) OVER (PARTITION BY h.station_id ORDER BY time_bin ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)
         AS rolling_avg_outflow_4hr
  FROM h JOIN station s USING (station_id) WHERE time_bin >= {AS_OF} - INTERVAL 7 DAY
"""

URGENT_STATIONS = f"""
SELECT station_id, station_name, num_bikes_available, capacity, utilization_rate, urgency_level
  FROM ({IMBALANCE_SCORES}) WHERE urgency_level IN ('CRITICAL', 'HIGH')
"""

SUGGESTION_DEDUP = f"""
SELECT from_station_id, to_station_id, bikes_to_move AS qty, {AS_OF} AS created_at
  FROM ({BUILD_SUGGESTIONS}) j
 WHERE NOT EXISTS (SELECT 1 FROM suggestions s WHERE s.status = 'pending'
                     AND s.from_station_id = j.from_station_id AND s.to_station_id = j.to_station_id)
   AND NOT EXISTS (SELECT 1 FROM tasks t WHERE t.status IN ('ready', 'assigned')
                     AND t.from_station_id = j.from_station_id AND t.to_station_id = j.to_station_id)
"""

STATION_DELETE_CASCADE = """
WITH d AS (SELECT DISTINCT station_id FROM station WHERE capacity = 0),
r AS (
  SELECT d.station_id, count(t.ride_id)::BIGINT AS n FROM d LEFT JOIN trip_history t
    ON t.start_station_id = d.station_id OR t.end_station_id = d.station_id GROUP BY 1
)
SELECT r.station_id, CASE WHEN n > 0 THEN 'refused' ELSE 'deleted' END AS outcome, n AS referencing_trips,
       CASE WHEN n > 0 THEN 0 ELSE (SELECT count(*) FROM station_inventory i WHERE i.station_id = r.station_id)
       END::BIGINT AS inventory_rows_deleted
  FROM r
"""

FORECAST_TREND_BLEND = f"""
WITH fc AS ({FORECASTS}),
pt AS (
  SELECT st.station_id, st.last_reported,
         arg_max(st.num_bikes_available, st.id) AS bikes
    FROM station_status st JOIN fc ON fc.station_id = st.station_id AND st.last_reported <= fc.forecast_ts
   GROUP BY 1, 2
),
rk AS (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY last_reported DESC) AS k FROM pt),
tr AS (
  SELECT a.station_id,
         CASE WHEN epoch_us(a.last_reported) > epoch_us(b.last_reported)
              THEN (a.bikes - b.bikes) / ((epoch_us(a.last_reported) - epoch_us(b.last_reported)) / 6e7) * 15 END
           AS trend_flow
    FROM rk a JOIN rk b ON a.station_id = b.station_id AND a.k = 1 AND b.k = 2
), x AS (
  SELECT fc.*, tr.trend_flow,
         CASE WHEN tr.trend_flow IS NULL THEN expected_net_flow
              ELSE 0.5 * expected_net_flow + 0.5 * tr.trend_flow END AS flow
    FROM fc LEFT JOIN tr USING (station_id)
), r AS (SELECT *, round(current_bikes + flow) AS raw FROM x)
SELECT station_id, forecast_ts, expected_net_flow AS historical_flow, trend_flow,
       greatest(0, least(capacity, raw))::INT AS predicted_bikes_15m,
       CASE WHEN raw <= 2 THEN 'empty_soon' WHEN raw >= capacity - 3 THEN 'full_soon' ELSE 'balanced' END
         AS risk_status
  FROM r
"""

# Each past observation's forecast beside the first observation 15 to 30 minutes later.
PAST_FORECASTS = f"""
WITH p AS ({DEMAND_PROFILE}),
o AS (
  SELECT st.id, st.station_id, st.num_bikes_available AS current_bikes, s.capacity, st.last_reported,
         dayofweek(st.last_reported) AS dw, hour(st.last_reported) AS hh, minute(st.last_reported) // 15 AS qq
    FROM station_status st JOIN station s USING (station_id)
   WHERE st.num_bikes_available IS NOT NULL AND st.last_reported IS NOT NULL
),
f AS (
  SELECT o.*, COALESCE(
    (SELECT avg_net_flow_15m FROM p WHERE p.station_id = o.station_id AND p.day_of_week = dw
        AND p.hour_of_day = hh AND p.quarter_hour = qq),
    (SELECT avg(avg_net_flow_15m) FROM p WHERE p.station_id = o.station_id AND p.day_of_week = dw
        AND p.hour_of_day = hh),
    (SELECT avg(avg_net_flow_15m) FROM p WHERE p.station_id = o.station_id AND p.hour_of_day = hh
        AND p.quarter_hour = qq),
    (SELECT avg(avg_net_flow_15m) FROM p WHERE p.station_id = o.station_id), 0) AS flow
  FROM o
),
pr AS (SELECT *, round(current_bikes + flow) AS raw FROM f),
pa AS (
  SELECT pr.station_id, raw, capacity, (
    SELECT {{'bikes': n.num_bikes_available, 'docks': n.num_docks_available}} FROM station_status n
     WHERE n.station_id = pr.station_id AND n.num_bikes_available IS NOT NULL
       AND n.last_reported BETWEEN pr.last_reported + INTERVAL 15 MINUTE AND pr.last_reported + INTERVAL 30 MINUTE
     ORDER BY n.last_reported, n.id DESC LIMIT 1) AS actual
  FROM pr
)
SELECT station_id, raw, capacity, greatest(0, least(capacity, raw))::INT AS pred, actual.bikes AS next_bikes,
       actual.docks AS next_docks
  FROM pa WHERE actual IS NOT NULL
"""

FORECAST_ACCURACY = f"""
SELECT station_id, count(*)::BIGINT AS pairs, avg(abs(pred - next_bikes)) AS mae, avg(pred - next_bikes) AS bias
  FROM ({PAST_FORECASTS}) GROUP BY 1
"""

JOBS_SUMMARY = f"""
SELECT count(*)::BIGINT AS jobs, sum(bikes_to_move)::BIGINT AS bikes FROM ({BUILD_SUGGESTIONS})
"""

TASK_METRICS_BY_STATION = """
SELECT to_station_id AS station, count(*)::BIGINT AS tasks,
       count(*) FILTER (WHERE status = 'completed')::BIGINT AS completed,
       COALESCE(sum(qty) FILTER (WHERE status = 'completed'), 0)::BIGINT AS bikes_moved,
       count(*) FILTER (WHERE status = 'completed') / count(*) AS completion_rate,
       avg((epoch_us(assigned_at) - epoch_us(created_at)) / 6e7) AS mean_wait_min,
       avg((epoch_us(completed_at) - epoch_us(assigned_at)) / 6e7) FILTER (WHERE status = 'completed')
         AS mean_service_min
  FROM tasks GROUP BY 1
"""

STREAM_STATUS_FEED = """
WITH snaps AS (SELECT DISTINCT ON (snapshot_id) * FROM status_feed),
e AS (SELECT snapshot_id, last_updated, unnest(data.stations) AS s FROM snaps)
SELECT snapshot_id, s.station_id, s.num_bikes_available, s.num_docks_available, s.is_installed, s.is_renting,
       s.is_returning,
       CASE WHEN s.last_reported <> 0 THEN make_timestamp(s.last_reported * 1000000) END AS last_reported,
       CASE WHEN last_updated <> 0 THEN make_timestamp(last_updated * 1000000) END AS feed_updated
  FROM e
"""

STREAM_INVENTORY = """
SELECT station_id, num_bikes_available AS current_bikes, num_docks_available AS docks, last_reported, id AS source_id
  FROM (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY last_reported DESC NULLS LAST, id DESC) AS k
          FROM station_status)
 WHERE k = 1
"""

STREAM_FLOW_15MIN = """
WITH m AS (
  SELECT start_station_id AS station_id, time_bucket(INTERVAL 15 MINUTE, started_at) AS w, 1 AS d, 0 AS a
    FROM trip_history WHERE start_station_id IS NOT NULL AND started_at IS NOT NULL
  UNION ALL
  SELECT end_station_id, time_bucket(INTERVAL 15 MINUTE, ended_at), 0, 1
    FROM trip_history WHERE end_station_id IS NOT NULL AND ended_at IS NOT NULL
)
SELECT station_id, w AS window_start, w + INTERVAL 15 MINUTE AS window_end, sum(d)::BIGINT AS departures,
       sum(a)::BIGINT AS arrivals
  FROM m GROUP BY 1, 2
"""

TOP_ROUTES = """
SELECT start_station_id, end_station_id, count(*)::BIGINT AS trip_count FROM trip_history
 WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL
 GROUP BY 1, 2 ORDER BY 3 DESC, 1, 2 LIMIT 20
"""

TRIPS_BY_MONTH = "SELECT *, strftime(started_at, '%Y-%m') AS month FROM trip_history"

APPROVE_STATION_SUGGESTIONS = """
WITH a AS (
  SELECT target_id, min((requested_at, request_id)) AS r FROM task_requests WHERE action = 'approve' GROUP BY 1
)
SELECT (SELECT COALESCE(max(id), 0) FROM tasks) + row_number() OVER (ORDER BY r) AS task_id, s.id AS suggestion_id,
       COALESCE(s.to_station_id, s.from_station_id) AS station_id,
       CASE WHEN s.to_station_id IS NOT NULL THEN 'ADD_BIKES' ELSE 'REMOVE_BIKES' END AS task_type,
       s.qty AS bikes_count, 'ready' AS status, r[1] AS approved_at
  FROM suggestions s JOIN a ON a.target_id = s.id WHERE s.status = 'pending' AND s.qty > 0
"""

_MERGED_INVENTORY = """
SELECT i.station_id,
       CASE WHEN o.station_id IS NOT NULL AND (i.last_reported IS NULL OR o.last_reported > i.last_reported)
            THEN o.num_bikes_available ELSE i.current_bikes END AS current_bikes,
       i.capacity,
       CASE WHEN o.station_id IS NOT NULL AND (i.last_reported IS NULL OR o.last_reported > i.last_reported)
            THEN o.last_reported ELSE i.last_reported END AS last_reported
  FROM station_inventory i LEFT JOIN (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY last_reported DESC, id DESC) AS k
                     FROM station_status WHERE last_reported IS NOT NULL) WHERE k = 1) o USING (station_id)
"""

STREAM_FORECAST = "WITH merged_inventory AS (" + _MERGED_INVENTORY + ") SELECT * FROM (" + BUILD_SUGGESTIONS.replace(
    "station_inventory", "merged_inventory") + ")"

_GREEDY_MOVES = f"""
WITH RECURSIVE {_ROLES},
e AS (
  SELECT * FROM (
    SELECT src.station_id AS f, snk.station_id AS t, src.pr AS spr, src.available AS av, snk.pr AS kpr,
           {HAVERSINE.format(la1='src.lat', lo1='src.lon', la2='snk.lat', lo2='snk.lon')} AS dm
      FROM src CROSS JOIN snk WHERE src.station_id <> snk.station_id)
   WHERE dm <= 5000
),
s AS (SELECT f, av, row_number() OVER (ORDER BY spr, av DESC, f) AS r FROM (SELECT DISTINCT f, spr, av FROM e)),
k AS (SELECT station_id AS t, least(needed, capacity - p) AS need FROM snk),
st(r, t, sent, mv_f, mv) AS (
  SELECT 0, t, 0, NULL::VARCHAR, 0 FROM k
  UNION ALL
  SELECT p.r + 1, p.t, p.sent + COALESCE(x.mv, 0), x.f, COALESCE(x.mv, 0)
    FROM st p
    LEFT JOIN (
      SELECT e.f, e.t, q.r,
             greatest(0, least(k.need - q.sent, s.av - COALESCE(sum(k.need - q.sent) OVER (
               PARTITION BY e.f ORDER BY e.kpr, e.dm, e.t ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)))
               AS mv
        FROM e JOIN s ON s.f = e.f JOIN st q ON q.t = e.t AND s.r = q.r + 1 JOIN k ON k.t = e.t
    ) x ON x.t = p.t AND x.r = p.r
   WHERE p.r < (SELECT max(r) FROM s)
)
SELECT st.mv_f AS from_station_id, st.t AS to_station_id, st.mv::INT AS bikes_to_move, e.dm AS distance_m,
       e.kpr AS priority, (SELECT max(forecast_ts) FROM fc) AS forecast_ts
  FROM st JOIN e ON e.f = st.mv_f AND e.t = st.t WHERE st.mv > 0
"""

GREEDY_ALLOCATION = f"SELECT from_station_id, to_station_id, bikes_to_move, distance_m FROM ({_GREEDY_MOVES})"

REBALANCE_PLAN_METRES = f"""
SELECT row_number() OVER (ORDER BY from_station_id, to_station_id) AS job_id, from_station_id, to_station_id,
       bikes_to_move, distance_m, priority, forecast_ts, {AS_OF} AS created_at
  FROM ({_GREEDY_MOVES})
"""

ORACLE_SQL: dict[str, str] = {
    "build_station_flow_15min": DEMAND_PROFILE,
    "run_forecast": RUN_FORECAST,
    "build_suggestions": BUILD_SUGGESTIONS,
    "rebalance_next_15min": BUILD_SUGGESTIONS,
    "radius_pairs_m": RADIUS_PAIRS_M,
    "risk_counts": RISK_COUNTS,
    "time_to_stockout": TIME_TO_STOCKOUT,
    "station_cards": STATION_CARDS,
    "latest_status": LATEST_STATUS,
    "recent_trips": RECENT_TRIPS,
    "duration_by_rideable": DURATION_BY_RIDEABLE,
    "busiest_stations": BUSIEST_STATIONS,
    "fullest_stations": FULLEST_STATIONS,
    "station_flows_hourly": STATION_FLOWS_HOURLY,
    "rolling_outflow": ROLLING_OUTFLOW,
    "check_trip_duration": CHECK_TRIP_DURATION,
    "movement_by_hour": MOVEMENT_BY_HOUR,
    "table_profile": TABLE_PROFILE,
    "imbalance_scores": IMBALANCE_SCORES,
    "dispatch_fifo": DISPATCH_FIFO,
    "complete_tasks": COMPLETE_TASKS,
    "stockout_rate_hourly": STOCKOUT_RATE_HOURLY,
    "quality_checks": QUALITY_CHECKS,
    "nearest_source_suggestions": NEAREST_SOURCE_SUGGESTIONS_KEYS,
    "latest_status_with_ties": LATEST_STATUS_WITH_TIES,
    "stations_needing_attention": STATIONS_NEEDING_ATTENTION,
    "dispatch_priority": DISPATCH_PRIORITY,
    "approve_suggestions": APPROVE_SUGGESTIONS,
    "rolling_flow": ROLLING_FLOW,
    "peak_demand_report": PEAK_DEMAND_REPORT,
    "weekday_demand_by_station": WEEKDAY_DEMAND_BY_STATION,
    "risk_summary": RISK_SUMMARY,
    "latest_forecast_per_station": LATEST_FORECAST_PER_STATION,
    "task_metrics": TASK_METRICS,
    "approval_audit": APPROVAL_AUDIT,
    "trips_in_id_set": TRIPS_IN_ID_SET,
    "demand_profile_per_week": DEMAND_PROFILE_PER_WEEK,
    "recent_status": RECENT_STATUS,
    "recent_status_count": RECENT_STATUS_COUNT,
    "status_history": STATUS_HISTORY,
    "station_coordinates": STATION_COORDINATES,
    "nearest_stations": NEAREST_STATIONS,
    "trips_by_station": TRIPS_BY_STATION,
    "trips_in_range": TRIPS_IN_RANGE,
    "trip_by_id": TRIP_BY_ID,
    "dashboard_counts": DASHBOARD_COUNTS,
    "worker_claims": WORKER_CLAIMS,
    "latest_utilization": LATEST_UTILIZATION,
    "inventory_apply_moves": INVENTORY_APPLY_MOVES,
    "forecast_change_report": FORECAST_CHANGE_REPORT,
    "jobs_report": JOBS_REPORT,
    "constraint_violations": CONSTRAINT_VIOLATIONS,
    "rolling_flow_full": ROLLING_FLOW_FULL,
    "urgent_stations": URGENT_STATIONS,
    "suggestion_dedup": SUGGESTION_DEDUP,
    "forecast_trend_blend": FORECAST_TREND_BLEND,
    "forecast_accuracy": FORECAST_ACCURACY,
    "jobs_summary": JOBS_SUMMARY,
    "task_metrics_by_station": TASK_METRICS_BY_STATION,
    "stream_status_feed": STREAM_STATUS_FEED,
    "stream_inventory": STREAM_INVENTORY,
    "stream_trip_ingest": LOAD_TRIPS,
    "stream_flow_15min": STREAM_FLOW_15MIN,
    "stream_forecast": STREAM_FORECAST,
    "top_routes_approx": TOP_ROUTES,
    "approve_station_suggestions": APPROVE_STATION_SUGGESTIONS,
    "greedy_allocation": GREEDY_ALLOCATION,
    "rebalance_plan_metres": REBALANCE_PLAN_METRES,
}
