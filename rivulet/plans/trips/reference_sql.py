"""Plain SQL statements of the trip jobs (DuckDB dialect), used to test them."""

from __future__ import annotations


_CLEANED_YEARS = "year IN (2021, 2022)"


def _measured(table: str, prefix: str, scope: str = _CLEANED_YEARS) -> str:
    p, d = f"{prefix}_pickup_datetime", f"{prefix}_dropoff_datetime"
    return f"""
    SELECT * FROM (SELECT *, secs / 60.0 AS duration_minute, secs / 3600.0 AS duration_hour,
           trip_distance * 1.60934 AS trip_distance_km, CAST(year({p}) AS INTEGER) AS year,
           CASE WHEN secs = 0 THEN NULL ELSE trip_distance * 1.60934 / (secs / 3600.0) END AS speed_kph,
           {p} AS _p, {d} AS _d
    FROM (SELECT *, floor(epoch({d})) - floor(epoch({p})) AS secs FROM {table}))
    WHERE {scope}"""


def _rules(m: str) -> str:
    return f"""
    SELECT *,
      COALESCE(_d > _p, false) AS ok_order,
      COALESCE(year(_d) >= year AND CAST(_d AS DATE) <= make_date(year + 1, 1, 1), false) AS ok_year,
      COALESCE(speed_kph > 0 AND speed_kph <= 100, false) AS ok_speed,
      COALESCE(duration_minute BETWEEN 2 AND 180, false) AS ok_duration,
      COALESCE(trip_distance_km BETWEEN 0.3 AND 100, false) AS ok_distance,
      COALESCE(passenger_count IS NULL OR passenger_count BETWEEN 0 AND 6, false) AS ok_passengers
    FROM ({m})"""


_OK_ALL = "ok_order AND ok_year AND ok_speed AND ok_duration AND ok_distance AND ok_passengers"
_DROP = "EXCLUDE (secs, _p, _d, ok_order, ok_year, ok_speed, ok_duration, ok_distance, ok_passengers)"

CLEAN_GREEN_TRIPS_SQL = f"SELECT * {_DROP} FROM ({_rules(_measured('green_trips', 'lpep'))}) WHERE {_OK_ALL}"
CLEAN_YELLOW_TRIPS_SQL = f"SELECT * {_DROP} FROM ({_rules(_measured('yellow_trips', 'tpep'))}) WHERE {_OK_ALL}"

TRIP_INPUT_PROFILE_SQL = """
SELECT 'yellow' AS colour, count(*) AS input_rows, min(tpep_pickup_datetime) AS min_pickup,
       max(tpep_pickup_datetime) AS max_pickup, sum(trip_distance) AS total_distance_miles FROM yellow_trips
UNION ALL
SELECT 'green', count(*), min(lpep_pickup_datetime), max(lpep_pickup_datetime), sum(trip_distance) FROM green_trips"""


def _rejections(colour: str, table: str, prefix: str) -> str:
    r = _rules(_measured(table, prefix))
    rules = ["order", "year", "speed", "duration", "distance", "passengers"]
    parts = [f"SELECT '{colour}' AS colour, y.year, '{x}' AS rule, "
             f"(SELECT count(*) FROM r WHERE r.year = y.year AND NOT ok_{x}) AS rejected_rows FROM years y"
             for x in rules]
    parts.append(f"SELECT '{colour}', y.year, 'all', (SELECT count(*) FROM r WHERE r.year = y.year "
                 f"AND NOT ({_OK_ALL})) FROM years y")
    return f"(WITH r AS ({r}), years AS (SELECT unnest([2021, 2022]) AS year) " + " UNION ALL ".join(parts) + ")"


TRIP_RULE_REJECTIONS_SQL = (f"SELECT * FROM {_rejections('yellow', 'yellow_trips', 'tpep')} "
                            f"UNION ALL SELECT * FROM {_rejections('green', 'green_trips', 'lpep')}")

TRIP_ZONE_DAILY_SQL = f"""
WITH c AS (
  SELECT 'yellow' AS colour, tpep_pickup_datetime AS pickup, PULocationID, trip_distance_km, duration_minute,
         speed_kph, fare_amount FROM ({CLEAN_YELLOW_TRIPS_SQL})
  UNION ALL
  SELECT 'green', lpep_pickup_datetime, PULocationID, trip_distance_km, duration_minute, speed_kph, fare_amount
  FROM ({CLEAN_GREEN_TRIPS_SQL}))
SELECT colour, CAST(pickup AS DATE) AS pickup_date, PULocationID, count(*) AS trips,
       sum(trip_distance_km) AS total_distance_km, avg(duration_minute) AS avg_duration_minute,
       avg(speed_kph) AS avg_speed_kph, sum(fare_amount) AS total_fare
FROM c GROUP BY ALL"""

_TRIP_TABLES = (("yellow", "yellow_trips", "tpep"), ("green", "green_trips", "lpep"))

TRIP_MEASURES_SQL = " UNION ALL BY NAME ".join(
    f"SELECT '{colour}' AS colour, * EXCLUDE (secs, _p, _d) FROM ({_measured(table, prefix, 'true')})"
    for colour, table, prefix in _TRIP_TABLES)


def _passing(rule: str, scope: str = "true") -> str:
    return " UNION ALL BY NAME ".join(
        f"SELECT '{colour}' AS colour, * {_DROP} FROM ({_rules(_measured(table, prefix, scope))}) WHERE ok_{rule}"
        for colour, table, prefix in _TRIP_TABLES)


TRIPS_PASSING_ORDER_SQL = _passing("order")
TRIPS_PASSING_YEAR_SQL = _passing("year", _CLEANED_YEARS)
TRIPS_PASSING_SPEED_SQL = _passing("speed")
TRIPS_PASSING_DURATION_SQL = _passing("duration")
TRIPS_PASSING_DISTANCE_SQL = _passing("distance")
TRIPS_PASSING_PASSENGERS_SQL = _passing("passengers")

TRIP_PAYMENT_MIX_SQL = f"""
WITH c AS (
  SELECT 'yellow' AS colour, CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS month,
         CAST(payment_type AS BIGINT) AS payment_type, fare_amount, total_amount FROM ({CLEAN_YELLOW_TRIPS_SQL})
  UNION ALL
  SELECT 'green', CAST(date_trunc('month', lpep_pickup_datetime) AS DATE), CAST(payment_type AS BIGINT),
         fare_amount, total_amount FROM ({CLEAN_GREEN_TRIPS_SQL}))
SELECT colour, month, payment_type, count(*) AS trips, sum(fare_amount) AS total_fare,
       sum(total_amount) AS total_amount,
       count(*) * 100.0 / sum(count(*)) OVER (PARTITION BY colour, month) AS share_of_trips
FROM c GROUP BY colour, month, payment_type"""

TRIP_ROUTE_TIMES_SQL = f"""
WITH c AS (
  SELECT PULocationID, DOLocationID, hour(tpep_pickup_datetime) AS h, duration_minute, trip_distance_km FROM ({CLEAN_YELLOW_TRIPS_SQL})
  UNION ALL
  SELECT PULocationID, DOLocationID, hour(lpep_pickup_datetime), duration_minute, trip_distance_km FROM ({CLEAN_GREEN_TRIPS_SQL}))
SELECT PULocationID, DOLocationID, CAST(h AS INTEGER) AS pickup_hour, count(*) AS trips,
       quantile_cont(duration_minute, 0.5) AS median_duration_minute, quantile_cont(duration_minute, 0.9) AS p90_duration_minute,
       quantile_cont(trip_distance_km, 0.5) AS median_distance_km
FROM c GROUP BY ALL"""

TRIP_FLEET_PEAK_SQL = f"""
WITH t AS (SELECT 'yellow' AS colour, tpep_pickup_datetime AS p, tpep_dropoff_datetime AS d FROM ({CLEAN_YELLOW_TRIPS_SQL})
           UNION ALL SELECT 'green', lpep_pickup_datetime, lpep_dropoff_datetime FROM ({CLEAN_GREEN_TRIPS_SQL})),
s AS (SELECT *, unnest(generate_series(date_trunc('hour', p), d - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS h FROM t),
i AS (SELECT DISTINCT colour, h, greatest(p, h) AS instant FROM s),
n AS (SELECT i.colour, i.h, i.instant, count(*) AS trips FROM i JOIN s ON s.colour = i.colour AND s.h = i.h AND s.p <= i.instant AND i.instant < s.d
      GROUP BY ALL),
peak AS (SELECT colour, h, trips, instant FROM n QUALIFY row_number() OVER (PARTITION BY colour, h ORDER BY trips DESC, instant) = 1),
busy AS (SELECT colour, h, sum(epoch_us(least(d, h + INTERVAL 1 HOUR)) - epoch_us(greatest(p, h))) / 6e7 AS minutes FROM s GROUP BY ALL),
hours AS (SELECT colour, unnest(generate_series(min(h), max(h), INTERVAL 1 HOUR)) AS h FROM s GROUP BY colour)
SELECT colour, h AS hour_start, coalesce(trips, 0) AS peak_trips, coalesce(instant, h) AS peak_from, coalesce(minutes, 0) AS busy_minutes
FROM hours LEFT JOIN peak USING (colour, h) LEFT JOIN busy USING (colour, h)"""

TRIP_TRAINING_FEATURES_SQL = f"""
WITH t AS (SELECT 'yellow' AS colour, tpep_pickup_datetime AS p, tpep_dropoff_datetime AS d, PULocationID, DOLocationID, trip_distance_km, duration_minute
           FROM ({CLEAN_YELLOW_TRIPS_SQL})
           UNION ALL SELECT 'green', lpep_pickup_datetime, lpep_dropoff_datetime, PULocationID, DOLocationID, trip_distance_km, duration_minute
           FROM ({CLEAN_GREEN_TRIPS_SQL})),
n AS (SELECT row_number() OVER () AS i, * FROM t),
r AS (SELECT n.i, count(*) AS trips, avg(t.duration_minute) AS mean FROM n JOIN t ON t.PULocationID = n.PULocationID AND t.DOLocationID = n.DOLocationID
      AND t.d < n.p AND t.d >= n.p - INTERVAL 7 DAY GROUP BY n.i),
z AS (SELECT n.i, count(*) AS trips FROM n JOIN t ON t.DOLocationID = n.PULocationID AND t.d < n.p AND t.d >= n.p - INTERVAL 1 HOUR GROUP BY n.i)
SELECT colour, p AS pickup_datetime, PULocationID, DOLocationID, trip_distance_km, duration_minute, coalesce(r.trips, 0) AS route_trips_7d,
       r.mean AS route_avg_minute_7d, coalesce(z.trips, 0) AS zone_arrivals_1h
FROM n LEFT JOIN r USING (i) LEFT JOIN z USING (i)"""
