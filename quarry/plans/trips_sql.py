"""Independent SQL (DuckDB dialect) for the trip reports, used by the tests as an independent oracle.

Each statement reads the raw tables ``yellow_trips``, ``green_trips`` and ``taxi_zones`` and restates
the cleaning rules and the report in plain SQL. DuckDB numbers weekdays from Sunday = 0, so 1 is added.
"""

_DOUBLES = ["trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
            "improvement_surcharge", "total_amount", "trip_type", "congestion_surcharge", "airport_fee"]
_LONGS = ["VendorID", "RatecodeID", "PULocationID", "DOLocationID", "passenger_count", "payment_type"]
_ORDER = ["VendorID", "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag", "RatecodeID", "PULocationID",
          "DOLocationID", "passenger_count", "trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount",
          "tolls_amount", "ehail_fee", "improvement_surcharge", "total_amount", "payment_type", "trip_type",
          "congestion_surcharge", "airport_fee"]


def _filled(c: str) -> str:
    if c in _DOUBLES:
        return f"CASE WHEN isnan({c}) THEN 0.0 ELSE coalesce({c}, 0.0) END AS {c}"
    if c in _LONGS:
        return f"coalesce({c}, 0) AS {c}"
    return c


# All rows of both feeds with standard column names and numeric NULL/NaN filled with 0.
FEEDS_SQL = f"""
SELECT taxi_type, {", ".join(_filled(c) for c in _ORDER)},
       (floor(epoch(dropoff_datetime)) - floor(epoch(pickup_datetime))) / 3600.0 AS trip_duration_hours
FROM (
  SELECT 'yellow' AS taxi_type, VendorID, tpep_pickup_datetime AS pickup_datetime,
         tpep_dropoff_datetime AS dropoff_datetime, store_and_fwd_flag, RatecodeID, PULocationID, DOLocationID,
         passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
         CAST(NULL AS DOUBLE) AS ehail_fee, improvement_surcharge, total_amount, payment_type,
         CAST(NULL AS DOUBLE) AS trip_type, congestion_surcharge, airport_fee
  FROM yellow_trips
  UNION ALL
  SELECT 'green', VendorID, lpep_pickup_datetime, lpep_dropoff_datetime, store_and_fwd_flag, RatecodeID,
         PULocationID, DOLocationID, passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount,
         tolls_amount, ehail_fee, improvement_surcharge, total_amount, payment_type, trip_type,
         congestion_surcharge, CAST(NULL AS DOUBLE)
  FROM green_trips
)
"""

# The cleaned trips with zones.
CLEANED_TRIPS_SQL = f"""
SELECT t.* EXCLUDE (taxi_type, trip_duration_hours, speed_mph), t.trip_duration_hours, t.speed_mph, t.taxi_type,
       pz.Zone AS pickup_zone, pz.Borough AS pickup_borough, dz.Zone AS dropoff_zone, dz.Borough AS dropoff_borough
FROM (
  SELECT *, CASE WHEN trip_duration_hours = 0 THEN NULL ELSE trip_distance / trip_duration_hours END AS speed_mph
  FROM ({FEEDS_SQL})
) t
LEFT JOIN taxi_zones pz ON t.PULocationID = pz.LocationID
LEFT JOIN taxi_zones dz ON t.DOLocationID = dz.LocationID
WHERE dropoff_datetime >= pickup_datetime
  AND pickup_datetime BETWEEN TIMESTAMP '2014-01-01 00:00:00' AND TIMESTAMP '2024-12-31 23:59:59'
  AND dropoff_datetime BETWEEN TIMESTAMP '2014-01-01 00:00:00' AND TIMESTAMP '2024-12-31 23:59:59'
  AND trip_duration_hours > 0 AND speed_mph BETWEEN 0 AND 200
  AND trip_duration_hours BETWEEN 0.0167 AND 5 AND trip_distance BETWEEN 0.1 AND 100
  AND fare_amount > 3 AND fare_amount < 1000
  AND passenger_count BETWEEN 1 AND 6
  AND tip_amount BETWEEN 0 AND 50 AND extra >= 0 AND mta_tax BETWEEN 0 AND 0.5
  AND improvement_surcharge BETWEEN 0 AND 1
"""

_WITH = f"WITH cleaned AS ({CLEANED_TRIPS_SQL})\n"
_MINUTES = "((floor(epoch(dropoff_datetime)) - floor(epoch(pickup_datetime))) / 60.0)"

MONTHLY_SUMMARY_SQL = _WITH + """
, cells AS (
  SELECT strftime(pickup_datetime, '%Y-%m') AS year_month, dayofweek(pickup_datetime) + 1 AS dow,
         hour(pickup_datetime) AS hr, strftime(pickup_datetime, '%A') AS day_name, count(*) AS n
  FROM cleaned GROUP BY ALL
), best AS (
  SELECT year_month, day_name, hr,
         row_number() OVER (PARTITION BY year_month ORDER BY n DESC, dow, hr) AS rk
  FROM cells
)
SELECT m.year_month, m.total_trips, m.avg_passenger_count, m.avg_amount_paid, m.avg_amount_per_passenger,
       b.day_name AS busiest_day, CAST(b.hr AS INTEGER) AS busiest_hour
FROM (
  SELECT strftime(pickup_datetime, '%Y-%m') AS year_month, count(*) AS total_trips,
         round(avg(passenger_count), 0) AS avg_passenger_count, round(avg(total_amount), 2) AS avg_amount_paid,
         round(avg(total_amount / passenger_count), 2) AS avg_amount_per_passenger
  FROM cleaned GROUP BY 1
) m JOIN best b ON m.year_month = b.year_month AND b.rk = 1
"""

ROUTE_TIME_SUMMARY_SQL = _WITH + """
SELECT taxi_type, pickup_borough, dropoff_borough, strftime(pickup_datetime, '%Y-%m') AS year_month,
       strftime(pickup_datetime, '%b') AS month, strftime(pickup_datetime, '%A') AS day_of_week,
       CAST(hour(pickup_datetime) AS INTEGER) AS hour_of_day, count(*) AS total_trips,
       round(avg(trip_distance * 1.60934), 2) AS avg_distance_km, round(avg(total_amount), 2) AS avg_amount_per_trip,
       round(sum(total_amount), 2) AS total_amount_paid
FROM cleaned GROUP BY ALL
"""

TOP_ROUTE_SHARE_SQL = _WITH + """
, routes AS (
  SELECT pickup_borough, dropoff_borough, sum(total_amount) AS total_revenue
  FROM cleaned WHERE year(pickup_datetime) = 2024 GROUP BY ALL
)
SELECT pickup_borough, dropoff_borough, total_revenue, revenue_share_percent FROM (
  SELECT *, round(100.0 * total_revenue / sum(total_revenue) OVER (), 2) AS revenue_share_percent,
         rank() OVER (ORDER BY total_revenue DESC) AS rk
  FROM routes
) WHERE rk <= 10
"""

TIP_RATE_SQL = _WITH + """
SELECT round(100.0 * count(*) FILTER (WHERE tip_amount > 0) / nullif(count(*), 0), 2) AS tip_percentage FROM cleaned
"""

LARGE_TIP_RATE_SQL = _WITH + """
SELECT round(100.0 * count(*) FILTER (WHERE tip_amount >= 15) / nullif(count(*) FILTER (WHERE tip_amount > 0), 0), 2)
       AS "15_plus_tip_percentage" FROM cleaned
"""

_BAND = """CASE WHEN {m} < 5 THEN 'Under 5 mins' WHEN {m} <= 10 THEN '5-10 mins' WHEN {m} <= 20 THEN '10-20 mins'
            WHEN {m} <= 30 THEN '20-30 mins' WHEN {m} <= 60 THEN '30-60 mins' ELSE '{last}' END"""

DURATION_EFFICIENCY_SQL = _WITH + f"""
SELECT {_BAND.format(m=_MINUTES, last='60+ min')} AS trip_duration_category,
       round(avg(speed_mph * 1.60934), 2) AS avg_speed_kmh,
       round(avg(trip_distance * 1.60934 / total_amount), 2) AS avg_distance_per_dollar
FROM cleaned WHERE total_amount > 0 GROUP BY 1
"""

HOURLY_INCOME_SQL = _WITH + f"""
SELECT trip_duration_category, num_trips, round(fare, 2) AS avg_fare_per_trip, round(minutes, 2) AS avg_duration_min,
       round(60 * fare / nullif(minutes, 0), 2) AS estimated_income_per_hour
FROM (
  SELECT {_BAND.format(m=_MINUTES, last='60+ mins')} AS trip_duration_category, count(*) AS num_trips,
         avg(total_amount) AS fare, avg({_MINUTES}) AS minutes
  FROM cleaned WHERE total_amount > 0 GROUP BY 1
)
"""

FARE_BASELINE_SQL = _WITH + """
SELECT taxi_type, pickup_borough, dropoff_borough, strftime(pickup_datetime, '%Y-%m') AS year_month,
       CAST(dayofweek(pickup_datetime) + 1 AS INTEGER) AS day_of_week, CAST(hour(pickup_datetime) AS INTEGER) AS hour_of_day,
       count(*) AS trips, round(avg(total_amount), 2) AS avg_amount_per_trip
FROM cleaned WHERE pickup_borough IS NOT NULL AND dropoff_borough IS NOT NULL GROUP BY ALL
"""

BASELINE_RMSE_SQL = _WITH + """
, base AS (
  SELECT taxi_type, pickup_borough, dropoff_borough, strftime(pickup_datetime, '%Y-%m') AS ym,
         dayofweek(pickup_datetime) AS dw, hour(pickup_datetime) AS hr, round(avg(total_amount), 2) AS p
  FROM cleaned WHERE pickup_borough IS NOT NULL AND dropoff_borough IS NOT NULL GROUP BY ALL
), scored AS (
  SELECT CASE WHEN c.pickup_datetime >= TIMESTAMP '2024-10-01 00:00:00' THEN 'test' ELSE 'trainval' END AS split,
         b.p - c.total_amount AS err
  FROM cleaned c JOIN base b
    ON c.taxi_type = b.taxi_type AND c.pickup_borough = b.pickup_borough AND c.dropoff_borough = b.dropoff_borough
   AND strftime(c.pickup_datetime, '%Y-%m') = b.ym AND dayofweek(c.pickup_datetime) = b.dw
   AND hour(c.pickup_datetime) = b.hr
)
SELECT s.split, count(err) AS trips, sqrt(avg(err * err)) AS rmse
FROM (VALUES ('trainval'), ('test')) s(split) LEFT JOIN scored USING (split) GROUP BY s.split
"""

RULE_REJECTIONS_SQL = f"""
WITH f AS ({FEEDS_SQL}),
m AS (
  SELECT *, CASE WHEN trip_duration_hours = 0 THEN NULL ELSE trip_distance / trip_duration_hours END AS speed_mph FROM f
),
tagged AS (
  SELECT taxi_type, CASE
    WHEN NOT coalesce(dropoff_datetime >= pickup_datetime, false) THEN 1
    WHEN NOT coalesce(pickup_datetime BETWEEN TIMESTAMP '2014-01-01 00:00:00' AND TIMESTAMP '2024-12-31 23:59:59'
         AND dropoff_datetime BETWEEN TIMESTAMP '2014-01-01 00:00:00' AND TIMESTAMP '2024-12-31 23:59:59', false) THEN 2
    WHEN NOT coalesce(trip_duration_hours > 0 AND speed_mph BETWEEN 0 AND 200, false) THEN 3
    WHEN NOT coalesce(trip_duration_hours BETWEEN 0.0167 AND 5 AND trip_distance BETWEEN 0.1 AND 100, false) THEN 4
    WHEN NOT coalesce(fare_amount > 3 AND fare_amount < 1000, false) THEN 5
    WHEN NOT coalesce(passenger_count BETWEEN 1 AND 6, false) THEN 6
    WHEN NOT coalesce(tip_amount BETWEEN 0 AND 50 AND extra >= 0 AND mta_tax BETWEEN 0 AND 0.5
         AND improvement_surcharge BETWEEN 0 AND 1, false) THEN 7
    ELSE 0 END AS fail
  FROM m
),
rules(taxi_type, rule_order, rule) AS (VALUES
  ('yellow', 1, 'dropoff_before_pickup'), ('yellow', 2, 'outside_time_span'), ('yellow', 3, 'duration_or_speed'),
  ('yellow', 4, 'duration_distance_range'), ('yellow', 5, 'fare_range'), ('yellow', 6, 'passenger_range'),
  ('yellow', 7, 'charges'),
  ('green', 1, 'dropoff_before_pickup'), ('green', 2, 'outside_time_span'), ('green', 3, 'duration_or_speed'),
  ('green', 4, 'duration_distance_range'), ('green', 5, 'fare_range'), ('green', 6, 'passenger_range'),
  ('green', 7, 'charges'))
SELECT r.taxi_type, CAST(r.rule_order AS INTEGER) AS rule_order, r.rule,
       (SELECT count(*) FROM tagged t WHERE t.taxi_type = r.taxi_type AND (t.fail = 0 OR t.fail >= r.rule_order)) AS rows_in,
       (SELECT count(*) FROM tagged t WHERE t.taxi_type = r.taxi_type AND t.fail = r.rule_order) AS rows_rejected
FROM rules r
"""


# The cleaned trips table as saved.
CLEAN_LOAD_SQL = CLEANED_TRIPS_SQL

# Final monthly totals of the trip stream: the same aggregate over the cleaned rows.
STREAM_MONTHLY_SQL = _WITH + """
SELECT taxi_type, strftime(pickup_datetime, '%Y-%m') AS year_month, count(*) AS total_trips,
       round(sum(total_amount), 2) AS total_amount_paid
FROM cleaned GROUP BY ALL
"""

# Data lines written per exported report.
REPORT_EXPORT_SQL = f"""
SELECT 'trips_monthly_summary' AS report, (SELECT count(*) FROM ({MONTHLY_SUMMARY_SQL})) AS rows
UNION ALL SELECT 'trips_fleet_stats', (SELECT count(DISTINCT taxi_type) FROM ({CLEANED_TRIPS_SQL}))
UNION ALL SELECT 'trips_route_time_summary', (SELECT count(*) FROM ({ROUTE_TIME_SUMMARY_SQL}))
UNION ALL SELECT 'trips_top_route_share', (SELECT count(*) FROM ({TOP_ROUTE_SHARE_SQL}))
UNION ALL SELECT 'trips_tip_rate', 1
UNION ALL SELECT 'trips_large_tip_rate', 1
UNION ALL SELECT 'trips_duration_efficiency', (SELECT count(*) FROM ({DURATION_EFFICIENCY_SQL}))
UNION ALL SELECT 'trips_hourly_income', (SELECT count(*) FROM ({HOURLY_INCOME_SQL}))
"""

# Trips of a route pair up within runs of pickups at most 10 minutes apart.
SHARED_RIDES_SQL = _WITH + """
, fitting AS (SELECT DISTINCT * FROM cleaned WHERE passenger_count <= 3),
steps AS (
  SELECT *, CASE WHEN pickup_datetime - lag(pickup_datetime) OVER route <= INTERVAL 10 MINUTE THEN 0 ELSE 1 END AS starts
  FROM fitting WINDOW route AS (PARTITION BY PULocationID, DOLocationID ORDER BY pickup_datetime)
),
runs AS (
  SELECT *, sum(starts) OVER (PARTITION BY PULocationID, DOLocationID ORDER BY pickup_datetime ROWS UNBOUNDED PRECEDING) AS run
  FROM steps
),
sizes AS (
  SELECT PULocationID, DOLocationID, pickup_zone, dropoff_zone, run, count(*) AS n FROM runs GROUP BY ALL
)
SELECT PULocationID, DOLocationID, pickup_zone, dropoff_zone, CAST(sum(n) AS BIGINT) AS trips, CAST(sum(n // 2) AS BIGINT) AS shared_pairs,
       (40000 * sum(n // 2) + sum(n)) // (2 * sum(n)) / 100.0 AS shared_percentage
FROM sizes GROUP BY ALL
"""
